-- Batch lines (batch_id, seq) delivered more than once, with their copy count.
SELECT batch_id, seq, count(*) AS copies
FROM batch_rows
GROUP BY batch_id, seq
HAVING count(*) > 1
