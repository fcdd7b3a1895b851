-- Default-layout records with their length in code points.
WITH r AS (
  SELECT id,
         concat_ws('',
                   lpad(CAST(id AS VARCHAR), 10, '0'),
                   rpad(name, 30, ' '),
                   rpad(state, 2, ' '),
                   lpad(CAST(balance AS VARCHAR), 12, '0')) AS record
  FROM accounts
)
SELECT id, record, CAST(length(record) AS INTEGER) AS chars FROM r
