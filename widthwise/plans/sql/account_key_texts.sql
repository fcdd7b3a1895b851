-- Each distinct raw key text and the 32-bit key it denotes: an optional sign and
-- ASCII digits once surrounding spaces and tabs are removed, else NULL.
WITH t AS (
  SELECT DISTINCT id_text, trim(id_text, ' ' || chr(9)) AS bare
  FROM batch_rows
  WHERE id_text IS NOT NULL
)
SELECT id_text,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+')
            THEN CAST(TRY_CAST(bare AS INTEGER) AS BIGINT) END AS id
FROM t
