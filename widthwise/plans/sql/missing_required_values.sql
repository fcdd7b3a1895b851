-- Batch lines with NULL in a required column (key, name, state), listing which.
SELECT DISTINCT batch_id, seq,
       list_filter([CASE WHEN id_text IS NULL THEN 'id' END,
                    CASE WHEN name IS NULL THEN 'name' END,
                    CASE WHEN state IS NULL THEN 'state' END], lambda x: x IS NOT NULL)
         AS null_columns
FROM batch_rows
WHERE id_text IS NULL OR name IS NULL OR state IS NULL
