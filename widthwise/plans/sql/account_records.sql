-- Every account as one record by the default layout (ID num 10, NAME char 30,
-- STATE char 2, BALANCE num 12): numbers zero-padded on the left, text
-- space-padded on the right, longer values cut, NULL fields skipped.
SELECT id,
       concat_ws('',
                 lpad(CAST(id AS VARCHAR), 10, '0'),
                 rpad(name, 30, ' '),
                 rpad(state, 2, ' '),
                 lpad(CAST(balance AS VARCHAR), 12, '0')) AS record
FROM accounts
