-- Default-layout account records numbered by their place in ascending id order.
SELECT row_number() OVER (ORDER BY id) AS record_no,
       id,
       concat_ws('',
                 lpad(CAST(id AS VARCHAR), 10, '0'),
                 rpad(name, 30, ' '),
                 rpad(state, 2, ' '),
                 lpad(CAST(balance AS VARCHAR), 12, '0')) AS record
FROM accounts
