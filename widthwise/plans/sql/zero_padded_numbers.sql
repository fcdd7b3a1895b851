-- Account id and balance as zero-padded numeric fields of width 10 and 12.
SELECT id,
       lpad(CAST(id AS VARCHAR), 10, '0') AS id_num,
       lpad(CAST(balance AS VARCHAR), 12, '0') AS balance_num
FROM accounts
