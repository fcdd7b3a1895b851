-- The accounts table in the declared column types.
SELECT CAST(id AS BIGINT) AS id, name, state, CAST(balance AS DECIMAL(12, 2)) AS balance
FROM accounts
