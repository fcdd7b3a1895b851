-- Account name and state as space-padded text fields of width 30 and 2.
SELECT id,
       rpad(name, 30, ' ') AS name_char,
       rpad(state, 2, ' ') AS state_char
FROM accounts
