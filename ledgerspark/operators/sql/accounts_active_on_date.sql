-- The version in force on 2018-03-15 of every unambiguous account.
WITH v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
)
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
      FROM cv WHERE DATE '2018-03-15' BETWEEN data_actual_date AND data_actual_end_date)
WHERE rn = 1
