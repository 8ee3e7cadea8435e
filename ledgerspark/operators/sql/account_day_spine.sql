-- Every active account-day of 2018-01-01..2018-06-30 with its latest-starting covering version.
WITH v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
), cal AS (
    SELECT CAST(d AS DATE) AS on_date
    FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) t(d)
)
SELECT on_date, account_rk, data_actual_date, char_type, currency_rk FROM (
    SELECT cal.on_date, cv.*,
           ROW_NUMBER() OVER (PARTITION BY cv.account_rk, cal.on_date ORDER BY cv.data_actual_date DESC) AS rn
    FROM cv JOIN cal ON cal.on_date BETWEEN cv.data_actual_date AND cv.data_actual_end_date)
WHERE rn = 1
