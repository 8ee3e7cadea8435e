-- Rouble conversion rate of every active account on 2018-01-09; 1 where no rate covers the day.
WITH v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
), act AS (
    SELECT account_rk, currency_rk FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
        FROM cv WHERE DATE '2018-01-09' BETWEEN data_actual_date AND data_actual_end_date)
    WHERE rn = 1
), r AS (
    SELECT currency_rk, CAST(CAST(reduced_cource AS VARCHAR) AS DECIMAL(14,8)) AS rate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC, reduced_cource DESC) AS rn
        FROM exchange_rates
        WHERE reduced_cource IS NOT NULL AND NOT isnan(reduced_cource)
          AND DATE '2018-01-09' BETWEEN data_actual_date AND data_actual_end_date)
    WHERE rn = 1
)
SELECT a.account_rk, a.currency_rk, CAST(COALESCE(r.rate, 1) AS DECIMAL(14,8)) AS rate, r.rate IS NOT NULL AS has_rate
FROM act a LEFT JOIN r ON r.currency_rk = a.currency_rk
