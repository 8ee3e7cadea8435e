-- Month-end balances in foreign currencies, valued at the rate of the day; open where there is no rate.
WITH mart AS (
    @BALANCE_MART@
), v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
), rows_of_day AS (
    SELECT mart.*, cv.currency_rk, cv.currency_code,
           ROW_NUMBER() OVER (PARTITION BY mart.account_rk, mart.on_date ORDER BY cv.data_actual_date DESC) AS rn
    FROM mart JOIN cv ON cv.account_rk = mart.account_rk AND mart.on_date BETWEEN cv.data_actual_date AND cv.data_actual_end_date
    WHERE mart.on_date = last_day(mart.on_date) AND mart.on_date >= DATE '2018-01-01'
), keys AS (
    SELECT DISTINCT on_date, currency_rk FROM rows_of_day
), r AS (
    SELECT on_date, currency_rk, (SELECT CAST(CAST(MAX_BY(e.reduced_cource, (e.data_actual_date, e.reduced_cource)) AS VARCHAR) AS DECIMAL(14,8)) FROM exchange_rates e
            WHERE e.currency_rk = keys.currency_rk AND keys.on_date BETWEEN e.data_actual_date AND e.data_actual_end_date
              AND e.reduced_cource IS NOT NULL AND NOT isnan(e.reduced_cource)) AS rate FROM keys
)
SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub, rate,
       CAST(balance_out * rate AS DECIMAL(23,8)) AS revalued_rub,
       CAST(CAST(balance_out * rate AS DECIMAL(23,8)) - balance_out_rub AS DECIMAL(23,8)) AS difference
FROM rows_of_day JOIN r USING (on_date, currency_rk)
WHERE rn = 1 AND (currency_code IS NULL OR currency_code NOT IN ('643', '810'))
