-- Assets less liabilities per foreign currency and day, also in roubles at the rate of the day.
WITH mart AS (
    @BALANCE_MART@
), v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
), rows_of_day AS (
    SELECT mart.*, cv.currency_rk, cv.currency_code, cv.char_type,
           ROW_NUMBER() OVER (PARTITION BY mart.account_rk, mart.on_date ORDER BY cv.data_actual_date DESC) AS rn
    FROM mart JOIN cv ON cv.account_rk = mart.account_rk AND mart.on_date BETWEEN cv.data_actual_date AND cv.data_actual_end_date
    WHERE mart.on_date >= DATE '2018-01-01'
), sums AS (
    SELECT on_date, currency_rk,
           CAST(COALESCE(SUM(balance_out) FILTER (char_type = 'А'), 0) AS DECIMAL(23,8)) AS assets,
           CAST(COALESCE(SUM(balance_out) FILTER (char_type = 'П'), 0) AS DECIMAL(23,8)) AS liabilities
    FROM rows_of_day WHERE rn = 1 AND (currency_code IS NULL OR currency_code NOT IN ('643', '810'))
    GROUP BY on_date, currency_rk
), r AS (
    SELECT on_date, currency_rk, (SELECT CAST(CAST(MAX_BY(e.reduced_cource, (e.data_actual_date, e.reduced_cource)) AS VARCHAR) AS DECIMAL(14,8)) FROM exchange_rates e
            WHERE e.currency_rk = sums.currency_rk AND sums.on_date BETWEEN e.data_actual_date AND e.data_actual_end_date
              AND e.reduced_cource IS NOT NULL AND NOT isnan(e.reduced_cource)) AS rate FROM sums
), named AS (
    SELECT on_date, currency_rk, MAX(code_iso_char) AS code_iso_char FROM (
        SELECT sums.on_date, sums.currency_rk, c.code_iso_char,
               RANK() OVER (PARTITION BY sums.on_date, sums.currency_rk ORDER BY c.data_actual_date DESC) AS place
        FROM sums JOIN currencies c ON c.currency_rk = sums.currency_rk AND c.data_actual_date <= sums.on_date)
    WHERE place = 1 GROUP BY on_date, currency_rk
)
SELECT on_date, currency_rk, code_iso_char, assets, liabilities, CAST(assets - liabilities AS DECIMAL(23,8)) AS position,
       CAST(CAST(assets - liabilities AS DECIMAL(23,8)) * rate AS DECIMAL(23,8)) AS position_rub
FROM sums JOIN r USING (on_date, currency_rk) LEFT JOIN named USING (on_date, currency_rk)
