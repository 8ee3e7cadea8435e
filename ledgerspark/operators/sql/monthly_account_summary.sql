-- Daily balances of each account summed up per month. Averages are whole numbers of 1e-8, rounded half away from zero.
WITH mart AS (
    @BALANCE_MART@
), sums AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk, COUNT(*) AS days,
           CAST(SUM(balance_out) * 100000000 AS HUGEINT) AS total, CAST(SUM(balance_out_rub) * 100000000 AS HUGEINT) AS total_rub,
           MIN(balance_out) AS lowest_balance, MAX(balance_out) AS highest_balance, COUNT(*) FILTER (balance_out < 0) AS negative_days
    FROM mart WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30' GROUP BY ALL
)
SELECT month, account_rk, CAST(days AS INTEGER) AS days,
       CAST(CAST(sign(total) * ((2 * abs(total) + days) // (2 * days)) AS DECIMAL(29,0)) * 0.00000001 AS DECIMAL(23,8)) AS average_balance,
       CAST(CAST(sign(total_rub) * ((2 * abs(total_rub) + days) // (2 * days)) AS DECIMAL(29,0)) * 0.00000001 AS DECIMAL(23,8)) AS average_balance_rub,
       lowest_balance,
       (SELECT MIN(on_date) FROM mart WHERE mart.account_rk = sums.account_rk AND date_trunc('month', on_date) = sums.month
            AND balance_out = lowest_balance) AS lowest_on,
       highest_balance, CAST(negative_days AS INTEGER) AS negative_days
FROM sums
