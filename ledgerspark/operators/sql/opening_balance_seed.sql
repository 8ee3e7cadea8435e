-- Balance mart seed from the 2017-12-31 snapshot, valued at each row's own currency rate.
WITH v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
), b AS (
    SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM opening_balances
    WHERE on_date = DATE '2017-12-31'
), amb AS (
    SELECT account_rk FROM b GROUP BY account_rk HAVING COUNT(*) > 1
), r AS (
    SELECT currency_rk, CAST(CAST(reduced_cource AS VARCHAR) AS DECIMAL(14,8)) AS rate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC, reduced_cource DESC) AS rn
        FROM exchange_rates
        WHERE reduced_cource IS NOT NULL AND NOT isnan(reduced_cource)
          AND DATE '2017-12-31' BETWEEN data_actual_date AND data_actual_end_date)
    WHERE rn = 1
), m AS (
    SELECT b.on_date, b.account_rk, b.currency_rk,
           CASE WHEN isnan(b.balance_out) THEN NULL ELSE CAST(CAST(b.balance_out AS VARCHAR) AS DECIMAL(23,8)) END AS bal
    FROM b WHERE b.account_rk NOT IN (SELECT account_rk FROM amb)
      AND b.account_rk IN (SELECT account_rk FROM cv)
)
SELECT m.on_date, m.account_rk, m.bal AS balance_out,
       CAST(COALESCE(m.bal, 0) * COALESCE(r.rate, 1) AS DECIMAL(23,8)) AS balance_out_rub
FROM m LEFT JOIN r ON r.currency_rk = m.currency_rk
