-- Turnover of every active account on 2018-01-09, account currency and roubles.
WITH p AS (
    SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, feed_file
    FROM ledger_postings WHERE oper_date = DATE '2018-01-09'
), legs AS (
    SELECT debet_account_rk AS account_rk, 'debit' AS side,
           CASE WHEN isnan(debet_amount) THEN NULL ELSE CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) END AS amount FROM p
    UNION ALL
    SELECT credit_account_rk, 'credit',
           CASE WHEN isnan(credit_amount) THEN NULL ELSE CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)) END FROM p
), sums AS (
    SELECT account_rk,
           CAST(SUM(CASE WHEN side = 'credit' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(23,8)) AS c,
           CAST(SUM(CASE WHEN side = 'debit' THEN COALESCE(amount, 0) ELSE 0 END) AS DECIMAL(23,8)) AS d
    FROM legs GROUP BY account_rk
), v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
), act AS (
    SELECT account_rk, currency_rk FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS rn
        FROM cv WHERE data_actual_date <= DATE '2018-01-09' AND data_actual_end_date >= DATE '2018-01-09')
    WHERE rn = 1
), r AS (
    SELECT currency_rk, CAST(CAST(reduced_cource AS VARCHAR) AS DECIMAL(14,8)) AS rate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC, reduced_cource DESC) AS rn
        FROM exchange_rates
        WHERE reduced_cource IS NOT NULL AND NOT isnan(reduced_cource)
          AND data_actual_date <= DATE '2018-01-09' AND data_actual_end_date >= DATE '2018-01-09')
    WHERE rn = 1
)
SELECT DATE '2018-01-09' AS on_date, a.account_rk,
       s.c AS credit_amount, CAST(s.c * COALESCE(r.rate, 1) AS DECIMAL(23,8)) AS credit_amount_rub,
       s.d AS debet_amount, CAST(s.d * COALESCE(r.rate, 1) AS DECIMAL(23,8)) AS debet_amount_rub
FROM act a JOIN sums s ON s.account_rk = a.account_rk LEFT JOIN r ON r.currency_rk = a.currency_rk
WHERE s.c <> 0 OR s.d <> 0
