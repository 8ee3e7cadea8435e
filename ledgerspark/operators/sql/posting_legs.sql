-- Debit and credit legs of distinct postings whose account is active on the posting day.
WITH p AS (
    SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, feed_file
    FROM ledger_postings
), legs AS (
    SELECT oper_date, debet_account_rk AS account_rk, 'debit' AS side,
           CASE WHEN isnan(debet_amount) THEN NULL ELSE CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) END AS amount FROM p
    UNION ALL
    SELECT oper_date, credit_account_rk, 'credit',
           CASE WHEN isnan(credit_amount) THEN NULL ELSE CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)) END FROM p
), v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
)
SELECT l.oper_date, l.account_rk, l.side, l.amount FROM legs l
WHERE EXISTS (SELECT 1 FROM cv WHERE cv.account_rk = l.account_rk
              AND l.oper_date BETWEEN cv.data_actual_date AND cv.data_actual_end_date)
