-- Statements of the data-quality results, one per query, separated by lines of the form
-- "-- name: <query>".
-- name: rate_coverage_gaps
WITH v AS (
    SELECT DISTINCT * FROM account_versions
), cv AS (
    SELECT * FROM v WHERE account_rk NOT IN (
        SELECT account_rk FROM v GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
), cal AS (
    SELECT CAST(d AS DATE) AS on_date
    FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-06-30', INTERVAL 1 DAY) t(d)
), spine AS (
    SELECT on_date, account_rk, currency_rk, currency_code FROM (
        SELECT cal.on_date, cv.*,
               ROW_NUMBER() OVER (PARTITION BY cv.account_rk, cal.on_date ORDER BY cv.data_actual_date DESC) AS rn
        FROM cv JOIN cal ON cal.on_date BETWEEN cv.data_actual_date AND cv.data_actual_end_date)
    WHERE rn = 1
)
SELECT currency_rk, on_date, COUNT(DISTINCT account_rk) AS accounts FROM spine s
WHERE (currency_code IS NULL OR currency_code NOT IN ('643', '810'))
  AND NOT EXISTS (SELECT 1 FROM exchange_rates e WHERE e.currency_rk = s.currency_rk
                  AND s.on_date BETWEEN e.data_actual_date AND e.data_actual_end_date
                  AND e.reduced_cource IS NOT NULL AND NOT isnan(e.reduced_cource))
GROUP BY currency_rk, on_date
-- name: unmatched_opening_balances
SELECT on_date, account_rk, currency_rk,
       CASE WHEN isnan(balance_out) THEN NULL ELSE CAST(CAST(balance_out AS VARCHAR) AS DECIMAL(23,8)) END AS balance_out
FROM (SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM opening_balances
      WHERE on_date = DATE '2017-12-31') b
WHERE account_rk NOT IN (SELECT account_rk FROM account_versions WHERE account_rk IS NOT NULL)
-- name: chart_coverage_gaps
SELECT LEFT(account_number, 5) AS ledger_account, COUNT(DISTINCT account_rk) AS accounts
FROM account_versions
WHERE LEFT(account_number, 5) NOT IN (SELECT CAST(ledger_account AS VARCHAR) FROM ledger_chart
                                      WHERE ledger_account IS NOT NULL)
GROUP BY 1
-- name: key_conflicts
SELECT 'account_versions' AS table_name, account_rk AS entity_rk, data_actual_date AS key_date, COUNT(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM account_versions) GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'opening_balances', account_rk, on_date, COUNT(*)
FROM (SELECT DISTINCT * FROM opening_balances) GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'exchange_rates', currency_rk, data_actual_date, COUNT(*)
FROM (SELECT DISTINCT * FROM exchange_rates) GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'currencies', currency_rk, data_actual_date, COUNT(*)
FROM (SELECT DISTINCT * FROM currencies) GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'ledger_chart', CAST(ledger_account AS BIGINT), start_date, COUNT(*)
FROM (SELECT DISTINCT * FROM ledger_chart) GROUP BY 2, 3 HAVING COUNT(*) > 1
-- name: version_overlaps
WITH iv AS (
    SELECT * FROM (
        SELECT DISTINCT 'account_versions' AS table_name, account_rk AS entity_rk,
               data_actual_date AS s, data_actual_end_date AS e FROM account_versions
        UNION
        SELECT DISTINCT 'exchange_rates', currency_rk, data_actual_date, data_actual_end_date FROM exchange_rates)
    WHERE s IS NOT NULL AND (e IS NULL OR e >= s)
)
SELECT a.table_name, a.entity_rk, a.s AS earlier_start, a.e AS earlier_end, b.s AS later_start, b.e AS later_end,
       CASE WHEN a.e IS NULL AND b.e IS NULL THEN NULL
            ELSE LEAST(COALESCE(a.e, DATE '9999-12-31'), COALESCE(b.e, DATE '9999-12-31')) - GREATEST(a.s, b.s) + 1
       END AS shared_days
FROM iv a JOIN iv b ON a.table_name = b.table_name AND a.entity_rk = b.entity_rk
WHERE (a.s < b.s OR (a.s = b.s AND ((a.e IS NOT NULL AND b.e IS NULL) OR a.e < b.e)))
  AND b.s <= COALESCE(a.e, DATE '9999-12-31') AND a.s <= COALESCE(b.e, DATE '9999-12-31')
-- name: pad_currency_code
SELECT currency_rk, data_actual_date, currency_code, code, LENGTH(code) > 3 AS too_long FROM (
    SELECT *, CASE
        WHEN currency_code IS NULL OR TRIM(currency_code) = '' THEN '000'
        WHEN regexp_matches(TRIM(currency_code), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
            THEN printf('%03d', CAST(TRUNC(CAST(TRIM(currency_code) AS DECIMAL(38,8))) AS BIGINT))
        END AS code
    FROM (SELECT DISTINCT currency_rk, data_actual_date, currency_code FROM currencies))
-- name: daily_posting_totals
SELECT oper_date, COUNT(*) AS postings,
       CAST(SUM(d) AS DECIMAL(23,8)) AS debet_total, CAST(SUM(c) AS DECIMAL(23,8)) AS credit_total,
       COUNT(*) FILTER (WHERE d <> c) AS unequal
FROM (SELECT oper_date,
             COALESCE(CASE WHEN isnan(debet_amount) THEN NULL ELSE CAST(CAST(debet_amount AS VARCHAR) AS DECIMAL(23,8)) END, 0) AS d,
             COALESCE(CASE WHEN isnan(credit_amount) THEN NULL ELSE CAST(CAST(credit_amount AS VARCHAR) AS DECIMAL(23,8)) END, 0) AS c
      FROM (SELECT DISTINCT * FROM ledger_postings))
GROUP BY oper_date
-- name: late_postings
SELECT feed_file, oper_date, file_date, COUNT(*) AS postings, CAST(file_date - oper_date AS INTEGER) AS days_late
FROM (SELECT DISTINCT *, TRY_STRPTIME(regexp_extract(feed_file, '^ft_posting_f_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS file_date
      FROM ledger_postings)
WHERE file_date > oper_date
GROUP BY feed_file, oper_date, file_date
-- name: duplicate_posting_groups
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, feed_file, COUNT(*) AS copies
FROM ledger_postings GROUP BY ALL HAVING COUNT(*) >= 2
-- name: drop_exact_duplicates
SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, feed_file FROM ledger_postings
-- name: unknown_account_legs
WITH p AS (
    SELECT DISTINCT * FROM ledger_postings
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
SELECT oper_date, side, COUNT(*) AS legs, CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(23,8)) AS amount
FROM legs l WHERE NOT EXISTS (SELECT 1 FROM cv WHERE cv.account_rk = l.account_rk
                              AND l.oper_date BETWEEN cv.data_actual_date AND cv.data_actual_end_date)
GROUP BY oper_date, side
-- name: constraint_check
WITH av AS (SELECT DISTINCT * FROM account_versions),
ob AS (SELECT DISTINCT * FROM opening_balances),
er AS (SELECT DISTINCT * FROM exchange_rates),
cu AS (SELECT DISTINCT * FROM currencies),
lc AS (SELECT DISTINCT * FROM ledger_chart),
lp AS (SELECT DISTINCT * FROM ledger_postings),
counts AS (
    SELECT 'account_versions' AS table_name, 'required:data_actual_date' AS rule, COUNT(*) FILTER (WHERE data_actual_date IS NULL) AS violations FROM av
    UNION ALL SELECT 'account_versions', 'required:data_actual_end_date', COUNT(*) FILTER (WHERE data_actual_end_date IS NULL) FROM av
    UNION ALL SELECT 'account_versions', 'required:account_rk', COUNT(*) FILTER (WHERE account_rk IS NULL) FROM av
    UNION ALL SELECT 'account_versions', 'required:account_number', COUNT(*) FILTER (WHERE account_number IS NULL) FROM av
    UNION ALL SELECT 'account_versions', 'required:char_type', COUNT(*) FILTER (WHERE char_type IS NULL) FROM av
    UNION ALL SELECT 'account_versions', 'required:currency_rk', COUNT(*) FILTER (WHERE currency_rk IS NULL) FROM av
    UNION ALL SELECT 'account_versions', 'required:currency_code', COUNT(*) FILTER (WHERE currency_code IS NULL) FROM av
    UNION ALL SELECT 'account_versions', 'length:account_number', COUNT(*) FILTER (WHERE LENGTH(account_number) > 20) FROM av
    UNION ALL SELECT 'account_versions', 'length:char_type', COUNT(*) FILTER (WHERE LENGTH(char_type) > 1) FROM av
    UNION ALL SELECT 'account_versions', 'length:currency_code', COUNT(*) FILTER (WHERE LENGTH(currency_code) > 3) FROM av
    UNION ALL SELECT 'account_versions', 'key', COUNT(*) FROM av WHERE (account_rk, data_actual_date) IN (
        SELECT (account_rk, data_actual_date) FROM av GROUP BY account_rk, data_actual_date HAVING COUNT(*) > 1)
    UNION ALL SELECT 'account_versions', 'overlap', COUNT(*) FROM av a WHERE (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= a.data_actual_date) AND EXISTS (
        SELECT 1 FROM av b WHERE b.account_rk = a.account_rk
          AND (b.data_actual_date, b.data_actual_end_date, b.account_number, b.char_type, b.currency_rk, b.currency_code)
              IS DISTINCT FROM (a.data_actual_date, a.data_actual_end_date, a.account_number, a.char_type, a.currency_rk, a.currency_code)
          AND (b.data_actual_end_date IS NULL OR b.data_actual_end_date >= b.data_actual_date)
          AND b.data_actual_date <= COALESCE(a.data_actual_end_date, DATE '9999-12-31')
          AND a.data_actual_date <= COALESCE(b.data_actual_end_date, DATE '9999-12-31'))
    UNION ALL SELECT 'opening_balances', 'required:on_date', COUNT(*) FILTER (WHERE on_date IS NULL) FROM ob
    UNION ALL SELECT 'opening_balances', 'required:account_rk', COUNT(*) FILTER (WHERE account_rk IS NULL) FROM ob
    UNION ALL SELECT 'opening_balances', 'key', COUNT(*) FROM ob WHERE (account_rk, on_date) IN (
        SELECT (account_rk, on_date) FROM ob GROUP BY account_rk, on_date HAVING COUNT(*) > 1)
    UNION ALL SELECT 'exchange_rates', 'required:data_actual_date', COUNT(*) FILTER (WHERE data_actual_date IS NULL) FROM er
    UNION ALL SELECT 'exchange_rates', 'required:currency_rk', COUNT(*) FILTER (WHERE currency_rk IS NULL) FROM er
    UNION ALL SELECT 'exchange_rates', 'length:code_iso_num', COUNT(*) FILTER (WHERE LENGTH(code_iso_num) > 3) FROM er
    UNION ALL SELECT 'exchange_rates', 'key', COUNT(*) FROM er WHERE (currency_rk, data_actual_date) IN (
        SELECT (currency_rk, data_actual_date) FROM er GROUP BY currency_rk, data_actual_date HAVING COUNT(*) > 1)
    UNION ALL SELECT 'exchange_rates', 'overlap', COUNT(*) FROM er a WHERE (a.data_actual_end_date IS NULL OR a.data_actual_end_date >= a.data_actual_date) AND EXISTS (
        SELECT 1 FROM er b WHERE b.currency_rk = a.currency_rk
          AND (b.data_actual_date, b.data_actual_end_date, b.reduced_cource, b.code_iso_num)
              IS DISTINCT FROM (a.data_actual_date, a.data_actual_end_date, a.reduced_cource, a.code_iso_num)
          AND (b.data_actual_end_date IS NULL OR b.data_actual_end_date >= b.data_actual_date)
          AND b.data_actual_date <= COALESCE(a.data_actual_end_date, DATE '9999-12-31')
          AND a.data_actual_date <= COALESCE(b.data_actual_end_date, DATE '9999-12-31'))
    UNION ALL SELECT 'currencies', 'required:currency_rk', COUNT(*) FILTER (WHERE currency_rk IS NULL) FROM cu
    UNION ALL SELECT 'currencies', 'required:data_actual_date', COUNT(*) FILTER (WHERE data_actual_date IS NULL) FROM cu
    UNION ALL SELECT 'currencies', 'length:currency_code', COUNT(*) FILTER (WHERE LENGTH(currency_code) > 3) FROM cu
    UNION ALL SELECT 'currencies', 'length:code_iso_char', COUNT(*) FILTER (WHERE LENGTH(code_iso_char) > 3) FROM cu
    UNION ALL SELECT 'currencies', 'key', COUNT(*) FROM cu WHERE (currency_rk, data_actual_date) IN (
        SELECT (currency_rk, data_actual_date) FROM cu GROUP BY currency_rk, data_actual_date HAVING COUNT(*) > 1)
    UNION ALL SELECT 'ledger_chart', 'required:ledger_account', COUNT(*) FILTER (WHERE ledger_account IS NULL) FROM lc
    UNION ALL SELECT 'ledger_chart', 'required:start_date', COUNT(*) FILTER (WHERE start_date IS NULL) FROM lc
    UNION ALL SELECT 'ledger_chart', 'length:chapter', COUNT(*) FILTER (WHERE LENGTH(chapter) > 1) FROM lc
    UNION ALL SELECT 'ledger_chart', 'length:characteristic', COUNT(*) FILTER (WHERE LENGTH(characteristic) > 1) FROM lc
    UNION ALL SELECT 'ledger_chart', 'length:chapter_name', COUNT(*) FILTER (WHERE LENGTH(chapter_name) > 16) FROM lc
    UNION ALL SELECT 'ledger_chart', 'length:section_name', COUNT(*) FILTER (WHERE LENGTH(section_name) > 22) FROM lc
    UNION ALL SELECT 'ledger_chart', 'length:subsection_name', COUNT(*) FILTER (WHERE LENGTH(subsection_name) > 21) FROM lc
    UNION ALL SELECT 'ledger_chart', 'length:ledger1_account_name', COUNT(*) FILTER (WHERE LENGTH(ledger1_account_name) > 47) FROM lc
    UNION ALL SELECT 'ledger_chart', 'length:ledger_account_name', COUNT(*) FILTER (WHERE LENGTH(ledger_account_name) > 153) FROM lc
    UNION ALL SELECT 'ledger_chart', 'key', COUNT(*) FROM lc WHERE (ledger_account, start_date) IN (
        SELECT (ledger_account, start_date) FROM lc GROUP BY ledger_account, start_date HAVING COUNT(*) > 1)
    UNION ALL SELECT 'ledger_postings', 'required:oper_date', COUNT(*) FILTER (WHERE oper_date IS NULL) FROM lp
    UNION ALL SELECT 'ledger_postings', 'required:credit_account_rk', COUNT(*) FILTER (WHERE credit_account_rk IS NULL) FROM lp
    UNION ALL SELECT 'ledger_postings', 'required:debet_account_rk', COUNT(*) FILTER (WHERE debet_account_rk IS NULL) FROM lp
)
SELECT table_name, rule, violations FROM counts WHERE violations > 0
