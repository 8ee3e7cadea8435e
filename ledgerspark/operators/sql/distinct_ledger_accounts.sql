-- Ledger prefixes of account versions valid for all of January 2018.
SELECT DISTINCT LEFT(account_number, 5) AS ledger_account FROM account_versions
WHERE data_actual_date <= DATE '2018-01-01' AND data_actual_end_date >= DATE '2018-01-31'
