-- Distinct account versions valid for all of February 2018.
SELECT DISTINCT * FROM account_versions
WHERE data_actual_date <= DATE '2018-02-01' AND data_actual_end_date >= DATE '2018-02-28'
