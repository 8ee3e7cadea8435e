-- Chart attributes of the prefixes reported for April 2018; NULL where the chart has no valid row.
WITH pre AS (
    SELECT DISTINCT LEFT(account_number, 5) AS ledger_account FROM account_versions
    WHERE data_actual_date <= DATE '2018-04-01' AND data_actual_end_date >= DATE '2018-04-30'
), ch AS (
    SELECT ledger_account, chapter, characteristic FROM (
        SELECT CAST(ledger_account AS VARCHAR) AS ledger_account, chapter, characteristic,
               ROW_NUMBER() OVER (PARTITION BY ledger_account
                                  ORDER BY start_date DESC, chapter DESC NULLS LAST, characteristic DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT ledger_account, start_date, end_date, chapter, characteristic FROM ledger_chart)
        WHERE start_date <= DATE '2018-04-01' AND end_date >= DATE '2018-04-30')
    WHERE rn = 1
)
SELECT pre.ledger_account, ch.chapter, ch.characteristic FROM pre LEFT JOIN ch USING (ledger_account)
