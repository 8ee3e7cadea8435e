"""Spark jobs for a bank's general ledger.

The package stages raw CSV feeds, builds the daily turnover and balance marts,
produces the monthly trial balance (form 101), and exchanges it as CSV. Every
calculation is a DataFrame transformation in exact decimal arithmetic, so a
whole date range is one Spark plan rather than one call per day.

Layout:

* ``functions`` - column expressions (money casts, code padding, date parsing,
  text decoding, side signs).
* ``sources`` - readers for the delivered tables, the raw feed lines and the
  exported report file.
* ``operators`` - DataFrame-to-DataFrame building blocks: postings and legs,
  account versions, exchange rates, turnover, balances, form 101, data
  quality checks and feed staging.
* ``plans`` - jobs that write tables: marts with day replacement, the audit
  log, staging loads, month close, report export and re-import.
* ``streaming`` - Structured Streaming jobs that keep the marts and the
  staging tables current as files arrive.
"""

__version__ = "0.1.0"
