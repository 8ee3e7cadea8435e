"""Standard runs over a folder of delivered tables.

Each function takes a Spark session and the folder holding the delivered
Parquet tables, runs one job with the ledger's default parameters, and
returns its result as a DataFrame. Jobs that write (marts, report, audit)
write into a fresh folder of the workspace (see :mod:`ledgerspark.plans.workspace`)
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import config as C
from ledgerspark.functions.money import RATE
from ledgerspark.operators import accounts as A
from ledgerspark.operators import analysis as AN
from ledgerspark.operators import balances as B
from ledgerspark.operators import postings as P
from ledgerspark.operators import rates as R
from ledgerspark.operators import report as REP
from ledgerspark.operators import turnover as TO
from ledgerspark.operators.inputs import Ledger
from ledgerspark.plans import marts as M
from ledgerspark.plans.workspace import cut, new_run_dir

D = _dt.date


def _ledger(spark: SparkSession, root: str) -> Ledger:
    return Ledger.from_root(spark, root)


def _paths(spark: SparkSession, label: str) -> M.MartPaths:
    return M.MartPaths(new_run_dir(spark, label))


def _between(df: DataFrame, col: str, start, end) -> DataFrame:
    return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end)))


# ---- account and rate dimensions -------------------------------------------------

def accounts_active_on_date(spark: SparkSession, root: str, day=D(2018, 3, 15)) -> DataFrame:
    """The account version in force on a day, one per account."""
    return A.active_on_date(_ledger(spark, root).clean_accounts, day).select(*A.VERSION_COLUMNS)


def accounts_covering_period(spark: SparkSession, root: str, start=D(2018, 2, 1), end=D(2018, 2, 28)) -> DataFrame:
    """Account versions valid for the whole of a period."""
    return A.covering_period(_ledger(spark, root).accounts, start, end)


def account_day_spine(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Every active account for every day of a range with that day's version attributes."""
    return A.account_day_spine(_ledger(spark, root).clean_accounts, start, end)


def account_rates_on_date(spark: SparkSession, root: str, day=D(2018, 1, 9)) -> DataFrame:
    """Rate that converts each active account's amounts to roubles on a day; 1 where missing."""
    ledger = _ledger(spark, root)
    active = A.active_on_date(ledger.clean_accounts, day).select("account_rk", "currency_rk")
    rates = R.rates_on_date(ledger.rates, day).select(F.col("currency_rk").alias("_c"), F.col("rate").alias("_r"))
    j = active.join(rates, active["currency_rk"] == rates["_c"], "left")
    return j.select("account_rk", "currency_rk",
                    F.coalesce(F.col("_r"), F.lit(1)).cast(RATE).alias("rate"),
                    F.col("_r").isNotNull().alias("has_rate"))


def distinct_ledger_accounts(spark: SparkSession, root: str, start=D(2018, 1, 1), end=D(2018, 1, 31)) -> DataFrame:
    """Ledger-account prefixes that form 101 reports for a period."""
    return A.distinct_ledger_accounts(_ledger(spark, root).accounts, start, end)


def ledger_lookup(spark: SparkSession, root: str, start=D(2018, 4, 1), end=D(2018, 4, 30)) -> DataFrame:
    """Chapter and side for each reported prefix of a period; NULL where the chart lacks it."""
    ledger = _ledger(spark, root)
    period = [(C.as_date(start), C.as_date(end), C.as_date(start) - _dt.timedelta(days=1))]
    prefixes = REP.reported_prefixes(ledger.accounts, period)
    return REP.ledger_lookup(ledger.chart, prefixes, period).select("ledger_account", "chapter", "characteristic")


# ---- postings --------------------------------------------------------------------

def posting_legs(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit legs of distinct postings on active accounts."""
    ledger = _ledger(spark, root)
    return TO.posting_legs_on_active_accounts(ledger.postings, ledger.clean_accounts)


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Postings with identical repeated rows merged."""
    return P.distinct_postings(_ledger(spark, root).postings)


def duplicate_posting_groups(spark: SparkSession, root: str) -> DataFrame:
    """Identical posting rows occurring at least twice, with their count."""
    return P.duplicate_posting_groups(_ledger(spark, root).postings)


def daily_posting_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of the posting feed per business day."""
    return P.daily_posting_totals(_ledger(spark, root).postings)


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings delivered after their business day, per file and day."""
    return P.late_postings(_ledger(spark, root).postings)


def unknown_account_legs(spark: SparkSession, root: str) -> DataFrame:
    """Posting legs that turnover drops, per day and side."""
    ledger = _ledger(spark, root)
    return TO.inactive_legs(ledger.postings, ledger.clean_accounts)


# ---- marts -----------------------------------------------------------------------

def daily_turnover(spark: SparkSession, root: str, day=D(2018, 1, 9)) -> DataFrame:
    """Replace one day of the turnover mart and return it."""
    paths = _paths(spark, "daily_turnover")
    M.fill_turnover(spark, _ledger(spark, root), paths, day, day)
    return M.read_turnover(spark, paths).filter(F.col("on_date") == F.lit(C.as_date(day)))


def turnover_backfill(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Fill the turnover mart for a range in one pass and return the range."""
    paths = _paths(spark, "turnover_backfill")
    M.fill_turnover(spark, _ledger(spark, root), paths, start, end)
    return _between(M.read_turnover(spark, paths), "on_date", start, end)


def opening_balance_seed(spark: SparkSession, root: str, seed_day=C.SEED_DAY) -> DataFrame:
    """Seed the balance mart from the snapshot and return the seed day."""
    paths = _paths(spark, "opening_balance_seed")
    M.seed_balances(spark, _ledger(spark, root), paths, seed_day)
    return M.read_balance_on(spark, paths, [seed_day])


def daily_balance(spark: SparkSession, root: str, day=D(2018, 1, 2), seed_day=C.SEED_DAY) -> DataFrame:
    """Balances of one day, rolled forward from the stored previous day."""
    day = C.as_date(day)
    ledger = _ledger(spark, root)
    paths = _paths(spark, "daily_balance")
    M.seed_balances(spark, ledger, paths, seed_day)
    prev_end = day - _dt.timedelta(days=1)
    first = C.as_date(seed_day) + _dt.timedelta(days=1)
    if prev_end >= first:
        M.fill_turnover(spark, ledger, paths, first, prev_end)
        M.fill_balances(spark, ledger, paths, first, prev_end)
    M.fill_turnover(spark, ledger, paths, day, day)
    M.fill_balances(spark, ledger, paths, day, day)
    return M.read_balance_on(spark, paths, [day])


def balance_backfill(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Seed and roll the balance mart over a range in one plan; return the range."""
    ledger = _ledger(spark, root)
    paths = _paths(spark, "balance_backfill")
    M.seed_balances(spark, ledger, paths)
    M.fill_balances(spark, ledger, paths, C.SEED_DAY + _dt.timedelta(days=1), end)
    return _between(M.read_balance(spark, paths), "on_date", start, end)


class _Stop(Exception):
    """Raised by the restart run to stop the first attempt after its first chunk."""


def balance_backfill_restart(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Stop a chunked backfill after its first chunk, resume it, and return the finished range."""
    ledger = _ledger(spark, root)
    paths = _paths(spark, "balance_backfill_restart")
    M.seed_balances(spark, ledger, paths)
    first = C.SEED_DAY + _dt.timedelta(days=1)

    def stop(lo, hi):
        raise _Stop(f"stopped after {hi}")

    try:
        M.fill_balances_resumable(spark, ledger, paths, first, end, on_chunk_written=stop)
    except _Stop:
        pass
    M.fill_balances_resumable(spark, ledger, paths, first, end)
    return _between(M.read_balance(spark, paths), "on_date", start, end)


def balance_on_date(spark: SparkSession, root: str, day=D(2018, 3, 31)) -> DataFrame:
    """Closing balances of all accounts on one day."""
    ledger = _ledger(spark, root)
    day = C.as_date(day)
    seed = B.opening_seed(ledger.balances, ledger.clean_accounts, ledger.rates, C.SEED_DAY)
    if day == C.SEED_DAY:
        return seed
    periods = B.balance_periods(ledger.postings, ledger.clean_accounts, ledger.rates, C.SEED_DAY + _dt.timedelta(days=1), day, seed)
    return B.on_days(periods, [day]).select(*B.BALANCE_COLUMNS)


def _balance_periods(ledger: Ledger) -> DataFrame:
    """Balances of the seed day and of the standard range, one row for each stretch of days without a movement."""
    seed = B.opening_seed(ledger.balances, ledger.clean_accounts, ledger.rates, C.SEED_DAY)
    rows = B.balance_periods(ledger.postings, ledger.clean_accounts, ledger.rates, C.RANGE_START, C.RANGE_END, seed)
    return seed.withColumns({"since": F.col("on_date"), "until": F.col("on_date")}).drop("on_date").unionByName(rows)


def _balance_rows(ledger: Ledger) -> DataFrame:
    """Balances of the seed day and of every day of the standard range."""
    return B.each_day(_balance_periods(ledger)).select(*B.BALANCE_COLUMNS)


def balance_listing(spark: SparkSession, root: str) -> DataFrame:
    """The balance mart, seed day included, ordered by date then account."""
    # Sorting reads its input twice, first to find how to split it. Stored balances are not computed again for that.
    rows = B.each_day(cut(_balance_periods(_ledger(spark, root)))).select(*B.BALANCE_COLUMNS)
    return rows.orderBy(F.asc_nulls_last("on_date"), F.asc_nulls_last("account_rk"))


# ---- analysis of balances and postings ---------------------------------------------

def account_statements(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Every posting leg of every active account, with the account's balances of the day."""
    ledger = _ledger(spark, root)
    return AN.account_statements(ledger.postings, _balance_periods(ledger), start, end)


def ledger_correspondence(spark: SparkSession, root: str) -> DataFrame:
    """Roubles posted from each debited to each credited ledger account, per month."""
    ledger = _ledger(spark, root)
    return AN.ledger_correspondence(ledger.postings, ledger.clean_accounts, ledger.rates)


def fx_revaluation(spark: SparkSession, root: str, report_days=tuple(D(2018, m, 1) for m in range(2, 8))) -> DataFrame:
    """Foreign-currency balances at month end, valued at the day's rate."""
    ledger = _ledger(spark, root)
    days = [C.report_period(d)[1] for d in report_days]
    return AN.revaluation(B.on_days(_balance_periods(ledger), days), ledger.clean_accounts, ledger.rates, days)


def open_currency_position(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Assets less liabilities per foreign currency and day."""
    ledger = _ledger(spark, root)
    return AN.open_position(_balance_rows(ledger), ledger.clean_accounts, ledger.rates, ledger.currencies, start, end)


def monthly_account_summary(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Average, lowest and highest daily balance of each account per month, and its overdrawn days."""
    return AN.monthly_summary(_balance_periods(_ledger(spark, root)), start, end)


def reversal_matching(spark: SparkSession, root: str) -> DataFrame:
    """Every reversing posting with the day of the posting that it cancels."""
    return AN.match_reversals(_ledger(spark, root).postings)


def account_history_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write account versions that never overlap, and beside them the rows of accounts with conflicting versions; return the former."""
    return M.repair_accounts(spark, _ledger(spark, root).accounts, new_run_dir(spark, "account_history"))


# ---- form 101 ----------------------------------------------------------------------

def _report(spark: SparkSession, root: str, label: str, report_days, compat: bool = False) -> M.MartPaths:
    ledger = _ledger(spark, root)
    paths = _paths(spark, label)
    periods = [C.report_period(d) for d in report_days]
    start = min(p[0] for p in periods)
    end = max(p[1] for p in periods)
    M.seed_balances(spark, ledger, paths, C.SEED_DAY)
    first = C.SEED_DAY + _dt.timedelta(days=1)
    M.fill_turnover(spark, ledger, paths, min(start, first), end)
    M.fill_balances(spark, ledger, paths, first, end, from_turnover_mart=True)
    for d in ([[d] for d in report_days] if compat else [list(report_days)]):
        M.fill_report(spark, ledger, paths, d, compat=compat)
    return paths


def form_101(spark: SparkSession, root: str, report_day=D(2018, 2, 1)) -> DataFrame:
    """Form 101 for the month before the report date."""
    paths = _report(spark, root, "form_101", [report_day])
    return M.read_report(spark, paths)


def form_101_range(spark: SparkSession, root: str,
                   report_days=tuple(D(2018, m, 1) for m in range(2, 8))) -> DataFrame:
    """Form 101 for every month of a range in one job."""
    paths = _report(spark, root, "form_101_range", list(report_days))
    return M.read_report(spark, paths)


def form_101_compat(spark: SparkSession, root: str, report_days=(D(2018, 2, 1), D(2018, 3, 1))) -> DataFrame:
    """Form 101 with the original report's closing and existence-check behaviour, two months in turn."""
    paths = _report(spark, root, "form_101_compat", list(report_days), compat=True)
    return M.read_report(spark, paths)


def form_101_reconciliation(spark: SparkSession, root: str, report_day=D(2018, 2, 1)) -> DataFrame:
    """Roll-forward residuals of form 101's asset and liability rows."""
    return REP.reconciliation(form_101(spark, root, report_day))


# ---- data quality -------------------------------------------------------------------

def _dimensions(spark: SparkSession, root: str) -> dict:
    return {name: df for name, df in _ledger(spark, root).tables().items() if name != "ledger_postings"}


def rate_coverage_gaps(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Foreign-currency account-days that would be converted at rate 1 for lack of a rate."""
    from ledgerspark.operators.quality import rate_coverage_gaps as gaps

    ledger = _ledger(spark, root)
    return gaps(ledger.clean_accounts, ledger.rates, start, end)


def unmatched_opening_balances(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot balances whose account is missing from the account dimension."""
    from ledgerspark.operators.quality import unmatched_opening_balances as unmatched

    ledger = _ledger(spark, root)
    return unmatched(ledger.balances, ledger.accounts, C.SEED_DAY)


def chart_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ledger prefixes used by accounts but absent from the chart of accounts."""
    from ledgerspark.operators.quality import chart_coverage_gaps as gaps

    ledger = _ledger(spark, root)
    return gaps(ledger.accounts, ledger.chart)


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered with two or more different rows."""
    from ledgerspark.operators.quality import key_conflicts as conflicts

    return conflicts(_dimensions(spark, root))


def version_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping account versions and rate intervals."""
    from ledgerspark.operators.quality import version_overlaps as overlaps

    return overlaps(_dimensions(spark, root))


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the staging rules per table and rule."""
    from ledgerspark.operators.quality import constraint_check as check

    return check(_ledger(spark, root).tables())


def pad_currency_code(spark: SparkSession, root: str) -> DataFrame:
    """Currency codes normalised to three-digit text."""
    from ledgerspark.operators.quality import padded_currency_codes

    return padded_currency_codes(_ledger(spark, root).currencies)


# ---- raw feeds and staging ----------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    from ledgerspark.sources.tables import FEED_LINES, read_table

    return read_table(spark, root, FEED_LINES)


def csv_encoding_scan(spark: SparkSession, root: str) -> DataFrame:
    """Encoding and shape of each delivered file."""
    from ledgerspark.sources.feeds import file_facts

    return file_facts(_lines(spark, root)).select("file_name", "encoding", "data_lines", "header_fields", "crlf")


def csv_dir_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every data line under its header name."""
    from ledgerspark.sources.feeds import fields

    return fields(_lines(spark, root))


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Delivered fields that count as missing."""
    from ledgerspark.functions.text import is_null_token
    from ledgerspark.sources.feeds import fields

    f = fields(_lines(spark, root))
    return f.filter(F.col("value").isNull() | is_null_token("value")).select(
        "file_name", "line_no", "column_name", "value")


def parse_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date fields of the delivered feeds parsed, with invalid values flagged."""
    from ledgerspark.functions.dates import parse_mixed_date
    from ledgerspark.sources.feeds import fields

    f = fields(_lines(spark, root)).filter(F.lower(F.col("column_name")).contains("date"))
    parsed = parse_mixed_date("value")
    return f.select("file_name", "line_no", "column_name", "value", parsed.alias("parsed"),
                    parsed.isNotNull().alias("valid"))


def feed_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's header against its feed's expected columns."""
    from ledgerspark.sources.feeds import header_check

    return header_check(_lines(spark, root))


def _staging_paths(spark: SparkSession, label: str):
    from ledgerspark.plans.staging import StagingPaths

    return StagingPaths(new_run_dir(spark, label))


def staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all delivered feeds into typed staging tables; per-feed summary."""
    from ledgerspark.plans.staging import run_staging

    return run_staging(spark, _lines(spark, root), _staging_paths(spark, "staging_load"))


def staging_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that staging rejects, with the first rule they break."""
    from ledgerspark.plans.staging import read_quarantine, run_staging

    paths = _staging_paths(spark, "staging_quarantine")
    run_staging(spark, _lines(spark, root), paths)
    return read_quarantine(spark, paths)


class _StagingStop(Exception):
    """Raised to stop the first staging attempt after its first published table."""


def staging_load_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop a staging run after its first published table, start again, return the summary."""
    from ledgerspark.plans.staging import run_staging

    paths = _staging_paths(spark, "staging_load_restart")
    lines = _lines(spark, root)

    def stop(table):
        raise _StagingStop(table)

    try:
        run_staging(spark, lines, paths, on_published=stop)
    except _StagingStop:
        pass
    return run_staging(spark, lines, paths)


def _load_one(spark: SparkSession, root: str, feed: str) -> DataFrame:
    from ledgerspark.plans.staging import read_staged, run_staging

    paths = _staging_paths(spark, f"load_{feed}")
    run_staging(spark, _lines(spark, root), paths, feeds=[feed])
    return read_staged(spark, paths, feed)


def load_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Stage the account-version feed."""
    return _load_one(spark, root, "md_account_d")


def load_balances(spark: SparkSession, root: str) -> DataFrame:
    """Stage the opening-balance feed."""
    return _load_one(spark, root, "ft_balance_f")


def load_postings(spark: SparkSession, root: str) -> DataFrame:
    """Stage the posting feed (full refresh)."""
    return _load_one(spark, root, "ft_posting_f")


def load_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Stage the currency feed with padded codes."""
    return _load_one(spark, root, "md_currency_d")


def load_rates(spark: SparkSession, root: str) -> DataFrame:
    """Stage the exchange-rate feed."""
    return _load_one(spark, root, "md_exchange_rate_d")


def constrained_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the delivered tables that keep their rules and refuse the others; one row per table."""
    from ledgerspark.plans.loading import load_tables

    paths = _paths(spark, "constrained_load")
    return load_tables(spark, _ledger(spark, root).tables(), f"{paths.root}/tables", paths.audit)


def load_ledger_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Stage the chart-of-accounts feed."""
    return _load_one(spark, root, "md_ledger_account_s")


# ---- report exchange and month close --------------------------------------------------------

def report_export(spark: SparkSession, root: str, report_day=D(2018, 2, 1)) -> DataFrame:
    """Export form 101 to CSV and return the file's data lines read back."""
    from ledgerspark.plans.exchange import export_report, read_export

    paths = _report(spark, root, "report_export", [report_day])
    target = f"{paths.root}/export/dm_f101_round_f.csv"
    export_report(spark, M.read_report(spark, paths), target, paths.audit)
    return read_export(spark, target)


def export_import_roundtrip(spark: SparkSession, root: str, report_day=D(2018, 2, 1)) -> DataFrame:
    """Export form 101, import the unedited file into an empty clone, return the clone."""
    from ledgerspark.plans.exchange import export_report, import_report, read_clone

    paths = _report(spark, root, "export_import_roundtrip", [report_day])
    target = f"{paths.root}/export/dm_f101_round_f.csv"
    export_report(spark, M.read_report(spark, paths), target, paths.audit)
    clone = f"{paths.root}/dm_f101_round_f_v2"
    import_report(spark, target, clone, paths.audit)
    return read_clone(spark, clone)


def month_close(spark: SparkSession, root: str, report_day=D(2018, 2, 1)) -> DataFrame:
    """Close one month: seed, turnover, balances, form 101 and the exported file; return the report."""
    from ledgerspark.plans.exchange import export_report

    ledger = _ledger(spark, root)
    paths = _paths(spark, "month_close")
    M.close_month(spark, ledger, paths, report_day, accept_violations=True)
    end = C.report_period(report_day)[1]
    report = M.read_report(spark, paths).filter(F.col("to_date") == F.lit(end))
    export_report(spark, report, f"{paths.root}/export/dm_f101_round_f.csv", paths.audit)
    return report


# ---- checks over the stored marts ---------------------------------------------------------

def balance_roll_forward_check(spark: SparkSession, root: str, start=C.RANGE_START, end=C.RANGE_END) -> DataFrame:
    """Fill the marts for the range, then list stored balance days that do not roll forward (none expected)."""
    ledger = _ledger(spark, root)
    paths = _paths(spark, "balance_roll_forward_check")
    M.seed_balances(spark, ledger, paths, C.as_date(start) - _dt.timedelta(days=1))
    M.fill_turnover(spark, ledger, paths, start, end)
    M.fill_balances(spark, ledger, paths, start, end)
    return B.roll_forward_breaks(M.read_balance(spark, paths), M.read_turnover(spark, paths),
                                 ledger.clean_accounts, start, end)


def ledger_totals_by_chapter(spark: SparkSession, root: str,
                             report_days=tuple(D(2018, m, 1) for m in range(2, 8))) -> DataFrame:
    """Form 101 totals per month, chapter and side."""
    return REP.totals_by_chapter(form_101_range(spark, root, report_days))


# ---- whole chains -------------------------------------------------------------------------

def feeds_to_reports(spark: SparkSession, root: str, report_days=tuple(D(2018, m, 1) for m in (2, 3, 4))) -> DataFrame:
    """Stage the delivered feeds, fill both marts from them, and report and export every month."""
    from ledgerspark.plans.reporting import report_deliveries

    paths = _paths(spark, "feeds_to_reports")
    report_deliveries(spark, _lines(spark, root), paths.root, list(report_days))
    return M.read_report(spark, paths)


def rate_gap_restatement(spark: SparkSession, root: str, report_days=tuple(D(2018, m, 1) for m in range(2, 8))) -> DataFrame:
    """Report lines that change when missing rates are delivered late as the last known ones."""
    ledger, paths = _ledger(spark, root), _report(spark, root, "rate_gap_restatement", list(report_days))
    before = M.read_report(spark, paths).checkpoint()
    late = R.carried_rates(ledger.rates, C.SEED_DAY, max(C.report_period(d)[1] for d in report_days))
    M.restate_rates(spark, ledger, paths, late, list(report_days))
    return REP.changed_totals(before, M.read_report(spark, paths))
