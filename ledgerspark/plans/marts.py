"""Mart jobs: turnover, balances and form 101, each writing its table and an audit record.

Tables are Parquet datasets partitioned by day (the report by ``to_date``,
which identifies its period). Every job replaces exactly the slice it
recomputes, so reruns are idempotent and days outside the slice keep their
rows.

The balance table has a row for each stretch of days on which a balance stays as
it is, so that it grows with movements and not with accounts times days. Its
partitions are named by their first day and hold until the next one begins:
restating balances from some day adds a partition there and leaves earlier ones
alone. :func:`read_balance` gives the rows of single days.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import SEED_DAY, as_date, report_period
from ledgerspark.operators import accounts as A
from ledgerspark.operators.balances import BALANCE_COLUMNS, balance_periods, each_day, on_days, opening_seed
from ledgerspark.operators.inputs import Ledger
from ledgerspark.operators.quality import constraint_check
from ledgerspark.operators.report import REPORT_COLUMNS, balance_days, form_101
from ledgerspark.operators.turnover import TURNOVER_COLUMNS, turnover
from ledgerspark.plans import storage
from ledgerspark.plans.audit import audited
from ledgerspark.plans.workspace import cut

TURNOVER_SCHEMA = ("on_date date, account_rk bigint, credit_amount decimal(23,8), "
                   "credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
BALANCE_SCHEMA = "on_date date, account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)"
STORED_BALANCE_SCHEMA = ("account_rk bigint, since date, until date, balance_out decimal(23,8), balance_out_rub decimal(23,8), "
                         "stored_from date")
REPORT_SCHEMA = ("from_date date, to_date date, chapter string, ledger_account string, characteristic string, "
                 + ", ".join(f"{c} decimal(23,8)" for c in REPORT_COLUMNS[5:]))

TURNOVER_TABLE = "dm_account_turnover_f"
BALANCE_TABLE = "dm_account_balance_f"
REPORT_TABLE = "dm_f101_round_f"


@dataclass(frozen=True)
class MartPaths:
    """Locations of the mart tables and the audit log under one folder."""

    root: str

    @property
    def turnover(self) -> str:
        return f"{self.root}/{TURNOVER_TABLE}"

    @property
    def balance(self) -> str:
        return f"{self.root}/{BALANCE_TABLE}"

    @property
    def report(self) -> str:
        return f"{self.root}/{REPORT_TABLE}"

    @property
    def audit(self) -> str:
        return f"{self.root}/logs_table"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"


def read_turnover(spark: SparkSession, paths: MartPaths) -> DataFrame:
    return storage.read_or_empty(spark, paths.turnover, TURNOVER_SCHEMA).select(*TURNOVER_COLUMNS)


def read_balance(spark: SparkSession, paths: MartPaths) -> DataFrame:
    """Stored balances, a row for each account and day."""
    return each_day(read_balance_periods(spark, paths)).select(*BALANCE_COLUMNS)


def read_balance_on(spark: SparkSession, paths: MartPaths, days) -> DataFrame:
    """Stored balances of the given days only; other partitions are not read."""
    return on_days(read_balance_periods(spark, paths, days), days).select(*BALANCE_COLUMNS)


def read_balance_periods(spark: SparkSession, paths: MartPaths, days=None) -> DataFrame:
    """Stored balances, a row for each stretch of days on which one stays as it is; with ``days``, at least those that hold on them."""
    starts = storage.partition_days(spark, paths.balance, "stored_from")
    rows = storage.read_or_empty(spark, paths.balance, STORED_BALANCE_SCHEMA)
    wanted = set(starts)
    if days is not None:
        wanted = {max((s for s in starts if s <= as_date(day)), default=None) for day in days} - {None}
        rows = rows.filter(F.col("stored_from").isin(*wanted))
    ends = F.lit(None).cast("date")
    for first, following in zip(starts, starts[1:]):
        if first in wanted:
            ends = F.when(F.col("stored_from") == F.lit(first), F.lit(following - _dt.timedelta(days=1))).otherwise(ends)
    return rows.withColumn("until", F.least("until", ends)).filter(F.col("since") <= F.col("until")).drop("stored_from")


def balances_filled_to(spark: SparkSession, paths: MartPaths) -> _dt.date | None:
    """The last day with stored balances."""
    return read_balance_periods(spark, paths).agg(F.max("until")).first()[0]


def _replace_balances(spark: SparkSession, periods: DataFrame, paths: MartPaths, start: _dt.date, end: _dt.date) -> None:
    """Make the balance table hold exactly ``periods`` on the days in [start, end]."""
    stored, after = storage.partition_days(spark, paths.balance, "stored_from"), end + _dt.timedelta(days=1)
    if stored and stored[0] < after and after not in stored:
        # Later days of the partition that holds on the last day move to their own.
        later = read_balance_periods(spark, paths, [end]).filter(F.col("until") >= F.lit(after))
        if not later.isEmpty():
            later = later.withColumns({"since": F.greatest("since", F.lit(after)), "stored_from": F.lit(after)})
            storage.replace_as_dealt(spark, later, paths.balance, "stored_from", [after])
    # Partitions end with their month, so that few are read for single days.
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    starts = [day for day in days if day == start or day.day == 1 or day in stored]
    ends = [day - _dt.timedelta(days=1) for day in starts[1:]] + [end]
    parts = F.array(*[F.struct(F.lit(first).alias("stored_from"), F.lit(last).alias("last")) for first, last in zip(starts, ends)])
    rows = periods.withColumn("part", F.explode(F.filter(parts, lambda p: (p["stored_from"] <= F.col("until")) & (p["last"] >= F.col("since")))))
    rows = rows.select("account_rk", F.greatest("since", "part.stored_from").alias("since"), F.least("until", "part.last").alias("until"),
                       "balance_out", "balance_out_rub", "part.stored_from")
    storage.replace_as_dealt(spark, rows, paths.balance, "stored_from", starts)
    if start not in storage.partition_days(spark, paths.balance, "stored_from"):
        storage.empty_partition(spark, rows, paths.balance, "stored_from", start)  # ends the rows of the partition before


def write_daily_balances(spark: SparkSession, paths: MartPaths, target: str, start, end) -> None:
    """Replace [start, end] in a table with a row for each account and day, partitioned by day, for tools that need one."""
    within = {"since": F.greatest("since", F.lit(as_date(start))), "until": F.least("until", F.lit(as_date(end)))}
    periods = read_balance_periods(spark, paths).withColumns(within).filter(F.col("since") <= F.col("until"))
    storage.replace_periods(spark, periods, target, start, end)


def read_report(spark: SparkSession, paths: MartPaths) -> DataFrame:
    return storage.read_or_empty(spark, paths.report, REPORT_SCHEMA).select(*REPORT_COLUMNS)


def fill_turnover(spark: SparkSession, ledger: Ledger, paths: MartPaths, start, end) -> None:
    """Recompute turnover for every day in [start, end]; days left without movement are cleared."""
    start, end = as_date(start), as_date(end)
    with audited(spark, paths.audit, f"turnover {start}..{end} -> {TURNOVER_TABLE}"):
        df = turnover(ledger.postings, ledger.clean_accounts, ledger.rates, start, end)
        storage.replace_days(spark, df.select(*TURNOVER_COLUMNS), paths.turnover, start, end)


def refill_turnover(spark: SparkSession, ledger: Ledger, paths: MartPaths, days) -> None:
    """Recompute turnover for the listed days only, e.g. those that a late delivery touches."""
    days = sorted(as_date(d) for d in days)
    with audited(spark, paths.audit, f"turnover {', '.join(map(str, days))} -> {TURNOVER_TABLE}"):
        touched = ledger.postings.filter(F.col("oper_date").isin(days))
        df = turnover(touched, ledger.clean_accounts, ledger.rates, days[0], days[-1])
        storage.replace_partitions(spark, df.select(*TURNOVER_COLUMNS), paths.turnover, "on_date", days)


def seed_balances(spark: SparkSession, ledger: Ledger, paths: MartPaths, seed_day=SEED_DAY) -> None:
    """Replace the snapshot day in the balance mart with the opening seed."""
    seed_day = as_date(seed_day)
    with audited(spark, paths.audit, f"seed {seed_day} -> {BALANCE_TABLE}"):
        df = opening_seed(ledger.balances, ledger.clean_accounts, ledger.rates, seed_day)
        _replace_balances(spark, df.withColumns({"since": F.col("on_date"), "until": F.col("on_date")}), paths, seed_day, seed_day)


def fill_balances(spark: SparkSession, ledger: Ledger, paths: MartPaths, start, end,
                  from_turnover_mart: bool = False) -> None:
    """Roll balances forward over [start, end] from the stored balances of the day before.

    With ``from_turnover_mart`` the daily movements come from the stored
    turnover mart instead of the postings, e.g. right after the days a late
    file touched were recomputed.
    """
    start, end = as_date(start), as_date(end)
    with audited(spark, paths.audit, f"balance {start}..{end} -> {BALANCE_TABLE}"):
        # Its partition begins before ``start`` and is not overwritten.
        previous = read_balance_on(spark, paths, [start - _dt.timedelta(days=1)])
        sums = None
        if from_turnover_mart:
            sums = read_turnover(spark, paths).select(
                F.col("on_date").alias("oper_date"), "account_rk", "credit_amount", "debet_amount")
        periods = balance_periods(ledger.postings, ledger.clean_accounts, ledger.rates, start, end, previous, sums)
        _replace_balances(spark, periods, paths, start, end)


def _chunks(start: _dt.date, end: _dt.date, days: int):
    cur = start
    while cur <= end:
        last = min(end, cur + _dt.timedelta(days=days - 1))
        yield cur, last
        cur = last + _dt.timedelta(days=1)


PROGRESS_SCHEMA = "job string, run_id string, written_to date, finished boolean"


def fill_balances_resumable(spark: SparkSession, ledger: Ledger, paths: MartPaths, start, end,
                            chunk_days: int = 31, on_chunk_written=None) -> None:
    """Balance backfill in chunks that survives being stopped at any point.

    After a chunk's days are written, their last day is appended to the progress
    table. A restart goes on with the day after the last recorded one, from its
    stored balances; a chunk stopped mid-write is simply overwritten. Once the
    range is finished, the next call computes all of it anew. ``on_chunk_written``
    is called after each progress record, e.g. to report progress.
    """
    start, end = as_date(start), as_date(end)
    job = f"balance:{start}:{end}"
    stopped = (storage.read_or_empty(spark, paths.progress, PROGRESS_SCHEMA).filter(F.col("job") == job)
               .groupBy("run_id").agg(F.max("written_to").alias("written_to"), F.bool_or("finished").alias("finished"))
               .filter(~F.col("finished")).first())
    run_id = stopped.run_id if stopped else uuid.uuid4().hex
    first = stopped.written_to + _dt.timedelta(days=1) if stopped else start
    for lo, hi in _chunks(first, end, chunk_days):
        fill_balances(spark, ledger, paths, lo, hi)
        storage.append(storage.one_row(spark, PROGRESS_SCHEMA, (job, run_id, hi, hi == end)), paths.progress)
        if on_chunk_written is not None:
            on_chunk_written(lo, hi)


def fill_report(spark: SparkSession, ledger: Ledger, paths: MartPaths, report_days, compat: bool = False) -> None:
    """Recompute form 101 for each report date and replace those periods in the report table.

    With ``compat`` the original report's behaviour is kept: a period omits
    every ledger account already present in the table for another period.
    """
    report_days = [as_date(d) for d in report_days]
    ends = [report_period(d)[1] for d in report_days]
    label = ",".join(str(d) for d in report_days)
    with audited(spark, paths.audit, f"form 101 {label} -> {REPORT_TABLE}"):
        df = form_101(ledger.accounts, ledger.clean_accounts, read_balance_on(spark, paths, balance_days(report_days, compat)),
                      read_turnover(spark, paths), ledger.chart, report_days, compat=compat)
        if compat:
            earlier = read_report(spark, paths).filter(~F.col("to_date").isin(*ends)).select("ledger_account")
            earlier = cut(earlier.distinct())
            df = df.join(earlier, "ledger_account", "left_anti")
        storage.replace_partitions(spark, df.select(*REPORT_COLUMNS), paths.report, "to_date", ends)


def restate_rates(spark: SparkSession, ledger: Ledger, paths: MartPaths, late: DataFrame, report_days) -> None:
    """Bring the filled marts and reports up to date after ``late`` rate rows arrived for ``ledger``.

    Turnover is computed anew on the days that the new rows cover, balances from the
    first of them on, and the reports of ``report_days`` that end on or after it. Earlier days are not rewritten.
    """
    late = cut(late)
    filled_to = balances_filled_to(spark, paths)
    with audited(spark, paths.audit, "restate after late exchange rates"):
        covered = late.where(F.col("data_actual_end_date") >= F.col("data_actual_date")).select(F.explode(F.sequence(
            F.greatest("data_actual_date", F.lit(SEED_DAY)), F.least("data_actual_end_date", F.lit(filled_to)))).alias("day"))
        days = sorted(r.day for r in covered.distinct().collect())  # at most the days that are filled
        if not days:
            return
        current, first = ledger.with_rates(ledger.rates.unionByName(late)), SEED_DAY + _dt.timedelta(days=1)
        if days[0] == SEED_DAY:
            seed_balances(spark, current, paths, SEED_DAY)
        moved = [d for d in days if d >= first]
        if moved:
            refill_turnover(spark, current, paths, moved)
        fill_balances(spark, current, paths, max(days[0], first), filled_to, from_turnover_mart=True)
        fill_report(spark, current, paths, [d for d in report_days if report_period(d)[1] >= days[0]])


def refuse_violations(spark: SparkSession, ledger: Ledger, paths: MartPaths) -> None:
    """Raise, and log, if the delivered tables break a staging rule (see ``constraint_check``)."""
    with audited(spark, paths.audit, "check delivered tables"):
        found = constraint_check(ledger.tables()).collect()  # at most a row per table and rule
        if found:
            raise ValueError("delivered tables break rules: " + ", ".join(
                f"{r.table_name} {r.rule} ({r.violations} rows)" for r in found))


def close_month(spark: SparkSession, ledger: Ledger, paths: MartPaths, report_day, seed_day=SEED_DAY,
                accept_violations: bool = False) -> None:
    """Seed (when the period starts after the snapshot day), turnover, balances and form 101.

    Each step runs only if the previous one succeeded; a failing step is
    audited and re-raised, which stops the later steps. Nothing is written if
    the delivered tables break a staging rule, unless ``accept_violations``:
    then the marts follow the documented treatment of conflicting rows.
    """
    if not accept_violations:
        refuse_violations(spark, ledger, paths)
    start, end, opening = report_period(report_day)
    seed_day = as_date(seed_day)
    if opening == seed_day:
        seed_balances(spark, ledger, paths, seed_day)
    fill_turnover(spark, ledger, paths, start, end)
    fill_balances(spark, ledger, paths, start, end, from_turnover_mart=True)
    fill_report(spark, ledger, paths, [report_day])


def repair_accounts(spark: SparkSession, versions: DataFrame, folder: str) -> DataFrame:
    """Write ``accounts``, the repaired versions, and ``set_aside``, the distinct rows of ambiguous accounts, under ``folder``."""
    ambiguous = versions.select(*A.VERSION_COLUMNS).dropDuplicates().join(A.conflicting_accounts(versions), "account_rk", "left_semi")
    storage.overwrite(ambiguous.select(*A.VERSION_COLUMNS), f"{folder}/set_aside")
    storage.overwrite(A.repaired_history(versions), f"{folder}/accounts")
    return spark.read.parquet(f"{folder}/accounts")
