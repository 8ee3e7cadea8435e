"""Writing tables with Spark's file writers.

Marts are Parquet datasets partitioned by day. Replacing a slice of days
overwrites exactly those partitions (dynamic partition overwrite) and writes
an empty slice for requested days that no longer have rows, so stale rows
never survive a rerun and days outside the slice are untouched.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MODE = "spark.sql.sources.partitionOverwriteMode"
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_SHARE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SPLIT = "spark.sql.files.maxPartitionBytes"
BLOCK_DAYS = 31
# What one task reads from a shuffle and from files. Compressed ledger rows take far
# more memory in aggregations, windows and sorts, and balances become a row for each day.
SHARE_BYTES = 8 * 2**20
SPLIT_BYTES = 32 * 2**20


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions present in the written data, for writes of this session.

    Pass the session of the DataFrame being written: inside a streaming
    micro-batch that is the stream's own session, not the one that started it.
    """
    before = spark.conf.get(_MODE, "static")
    spark.conf.set(_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_MODE, before)


@contextlib.contextmanager
def small_shares(spark: SparkSession):
    """Let tasks of this session read at most about ``SHARE_BYTES`` of a shuffle or ``SPLIT_BYTES`` of files, so that larger tables mean more tasks, not larger ones."""
    before = {name: spark.conf.get(name) for name in (_SHARE, _SPLIT)}
    spark.conf.set(_SHARE, str(SHARE_BYTES))
    spark.conf.set(_SPLIT, str(SPLIT_BYTES))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_frame(spark, schema)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """An empty DataFrame of a DDL schema, built on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in _fields(schema)])


def by_day_layout(df: DataFrame, day_col: str) -> DataFrame:
    """Cluster rows by day before a day-partitioned write.

    Without it every task writes a file into every day it holds, giving
    tasks x days small files. Adaptive execution merges small days into one
    task and splits a day that is too large for one.
    """
    return df.hint("rebalance", day_col)


def day_blocks(periods: DataFrame, start) -> DataFrame:
    """A row with its ``on_date`` for every day from ``since`` to ``until``, clustered by blocks of ``BLOCK_DAYS`` days.

    A row crosses the shuffle once for each block that it touches and becomes days
    after it. Adaptive execution splits a large block, so a task writes few, large files.
    """
    block = lambda day: F.floor(F.datediff(day, F.lit(_as_date(start))) / BLOCK_DAYS).cast("int")
    first = F.date_add(F.lit(_as_date(start)), F.col("block") * BLOCK_DAYS)
    cut = periods.withColumn("block", F.explode(F.sequence(block("since"), block("until"))))
    cut = cut.withColumns({"since": F.greatest("since", first), "until": F.least("until", F.date_add(first, BLOCK_DAYS - 1))})
    return cut.hint("rebalance", "block").withColumn("on_date", F.explode(F.sequence("since", "until"))).drop("since", "until", "block")


def replace_days(spark: SparkSession, df: DataFrame, path: str, start, end, day_col: str = "on_date") -> None:
    """Make the table at ``path`` hold exactly ``df``'s rows for days in [start, end]."""
    replace_partitions(spark, df, path, day_col, _days(start, end))


def replace_periods(spark: SparkSession, periods: DataFrame, path: str, start, end) -> None:
    """Like :func:`replace_days`, for rows that stand for every day from ``since`` to ``until``."""
    replace_as_dealt(spark, day_blocks(periods, start), path, "on_date", _days(start, end))


def replace_as_dealt(spark: SparkSession, df: DataFrame, path: str, day_col: str, values) -> None:
    """Like :func:`replace_partitions`, for rows already dealt to tasks that each hold few partitions. All rows must lie in the listed ones."""
    conf = df.sparkSession.conf
    before = conf.get(_WRITERS, "0")
    conf.set(_WRITERS, str(2 * BLOCK_DAYS))  # a file for each partition of a task, so that tasks need not sort
    try:
        _replace(spark, df, path, day_col, values)
    finally:
        conf.set(_WRITERS, before)


def partition_days(spark: SparkSession, path: str, day_col: str) -> list[_dt.date]:
    """The days that have a partition in the table at ``path``, empty ones included, in order."""
    if not exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return sorted(_as_date(name.split("=", 1)[1]) for name in names if name.startswith(f"{day_col}="))


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, day_col: str, values) -> None:
    """Make the table at ``path`` hold exactly ``df``'s rows for the listed partition values.

    Partitions of produced values are overwritten; listed values that held
    rows before but produce none now are overwritten with an empty slice.
    Other partitions are left as they were.
    """
    _replace(spark, by_day_layout(df.filter(F.col(day_col).isin(*{_as_date(v) for v in values})), day_col), path, day_col, values)


def _replace(spark: SparkSession, df: DataFrame, path: str, day_col: str, values) -> None:
    wanted = {_as_date(v).isoformat() for v in values}

    def files() -> dict[str, str]:
        if not exists(spark, path):
            return {}
        found = {f: f.rsplit(f"/{day_col}=", 1)[-1].split("/")[0] for f in spark.read.schema(df.schema).parquet(path).inputFiles()}
        return {f: day for f, day in found.items() if day in wanted}

    before = files()
    with dynamic_overwrite(df.sparkSession), small_shares(df.sparkSession):
        df.write.mode("overwrite").partitionBy(day_col).option("compression", "zstd").parquet(path)
    # A partition that still has a file of before got no new rows.
    for day in sorted({day for f, day in files().items() if f in before} if before else ()):
        empty_partition(spark, df, path, day_col, day)


def empty_partition(spark: SparkSession, df: DataFrame, path: str, day_col: str, day) -> None:
    """Leave the partition of ``day`` without rows; ``df`` gives the columns."""
    empty = empty_frame(spark, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name != day_col))
    empty.write.mode("overwrite").parquet(f"{path}/{day_col}={_as_date(day)}")


def _days(start, end) -> list[_dt.date]:
    start, end = _as_date(start), _as_date(end)
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _fields(schema: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL schema; commas inside type parentheses do not split."""
    parts = re.split(r",\s*(?![^()]*\))", schema)
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def one_row(spark: SparkSession, schema: str, values) -> DataFrame:
    """A one-row DataFrame built from literals on the JVM side (no Python worker is started)."""
    cols = [F.lit(v).cast(t).alias(n) for (n, t), v in zip(_fields(schema), values)]
    return spark.range(1).select(*cols)


def overwrite(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_by_name(spark: SparkSession, df: DataFrame, path: str, schema: str) -> None:
    """Append ``df`` to the table at ``path``, matching columns by name and casting to its types.

    Columns the table does not have are refused before anything is written;
    table columns the frame lacks are written as NULL.
    """
    fields = _fields(schema)
    known = {n for n, _ in fields}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    cols = [(F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in fields]
    df.select(*cols).write.mode("append").parquet(path)


def _as_date(v) -> _dt.date:
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table, matched by column name, in batched inserts."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
