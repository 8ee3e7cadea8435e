"""The delivered ledger tables, one Parquet dataset each under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTINGS = "ledger_postings"
ACCOUNTS = "account_versions"
BALANCES = "opening_balances"
RATES = "exchange_rates"
CURRENCIES = "currencies"
CHART = "ledger_chart"
FEED_LINES = "feed_lines"

TABLES = (POSTINGS, ACCOUNTS, BALANCES, RATES, CURRENCIES, CHART, FEED_LINES)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table; Parquet keeps its column types, so nothing is inferred."""
    return spark.read.parquet(table_path(root, name))


class LedgerTables:
    """Lazy handles on the delivered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def postings(self) -> DataFrame:
        return self._read(POSTINGS)

    @property
    def accounts(self) -> DataFrame:
        return self._read(ACCOUNTS)

    @property
    def balances(self) -> DataFrame:
        return self._read(BALANCES)

    @property
    def rates(self) -> DataFrame:
        return self._read(RATES)

    @property
    def currencies(self) -> DataFrame:
        return self._read(CURRENCIES)

    @property
    def chart(self) -> DataFrame:
        return self._read(CHART)

    @property
    def feed_lines(self) -> DataFrame:
        return self._read(FEED_LINES)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table with its column names and types.

    For large tables give a numeric ``partition_column`` with bounds so that
    the read is split over ``num_partitions`` parallel queries.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
