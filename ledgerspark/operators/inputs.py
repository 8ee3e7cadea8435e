"""The set of input DataFrames that the ledger jobs read."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.accounts import clean_versions
from ledgerspark.sources import tables as T


@dataclass(frozen=True)
class Ledger:
    """Postings, account versions, balances, rates, currencies and chart of accounts."""

    postings: DataFrame
    accounts: DataFrame
    balances: DataFrame
    rates: DataFrame
    chart: DataFrame
    currencies: DataFrame | None = None

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Ledger":
        return cls(
            postings=T.read_table(spark, root, T.POSTINGS),
            accounts=T.read_table(spark, root, T.ACCOUNTS),
            balances=T.read_table(spark, root, T.BALANCES),
            rates=T.read_table(spark, root, T.RATES),
            chart=T.read_table(spark, root, T.CHART),
            currencies=T.read_table(spark, root, T.CURRENCIES),
        )

    def with_postings(self, postings: DataFrame) -> "Ledger":
        return replace(self, postings=postings)

    def with_rates(self, rates: DataFrame) -> "Ledger":
        return replace(self, rates=rates)

    def tables(self) -> dict[str, DataFrame]:
        """The delivered tables by name, without those that are absent."""
        named = {"account_versions": self.accounts, "opening_balances": self.balances, "exchange_rates": self.rates,
                 "currencies": self.currencies, "ledger_chart": self.chart, "ledger_postings": self.postings}
        return {name: df for name, df in named.items() if df is not None}

    @property
    def clean_accounts(self) -> DataFrame:
        return clean_versions(self.accounts)
