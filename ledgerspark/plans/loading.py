"""Loading tables under their declared rules: a table is stored whole or not at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.quality import constraint_check
from ledgerspark.plans import storage
from ledgerspark.plans.audit import audited

OUTCOME_SCHEMA = "table_name string, rows_offered bigint, violations bigint, loaded boolean, rows_stored bigint"


class RefusedTable(ValueError):
    """A table's rows break its rules."""


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, audit_path: str) -> DataFrame:
    """Replace the stored tables under ``root`` by the distinct rows of those of ``tables`` that break no rule.

    All tables are checked before any is written. A refused table keeps the rows
    it held; the audit log has a record for each table, with the broken rules of
    a refused one. Returns one row per table: distinct rows offered, violations,
    whether it was loaded and the rows stored afterwards. A load stopped in the
    middle of a write is put right by running it again.
    """
    broken: dict[str, dict[str, int]] = {}
    for row in constraint_check(tables).collect():  # at most one row per table and rule
        broken.setdefault(row.table_name, {})[row.rule] = row.violations
    outcomes = []
    for name, offered in tables.items():
        path, rules = f"{root}/{name}", broken.get(name, {})
        try:
            with audited(spark, audit_path, f"load {name} -> {path}"):
                if rules:
                    raise RefusedTable(f"{name} breaks " + ", ".join(f"{rule} ({count} rows)" for rule, count in sorted(rules.items())))
                storage.overwrite(offered.dropDuplicates(), path)
        except RefusedTable:
            pass  # the audit record and the outcome tell of it
        stored = spark.read.schema(offered.schema).parquet(path).count() if storage.exists(spark, path) else 0
        offered_rows = offered.dropDuplicates().count() if rules else stored
        outcomes.append(storage.one_row(spark, OUTCOME_SCHEMA, (name, offered_rows, sum(rules.values()), not rules, stored)))
    return reduce(DataFrame.unionByName, outcomes)
