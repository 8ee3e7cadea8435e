"""Delivered CSV files in a folder, as raw lines with their numbers.

Spark reads a large file in several parts at once, and no part knows how many
lines come before it. So each part's lines are counted, and running sums over
the parts of a file tell where the numbers of each part begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _below(spark: SparkSession, folder: str, path: Column, encoded: bool) -> Column:
    """A file's path below the folder. Spark writes some of its paths with codes such as %20."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))) if encoded else path
    return F.substr(plain, F.instr(plain, root + "/") + len(root) + 1)


def files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.csv`` file at any depth of the folder: file_name (its path below the folder) and file_bytes.

    Contents aren't read. Spark leaves out files without any byte.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    return found.select(_below(spark, folder, F.col("path"), encoded=False).alias("file_name"), F.col("length").alias("file_bytes"))


def receive_lines(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """All lines of the folder's ``.csv`` files as (file_name, line_no, line: their bytes), read once and kept as a table at ``store``.

    Lines end in a line feed; a carriage return before it stays in the line. ``store`` is replaced.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
    text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("at"),
                F.col("value").cast("binary").alias("line")).write.mode("overwrite").parquet(store)
    # The lines of a part follow one another in one task, so ``at`` counts them without gaps.
    lines = spark.read.parquet(store)
    along = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "part").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    parts = parts.select("path", "part", (F.coalesce(F.sum("lines").over(along), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    numbered = lines.join(parts, ["path", "part"])
    return numbered.select(_below(spark, folder, F.col("path"), encoded=True).alias("file_name"), (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")
