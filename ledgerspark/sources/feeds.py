"""Raw CSV deliveries held line by line: (file_name, line_no, line bytes).

Files sit in delivery folders ``batch_GG_N/<feed>.csv``. A file is UTF-8
when every one of its lines is valid UTF-8, otherwise Windows-1251. Line 1 is
a ``;``-separated header whose names bind the fields of the data lines, so
reordered or extra columns are harmless.

Per-file facts (encoding, header) are small aggregates that are joined back
to the lines; the lines themselves are never grouped into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import CP1251, UTF8, decode_line, is_valid_utf8

FOLDER_PATTERN = r"batch_([0-9]+)_([0-9]+)/"

# Expected header of each feed, in the feed's own column order.
FEED_COLUMNS = {
    "md_account_d": ("DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE", "ACCOUNT_RK", "ACCOUNT_NUMBER", "CHAR_TYPE",
                     "CURRENCY_RK", "CURRENCY_CODE"),
    "ft_balance_f": ("ON_DATE", "ACCOUNT_RK", "CURRENCY_RK", "BALANCE_OUT"),
    "ft_posting_f": ("OPER_DATE", "CREDIT_ACCOUNT_RK", "DEBET_ACCOUNT_RK", "CREDIT_AMOUNT", "DEBET_AMOUNT"),
    "md_currency_d": ("CURRENCY_RK", "DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE", "CURRENCY_CODE", "CODE_ISO_CHAR"),
    "md_exchange_rate_d": ("DATA_ACTUAL_DATE", "DATA_ACTUAL_END_DATE", "CURRENCY_RK", "REDUCED_COURCE",
                           "CODE_ISO_NUM"),
    "md_ledger_account_s": ("CHAPTER", "CHAPTER_NAME", "SECTION_NUMBER", "SECTION_NAME", "SUBSECTION_NAME",
                            "LEDGER1_ACCOUNT", "LEDGER1_ACCOUNT_NAME", "LEDGER_ACCOUNT", "LEDGER_ACCOUNT_NAME",
                            "CHARACTERISTIC", "START_DATE", "END_DATE"),
}


def feed_name(file_name) -> "F.Column":
    """File name after the last '/' without '.csv'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(F.element_at(F.split(c, "/"), -1), r"\.csv$", "")


def folder_order(file_name) -> "F.Column":
    """Delivery order of a file's folder ``batch_GG_N``: (N, GG) as a sortable struct. Files elsewhere have nulls, which sort first."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.struct(
        F.regexp_extract(c, FOLDER_PATTERN, 2).try_cast("int").alias("n"),
        F.regexp_extract(c, FOLDER_PATTERN, 1).try_cast("int").alias("gg"),
    )


def folder_of(file_name) -> "F.Column":
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def _ends_in_cr(line) -> "F.Column":
    return F.hex(F.substring(F.col(line), -1, 1)) == F.lit("0D")


def file_facts(lines: DataFrame) -> DataFrame:
    """Per file: encoding, data line count, header field count and whether every line ends in CR."""
    facts = lines.groupBy("file_name").agg(
        F.bool_and(is_valid_utf8("line")).alias("_utf8"),
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"),
        F.bool_and(_ends_in_cr("line")).alias("crlf"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
    )
    encoding = F.when(F.col("_utf8"), F.lit(UTF8)).otherwise(F.lit(CP1251))
    header = decode_line(F.col("_header"), encoding)
    return facts.select(
        "file_name", encoding.alias("encoding"), "data_lines",
        F.when(header.isNull(), F.lit(None)).otherwise(F.size(F.split(header, ";", -1))).cast("int")
        .alias("header_fields"),
        "crlf", header.alias("header"),
    )


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Data lines decoded with their file's encoding, with the file's header names attached.

    Columns: file_name, feed, line_no, text, header (array of names as decoded).
    The per-file table has one row per file. It is not counted beforehand,
    which would scan the raw lines twice: adaptive execution sees its real
    size after the aggregation and broadcasts it when small, else joins by
    shuffle with skewed files split.
    """
    facts = file_facts(lines).select(
        F.col("file_name").alias("_f"), "encoding", F.split("header", ";", -1).alias("header"))
    data = lines.filter(F.col("line_no") > 1)
    joined = data.join(facts, data["file_name"] == facts["_f"], "inner")
    return joined.select(
        "file_name", feed_name("file_name").alias("feed"), "line_no",
        decode_line(F.col("line"), F.col("encoding")).alias("text"), "header",
    )


def fields(lines: DataFrame) -> DataFrame:
    """One row per data line and header field: feed, file_name, line_no, column_name, value.

    Values are as decoded, spaces and case kept; a short line gives NULL for
    its missing fields and fields beyond the header are dropped. Null tokens
    are not interpreted here.
    """
    d = decoded_lines(lines).withColumn("_vals", F.split("text", ";", -1))
    return d.select(
        "feed", "file_name", "line_no",
        F.posexplode("header").alias("_pos", "column_name"),
        "_vals",
    ).select(
        "feed", "file_name", "line_no", "column_name",
        F.try_element_at(F.col("_vals"), (F.col("_pos") + 1).cast("int")).alias("value"),
    )


def header_check(lines: DataFrame, expected: dict | None = None) -> DataFrame:
    """Compare each file's header with its feed's expected columns, by name.

    Names compare upper-cased and trimmed. ``missing`` lists absent expected
    names in expected order, ``extra`` unexpected names in file order, and
    ``in_order`` tells whether the present expected names keep their order.
    """
    expected = expected or FEED_COLUMNS
    facts = file_facts(lines).select("file_name", feed_name("file_name").alias("feed"), "header")
    exp = F.lit(None).cast("array<string>")
    for feed, cols in expected.items():
        exp = F.when(F.col("feed") == feed, F.array(*[F.lit(c) for c in cols])).otherwise(exp)
    exp = F.coalesce(exp, F.array().cast("array<string>"))
    hdr = F.transform(F.split(F.col("header"), ";", -1), lambda x: F.upper(F.trim(x)))
    with_cols = facts.select("file_name", "feed", hdr.alias("hdr"), exp.alias("exp"))
    present_in_file_order = F.filter("hdr", lambda x: F.array_contains(F.col("exp"), x))
    present_in_expected_order = F.filter("exp", lambda x: F.array_contains(F.col("hdr"), x))
    return with_cols.select(
        "file_name", "feed",
        F.filter("exp", lambda x: ~F.array_contains(F.col("hdr"), x)).alias("missing"),
        F.filter("hdr", lambda x: ~F.array_contains(F.col("exp"), x)).alias("extra"),
        (F.array_distinct(present_in_file_order) == present_in_expected_order).alias("in_order"),
    )
