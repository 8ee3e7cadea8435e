"""Scalar expressions on odd values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerspark.functions import convert, pad_currency_code, parse_mixed_date, to_money
from ledgerspark.functions.text import decode_line


def test_pad_currency_code(spark):
    cases = [("8", "008"), ("8.0", "008"), ("", "000"), (None, "000"), ("643", "643"), ("1234", "1234"),
             (" 840.0 ", "840"), ("abc", None), ("8,0", None), ("008", "008"), ("0", "000")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(pad_currency_code("c")).collect()]
    assert got == [e for _, e in cases]


def test_parse_mixed_date(spark):
    cases = [("2018-01-09", dt.date(2018, 1, 9)), ("09.01.2018", dt.date(2018, 1, 9)),
             ("9.1.2018", dt.date(2018, 1, 9)), ("09-01-2018", dt.date(2018, 1, 9)),
             ("09/01/2018", dt.date(2018, 1, 9)), (" 2018-1-9 ", dt.date(2018, 1, 9)),
             ("31.02.2018", None), ("2018-13-01", None), ("09.01.18", None), ("18.1.9", None),
             ("NA", None), ("", None), (None, None), ("2018-01-09 00:00", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(parse_mixed_date("c")).collect()]
    assert got == [e for _, e in cases]


def test_money_and_conversion(spark):
    df = spark.createDataFrame([(1223994676.85, 57.3455), (float("nan"), 1.0), (None, 2.0), (0.1, 3.33333333)],
                               "a double, r double")
    rows = df.select(to_money("a").alias("m"), convert(to_money("a"), F.col("r")).alias("c")).collect()
    assert rows[0].m == Decimal("1223994676.85")
    exact = (Decimal("1223994676.85") * Decimal("57.3455")).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    assert rows[0].c == exact
    assert rows[1].m is None and rows[2].m is None
    assert rows[3].c == Decimal("0.33333333")


def test_decode_windows_1251_and_utf8_alike(spark):
    text = "Счёт;руб"
    df = spark.createDataFrame([(bytearray(text.encode("cp1251") + b"\r"), "windows-1251"),
                                (bytearray(text.encode("utf-8")), "UTF-8")], "b binary, e string")
    assert [r[0] for r in df.select(decode_line("b", "e")).collect()] == [text, text]
