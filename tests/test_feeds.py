"""Raw feed scans against a plain-Python reading of the same lines."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ledgerspark.plans import runs
from ledgerspark.sources.feeds import FEED_COLUMNS
from tests.helpers import assert_same_rows, data_dir

NULLS = {"", "NA", "NULL", "NaN", "nan"}


def _files(root):
    t = pq.read_table(f"{root}/feed_lines.parquet").to_pylist()
    files = {}
    for r in t:
        files.setdefault(r["file_name"], []).append((r["line_no"], bytes(r["line"])))
    out = {}
    for name, lines in files.items():
        lines.sort()
        try:
            for _, b in lines:
                b.decode("utf-8")
            enc = "UTF-8"
        except UnicodeDecodeError:
            enc = "windows-1251"
        text = [(n, (b.decode("utf-8") if enc == "UTF-8" else b.decode("cp1251", errors="replace")), b)
                for n, b in lines]
        out[name] = (enc, [(n, t[:-1] if t.endswith("\r") else t, b) for n, t, b in text])
    return out


def _fields(root):
    rows = []
    for name, (_, lines) in _files(root).items():
        header = [t for n, t, _ in lines if n == 1][0].split(";")
        feed = name.rsplit("/", 1)[-1][:-4]
        for n, t, _ in lines:
            if n == 1:
                continue
            vals = t.split(";")
            for i, col in enumerate(header):
                rows.append((feed, name, n, col, vals[i] if i < len(vals) else None))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoding_scan(spark, scale):
    root = data_dir(scale)
    expected = []
    for name, (enc, lines) in _files(root).items():
        header = [t for n, t, _ in lines if n == 1][0]
        expected.append((name, enc, sum(1 for n, _, _ in lines if n > 1), len(header.split(";")),
                         all(b.endswith(b"\r") for _, _, b in lines)))
    assert_same_rows(runs.csv_encoding_scan(spark, root).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dir_scan_nulls_and_dates(spark, scale):
    import datetime as dt
    import re

    root = data_dir(scale)
    fields = _fields(root)
    assert_same_rows(runs.csv_dir_scan(spark, root).collect(), fields)
    nulls = [(f, n, c, v) for _, f, n, c, v in fields if v is None or v in NULLS]
    assert_same_rows(runs.normalize_nulls(spark, root).collect(), nulls)

    def parse(v):
        if v is None:
            return None
        s = v.strip()
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s)
        parts = (m.group(1), m.group(2), m.group(3)) if m else None
        for sep in (r"\.", "-", "/"):
            m2 = re.fullmatch(rf"(\d{{1,2}}){sep}(\d{{1,2}}){sep}(\d{{4}})", s)
            if m2:
                parts = (m2.group(3), m2.group(2), m2.group(1))
        if not parts:
            return None
        try:
            return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
        except ValueError:
            return None

    dates = [(f, n, c, v, parse(v), parse(v) is not None) for _, f, n, c, v in fields if "date" in c.lower()]
    assert_same_rows(runs.parse_mixed_dates(spark, root).collect(), dates)


def test_header_check(spark):
    root = data_dir("odd")
    expected = []
    for name, (_, lines) in _files(root).items():
        feed = name.rsplit("/", 1)[-1][:-4]
        hdr = [h.strip().upper() for h in [t for n, t, _ in lines if n == 1][0].split(";")]
        exp = list(FEED_COLUMNS.get(feed, ()))
        present = [h for h in dict.fromkeys(hdr) if h in exp]
        expected.append((name, feed, [e for e in exp if e not in hdr], [h for h in hdr if h not in exp],
                         present == [e for e in exp if e in hdr]))
    assert_same_rows(runs.feed_header_check(spark, root).collect(), expected)
