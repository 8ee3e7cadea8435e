"""Repaired account versions against a reading day by day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerspark.operators.accounts import VERSION_COLUMNS, repaired_history
from ledgerspark.plans import runs
from ledgerspark.plans.marts import repair_accounts
from tests.helpers import assert_same_rows, data_dir, duck

SCHEMA = "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, char_type string, currency_rk long, currency_code string"
DAY = dt.timedelta(days=1)


def _expected(rows):
    accounts = defaultdict(set)
    for row in rows:
        accounts[row[2]].add(tuple(row))
    found = []
    for account, own in accounts.items():
        if len({r[0] for r in own}) < len(own):
            continue
        spans = [r for r in own if r[1] and r[0] <= r[1]]
        days = sorted({r[0] for r in spans} | {r[1] + DAY for r in spans})
        last = None
        for day, after in zip(days, days[1:]):
            active = max((r for r in spans if r[0] <= day <= r[1]), key=lambda r: r[0], default=None)
            if active and last and last[1] + DAY == day and last[3:] == list(active[3:]):
                last[1] = after - DAY
            elif active:
                last = [day, after - DAY, account, *active[3:]]
                found.append(last)
            else:
                last = None
    return [tuple(r) for r in found]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_match(spark, scale):
    rows = duck(data_dir(scale)).execute(f"SELECT {', '.join(VERSION_COLUMNS)} FROM account_versions").fetchall()
    assert_same_rows(runs.account_history_repair(spark, data_dir(scale)).collect(), _expected(rows))


def test_overlaps_gaps_and_conflicts(spark, tmp_path):
    rng = random.Random(4)
    first = dt.date(2018, 1, 1)
    rows = []
    for k in range(600):  # made up: up to six versions within 30 days, so most overlap, adjoin or repeat
        start = first + rng.randint(0, 30) * DAY
        end = rng.choice([None, dt.date(2050, 12, 31), *[start + rng.randint(-1, 12) * DAY for _ in range(8)]])
        rows.append((start, end, k // 6, rng.choice(["a", None]), "А", 1, rng.choice(["643", None])))
    frame = spark.createDataFrame(rows + rows[:50], SCHEMA)
    repaired = repair_accounts(spark, frame, str(tmp_path))
    assert_same_rows(repaired.collect(), _expected(rows))
    assert_same_rows(repaired_history(repaired).collect(), _expected(rows))
    aside = spark.read.parquet(f"{tmp_path}/set_aside").collect()
    assert aside and not {r.account_rk for r in aside} & {r[2] for r in _expected(rows)}
    assert repaired_history(frame.limit(0)).count() == 0
