"""Reasons, cold starts, membership periods, app activity and the comparison of models with a rule."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np

from finrec.plans import periods, reasons
from finrec.sources import schemas
from finrec.streaming import activity
from helpers import assert_same_rows


def test_recommendations_match_their_statements(spark, sf001, duck):
    assert_same_rows(reasons.cf_recommendation_reasons(spark, sf001), duck, reasons.CF_RECOMMENDATION_REASONS_SQL)
    assert_same_rows(reasons.cold_start_recommendations(spark, sf001), duck, reasons.COLD_START_RECOMMENDATIONS_SQL)


def test_periods_equal_a_walk_through_the_days(spark):
    rng = random.Random(3)
    days = ["20200101", "20200105", "20210101", "20220228", "20220301", "20230101", "00000000", "20230230"]
    joins = [(rng.choice("abc-"), rng.choice([1, 4, 5, 11, 12, None]), rng.choice(days)) for _ in range(90)]
    exits = [(rng.choice("abc-"), rng.choice([1, 4, 5, 11, 0]), rng.choice(days)) for _ in range(70)]
    want = set()
    for customer, code in {(c, k) for c, k, _ in joins if c != "-" and k in range(1, 12)}:
        mine, gone = (sorted({d for c, k, d in rows if (c, k) == (customer, code) and d in days[:6]}) for rows in (joins, exits))
        start = min(mine, default=None)
        while start:
            end = min((d for d in gone if d > start), default=None)
            want.add((customer, code, start, end))
            start = min((d for d in mine if end and d >= end), default=None)
    got = periods.periods_from(
        spark.createDataFrame(joins, "customer_id string, label_code int, registered_on string"),
        spark.createDataFrame(exits, "customer_id string, label_code int, ended_on string"),
    ).collect()
    assert {(r.customer_id, r.label_code, r.started_on.strftime("%Y%m%d"), r.ended_on and r.ended_on.strftime("%Y%m%d")) for r in got} == want
    assert len(got) == len(want) and {r.group_code for r in got if r.label_code in (4, 5)} == {"08"}


def test_activity_takes_in_late_days_without_reading_earlier_files(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2026, 1, 1)
    events = [(f"c{rng.randrange(3000)}", start + timedelta(days=rng.randrange(40), hours=rng.randrange(24))) for _ in range(30_000)]
    rows = [(i, c, "s", "p", "PL", at, at) for i, (c, at) in enumerate([*events, ("-", start)])]
    folder = str(tmp_path / "log" / "app_log.parquet")

    def load(part):
        table = spark.createDataFrame(part, schemas.SCHEMAS["app_log"]).coalesce(1)
        table.write.mode("append").parquet(folder)
        found = activity.app_active_customers(spark, str(tmp_path / "log"), str(tmp_path / "checkpoint"), str(tmp_path / "days"))
        return {r.day: r for r in found.collect()}

    rng.shuffle(rows)
    load(rows[:9000])
    got = load(rows[9000:])
    assert len(list((tmp_path / "days").glob("batch=*"))) == 2
    by_day: dict[date, set] = {}
    for customer, at in events:
        by_day.setdefault(at.date(), set()).add(customer)
    assert set(got) == set(by_day)
    for day, row in got.items():
        for size in (1, 7, 30):
            exact = len(set().union(*(by_day.get(day - timedelta(days=i), set()) for i in range(size))))
            assert abs(row[f"active_{size}"] - exact) <= 0.05 * exact


def test_periods_end_after_they_start(spark, sf0001):
    assert periods.membership_periods(spark, sf0001).where("ended_on <= started_on").count() == 0
