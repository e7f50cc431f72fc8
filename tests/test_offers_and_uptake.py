"""Offers for everybody, uptake of recommendations and the number of segments."""

from __future__ import annotations

import random

import pytest

from finrec.config import FEATURE_COLUMNS
from finrec.plans import offers, segments, uptake
from helpers import assert_same_rows


def test_queries_match_their_statements(spark, sf001, duck):
    assert_same_rows(offers.customer_offers(spark, sf001), duck, offers.CUSTOMER_OFFERS_SQL)
    assert_same_rows(uptake.recommendation_uptake(spark, sf001), duck, uptake.RECOMMENDATION_UPTAKE_SQL)


def test_window_ends_on_the_last_day_of_a_short_month(spark):
    joins = {"early": "20251130", "first": "20251201", "last": "20260228", "late": "20260301", "junk": "20260230", "again": "20200101"}
    members = [(c, 2, day) for c, day in joins.items()] + [("again", 2, "20260101"), ("last", 99, "20200101"), ("-", 2, "20260101")]
    history = [(c, "20251130", "02", "BIND") for c in [*joins, "never", "-"]] * 2 + [("never", "20251130", "01", "99"), ("never", "0", "01", "02")]
    table = uptake.uptake_from(
        spark.createDataFrame(history, "customer_id string, base_date string, method_code string, group_code string"),
        spark.createDataFrame(members, "customer_id string, label_code int, registered_on string"),
        spark.createDataFrame([("first",), ("first",), ("late",), ("early",), ("other",), ("-",)], "customer_id string"),
        as_of="2026-03-01",
    )
    assert [tuple(r) for r in table.collect()] == [("20251130", "02", "02", 7, 5, 2, 0.4, 1 / 3, True)]


def test_nobody_open_gives_no_ratio(spark):
    table = uptake.uptake_from(
        spark.createDataFrame([("a", "20260101", "01", "01")], "customer_id string, base_date string, method_code string, group_code string"),
        spark.createDataFrame([("a", 1, "20200101")], "customer_id string, label_code int, registered_on string"),
        spark.createDataFrame([("a",)], "customer_id string"),
    )
    row = table.first()
    assert (row.n_open, row.uptake, row.base_rate, row.complete) == (0, None, None, True)


def test_silhouettes_equal_brute_force(spark):
    rng = random.Random(2)
    points = [[rng.choice([0.0, 0.5, rng.random()]) for _ in FEATURE_COLUMNS] for _ in range(40)] + [[1.0] * 21] + [[0.25] * 21] * 3
    scaled = spark.createDataFrame([(str(i), *p) for i, p in enumerate(points)], ["customer_id", *FEATURE_COLUMNS]).repartition(3)
    choices = {2: [points[0], points[1]], 4: [points[2], [1.0] * 21, points[4], [0.25] * 21]}

    def apart(p, q):
        return sum((a - b) ** 2 for a, b in zip(p, q, strict=True))

    got = segments.mean_silhouettes(scaled, choices)
    for k, centres in choices.items():
        own = [min(range(k), key=lambda j: (apart(p, centres[j]), j)) for p in points]
        total = 0.0
        for i, p in enumerate(points):
            members = {j: [apart(p, q) for n, q in enumerate(points) if own[n] == j and n != i] for j in set(own)}
            if members[own[i]]:
                a = sum(members[own[i]]) / len(members[own[i]])
                b = min(sum(d) / len(d) for j, d in members.items() if j != own[i])
                total += (b - a) / max(a, b) if max(a, b) else 0
        assert got[k] == pytest.approx(total / len(points), abs=1e-9)


def test_best_number_of_segments_is_marked_once(spark, sf0001):
    rows = segments.segment_count_choice(spark, sf0001, counts=(2, 3)).collect()
    assert [r.k for r in rows] == [2, 3] and all(len(r.centers) == r.k for r in rows)
    assert [r.k for r in rows if r.chosen] == [max(rows, key=lambda r: (r.silhouette, -r.k)).k]
