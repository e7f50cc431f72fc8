"""Relational building blocks against brute-force results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from finrec.operators.relational import (
    average_rank,
    dense_index,
    first_per_key,
    mark_smallest,
    minmax_scale,
    nulls_last,
    seeded_key,
    top_k_per_key,
)


def test_first_per_key_orders_nulls_last(spark):
    rows = [("a", None, 1), ("a", "x", 2), ("a", "y", 0), ("b", None, 5), ("b", None, 3)]
    df = spark.createDataFrame(rows, "k string, s string, v int")
    got = {r.k: (r.s, r.v) for r in first_per_key(df, ["k"], [*nulls_last("s"), F.col("v")]).collect()}
    assert got == {"a": ("x", 2), "b": (None, 3)}


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([(v,) for v in [10, 20, 20, 40, 50]], "v long")
    got = sorted((r.v, r.rank) for r in average_rank(df, "v").collect())
    assert got == [(10, 1.0), (20, 2.5), (20, 2.5), (40, 4.0), (50, 5.0)]


def test_top_k_per_key(spark):
    df = spark.createDataFrame([("p", "a", 0.5), ("p", "b", 0.9), ("p", "c", 0.9), ("q", "a", 0.1)], "k string, n string, s double")
    got = sorted((r.k, r.n, r.rank) for r in top_k_per_key(df, ["k"], [F.col("s").desc(), F.col("n")], 2).collect())
    assert got == [("p", "b", 1), ("p", "c", 2), ("q", "a", 1)]


def test_dense_index_is_gap_free_and_sorted(spark):
    values = [f"c{random.Random(i).randint(0, 500):04d}" for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = sorted((r.v, r.i) for r in dense_index(df, "v", "i", num_ranges=7).collect())
    expected = [(v, i) for i, v in enumerate(sorted(set(values)))]
    assert got == expected


def test_mark_smallest_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, f"id{i}") for i in range(3000) for g in ["a", "b", "c"] if rng.random() < 0.5]
    quotas = {"a": 17, "b": 0, "c": 100000}
    df = spark.createDataFrame([(g, i, quotas[g]) for g, i in rows], "g string, id string, q long")
    keyed = df.withColumn("key", seeded_key(5, "g", "id"))
    marked = mark_smallest(keyed, ["g"], "q", "key", "id", "pick", bucket_bits=4)
    got = {(r.g, r.id) for r in marked.where("pick").collect()}
    all_rows = keyed.collect()
    expected = set()
    for g in quotas:
        members = sorted((r.key, r.id) for r in all_rows if r.g == g)
        expected |= {(g, i) for _, i in members[: quotas[g]]}
    assert got == expected
    assert marked.count() == len(rows)


def test_minmax_scale_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "a int, b int")
    got = sorted((r.a, r.b) for r in minmax_scale(df, ["a", "b"]).collect())
    assert got == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]
