"""Scaling, fixed-centre assignment, profiles, tags and the k-means laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from finrec.config import FEATURE_COLUMNS
from finrec.plans import segments as SG
from helpers import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (SG.minmax_scaled_features, SG.MINMAX_SCALED_FEATURES_SQL),
        (SG.assign_segments, SG.ASSIGN_SEGMENTS_SQL),
        (SG.asset_debt_totals, SG.ASSET_DEBT_TOTALS_SQL),
        (SG.segment_profiles, SG.SEGMENT_PROFILES_SQL),
        (SG.segment_profiles_long, SG.SEGMENT_PROFILES_LONG_SQL),
        (SG.segment_ranks, SG.SEGMENT_RANKS_SQL),
        (SG.segment_sex_tags, SG.SEGMENT_SEX_TAGS_SQL),
        (SG.segment_top_products, SG.SEGMENT_TOP_PRODUCTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_duckdb_statement(spark, duck, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck, sql)


def test_ranks_share_ties(spark):
    profiles = spark.createDataFrame(
        [(i, float(v), float(v)) for i, v in enumerate([10, 20, 20, 40, 50])], "segment int, mean_aset double, mean_debt double"
    )
    got = [r.asset_rank for r in SG.ranks_of(profiles).orderBy("segment").collect()]
    assert got == [1.0, 2.5, 2.5, 4.0, 5.0]


def test_sex_tag_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [1.05, 1.1, 1.5, 1.9, 1.95]], "m double")
    assert [r.t for r in df.select(SG.sex_tag(F.col("m")).alias("t")).collect()] == [1, 3, 3, 3, 2]


def test_kmeans_partition_is_converged(spark, sf0001):
    centres = spark_rows = None
    result = SG.kmeans_segments(spark, sf0001)
    spark_rows = result.orderBy("segment").collect()
    centres = [list(r.center) for r in spark_rows]
    scaled = SG.scale_features(SG.feature_table(spark, sf0001)).collect()
    assert sum(r.n_customers for r in spark_rows) == len(scaled)
    assert all(r.n_customers > 0 for r in spark_rows)
    members = {j: [] for j in range(len(centres))}
    for row in scaled:
        x = [row[c] for c in FEATURE_COLUMNS]
        d = [math.dist(x, c) for c in centres]
        members[d.index(min(d))].append(x)
    for j, xs in members.items():
        assert len(xs) == spark_rows[j].n_customers
        mean = [sum(col) / len(xs) for col in zip(*xs)]
        assert max(abs(a - b) for a, b in zip(mean, centres[j])) <= 1e-3


def test_daily_tags_follow_segment_profiles(spark, sf0001):
    tags = SG.customer_segment_tags_daily(spark, sf0001)
    features = SG.with_totals(SG.feature_table(spark, sf0001))
    joined = tags.join(features, "customer_id")
    per_segment = joined.groupBy("segment").agg(
        F.avg("aset").alias("a"), F.avg("sex").alias("s"), F.countDistinct("asset_tag", "debt_tag", "sex_tag").alias("n")
    ).collect()
    assert all(r.n == 1 for r in per_segment)
    assert tags.count() == features.count()
    assert set(tags.select("base_date").distinct().toPandas()["base_date"]) == {"20270101"}
