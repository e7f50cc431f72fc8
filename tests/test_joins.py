"""The forecast of customers who newly join a product group."""

from __future__ import annotations

import random
from datetime import date

import duckdb
import pytest

from finrec.config import FEATURE_COLUMNS
from finrec.plans import joins
from finrec.plans.periods import membership_periods

PERIODS = "customer_id string, label_code int, group_code string, started_on date, ended_on date"


def feature_rows(spark, rows):
    """Feature rows made for the test: all features are 0 but the number of checking accounts."""
    return spark.createDataFrame(rows, "customer_id string, su_cnt long").selectExpr(
        "customer_id", *[c if c == "su_cnt" else f"cast(0 as int) as {c}" for c in FEATURE_COLUMNS]
    )


def test_memberships_hold_from_the_first_day_to_the_day_before_the_end(spark):
    day = date(2026, 11, 30)
    periods = [
        ("a", 1, "01", date(2020, 1, 1), day),
        ("a", 2, "02", day, None),
        ("a", 3, "03", date(2026, 12, 1), date(2026, 12, 2)),
        ("a", 4, "08", date(2026, 12, 31), None),
        ("a", 6, "04", date(2027, 1, 1), None),
        ("b", 5, "08", date(2020, 1, 1), date(2026, 12, 1)),
        ("x", 1, "01", date(2020, 1, 1), None),
    ]
    features = feature_rows(spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)])
    got = joins.with_memberships(features, spark.createDataFrame(periods, PERIODS), "20261130", "20261231").collect()
    assert {r.customer_id: (sorted(r.member_of), sorted(r.joined)) for r in got} == {"a": (["02"], ["03", "08"]), "b": (["08"], []), "c": ([], [])}
    assert len(got) == 3


def test_models_find_who_joins_and_rare_groups_keep_theirs(spark, tmp_path):
    rng = random.Random(4)
    accounts = {f"c{i}": rng.randrange(8) for i in range(3000)}
    start = date(2026, 12, 5)
    periods = [(c, 1, "01", start, None) for c, n in accounts.items() if rng.random() < (0.3 if n > 5 else 0.01)]
    periods += [("c7", 2, "02", start, None)] + [(c, 3, "03", start, None) for c in accounts]
    customers = joins.with_memberships(feature_rows(spark, list(accounts.items())), spark.createDataFrame(periods, PERIODS), "20261130", "20261231")
    report = {r.group_code: r for r in joins.fit_join_models(customers, str(tmp_path / "models")).collect()}
    assert len(report) == 10 and {g for g, r in report.items() if r.has_model} == {"01", "02"}
    assert report["01"].held_out_auc > 0.8 and report["01"].held_out_log_loss < report["01"].base_rate_log_loss
    scores = joins.score_joins(customers, str(tmp_path / "models")).where("group_code = '01'").toPandas()
    assert len(scores) == 3000 and scores.score.between(0, 1).all()
    assert scores.score.mean() == pytest.approx(scores.base_rate.mean(), rel=0.2)


def test_every_customer_is_scored_for_the_groups_they_are_not_in(spark, sf001):
    got = joins.group_join_forecast(spark, sf001).select("customer_id", "group_code", "score", "base_rate").toPandas()
    periods = membership_periods(spark, sf001).toPandas()
    con = duckdb.connect()
    con.register("periods", periods)
    con.execute(f"CREATE VIEW history AS SELECT * FROM '{sf001}/feature_history.parquet'")
    cases = """SELECT DISTINCT h.customer_id, g AS group_code FROM history h, (SELECT DISTINCT group_code g FROM periods)
        WHERE base_date = '{0}' AND NOT EXISTS (SELECT 1 FROM periods p WHERE p.customer_id = h.customer_id AND p.group_code = g
        AND started_on <= strptime('{0}', '%Y%m%d') AND (ended_on IS NULL OR ended_on > strptime('{0}', '%Y%m%d')))"""
    rates = con.sql(f"""SELECT group_code, avg(CAST(EXISTS (SELECT 1 FROM periods p WHERE p.customer_id = c.customer_id AND p.group_code = c.group_code
        AND started_on <= DATE '2026-12-31' AND (ended_on IS NULL OR ended_on > DATE '2026-12-01')) AS int)) AS rate
        FROM ({cases.format('20261130')}) c GROUP BY 1""").fetchall()
    rates = {g: rate for g, rate in rates if 0 < rate < 1}
    want = {tuple(r) for r in con.sql(cases.format("20261231")).fetchall() if r[1] in rates}
    assert {(c, g) for c, g in zip(got.customer_id, got.group_code)} == want and len(got) == len(want)
    assert all(base == pytest.approx(rates[g]) for g, base in zip(got.group_code, got.base_rate))
