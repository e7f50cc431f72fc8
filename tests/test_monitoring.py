"""Hand-sized histories of invented customers, and faults that must not pass silently."""

from __future__ import annotations

import pytest

from finrec.config import FEATURE_COLUMNS
from finrec.plans import monitoring
from finrec.plans.segments import fit_centres
from finrec.sources.storage import dataset_root


def test_coverage_shows_runs_that_wrote_nothing(spark):
    rows = [("d1", "01", "a", "01"), ("d1", "01", "a", "01"), ("d1", "01", "b", "BIND"), ("d1", "03", "c", "01"), ("d2", "02", "a", "10")]
    history = spark.createDataFrame(rows, "base_date string, method_code string, customer_id string, group_code string")
    active = spark.createDataFrame([("a",), ("x",)], "customer_id string")
    got = {(r.base_date, r.method_code): r for r in monitoring.coverage_from(history, active).collect()}
    assert set(got) == {("d1", "01"), ("d1", "02"), ("d2", "01"), ("d2", "02")}
    first = got["d1", "01"]
    assert (first.n_customers, first.n_rows, first.g01, first.n_active, first.active_share) == (2, 3, 2, 1, 0.5)
    assert got["d1", "02"].n_rows == 0 and got["d1", "02"].active_share == 0


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    tags = [("a", "1", 1.0, 2.0, 1), ("a", "2", 1.0, 3.0, 1), ("b", "1", 1.0, 1.0, 1), ("b", "2", 1.0, 1.0, 1), ("c", "1", 5.0, 1.0, 1)]
    tags += [("d", "1", 1.0, 1.0, 2), ("d", "2", 2.0, 1.0, 2), ("d", "2", 2.0, 1.0, 2)]
    spark.createDataFrame(tags, "customer_id string, base_date string, asset_tag double, debt_tag double, sex_tag int").write.parquet(
        f"{folder}/segment_tag_history.parquet"
    )
    values = {"1": [1, 2, 2, 5], "2": [2, 5, 5, 5]}
    rows = [(c, d, *[v if f == "age" else 0 for f in FEATURE_COLUMNS]) for d, vs in values.items() for c, v in zip("abce", vs, strict=True)]
    spark.createDataFrame([*rows, rows[0]], ["customer_id", "base_date", *FEATURE_COLUMNS]).write.parquet(f"{folder}/feature_history.parquet")
    return folder


def test_stability(spark, histories):
    got = {r.customer_id: r for r in monitoring.segment_stability(spark, histories, "1", "2").collect()}
    assert set(got) == {"a", "d"}
    assert (got["a"].debt_tag_from, got["a"].debt_tag_to, got["a"].data_changed, got["d"].data_changed) == (2.0, 3.0, True, None)
    assert monitoring.segment_stability(spark, histories, "1", "1").count() == 0


def test_drift(spark, histories):
    got = {r.feature: r for r in monitoring.feature_drift_report(spark, histories, "1", "2").collect()}
    assert set(got) == set(FEATURE_COLUMNS)
    age = got["age"]
    assert (age.n_from, age.n_to, age.mean_from, age.mean_to, age.n_changed, age.ks) == (4, 4, 2.5, 4.25, 3, 0.5)
    assert got["sex"].ks == 0
    absent = monitoring.feature_drift_report(spark, histories, "1", "9").where("feature = 'age'").first()
    assert (absent.n_to, absent.mean_to, absent.ks) == (0, None, None)


def test_centres_that_do_not_converge_are_an_error(spark):
    rows = [(str(i), *[float((i * 7 + j) % 10) / 10 for j in range(len(FEATURE_COLUMNS))]) for i in range(40)]
    scaled = spark.createDataFrame(rows, ["customer_id", *FEATURE_COLUMNS])
    with pytest.raises(RuntimeError):
        fit_centres(scaled, k=3, max_iter=1, refine_tol=0.0)


def test_outputs_do_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = dataset_root(spark, "file:///extracts/one")
    monkeypatch.chdir(tmp_path)
    assert dataset_root(spark, "file:///extracts/one") == before == dataset_root(spark, "/extracts/one")
    spark.conf.set("finrec.output.dir", str(tmp_path))
    try:
        assert dataset_root(spark, "/extracts/one") == dataset_root(spark, "/extracts/two")
    finally:
        spark.conf.unset("finrec.output.dir")
