"""App sessions per customer from stored sketches."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from finrec.streaming import sessions

LOG = "customer_id string, session_id string, logged_at timestamp"


def test_sketches_of_several_days_count_each_session_once(spark):
    late = datetime(2026, 1, 1, 23, 59)
    rows = [("a", "s1", late), ("a", "s1", late + timedelta(minutes=2)), ("a", None, late), ("a", None, None), ("a", "", late), ("b", "s1", late), ("-", "s9", late)]
    sketches = sessions.session_sketches(spark.createDataFrame(rows, LOG))
    assert {(str(r.day), r.customer_id) for r in sketches.collect()} == {("2026-01-01", "a"), ("2026-01-02", "a"), ("None", "a"), ("2026-01-01", "b")}
    got = {r.customer_id: (r.approx_sessions, r.app_sess_cnt) for r in sessions.session_counts_from(sketches.unionByName(sketches)).collect()}
    assert got == {"a": (3.0, 3), "b": (1.0, 1)}


def test_large_counts_are_close_and_small_ones_exact(spark):
    log = spark.range(400_000).selectExpr(
        "if(id < 300000, 'busy', concat('c', id % 1000)) as customer_id", "cast(id as string) as session_id", "timestamp'2026-01-01' + make_interval(0, 0, 0, id % 9) as logged_at"
    )
    got = {r.customer_id: r.approx_sessions for r in sessions.session_counts_from(sessions.session_sketches(log)).collect()}
    assert got.pop("busy") == pytest.approx(300_000, rel=0.05) and len(got) == 1000 and set(got.values()) == {100.0}


def test_new_files_add_to_stored_sketches(spark, tmp_path):
    def write(rows):
        full = [(i, c, s, "p", "PL", at, at) for i, (c, s, at) in enumerate(rows)]
        schema = "log_id long, customer_id string, session_id string, page_id string, action string, logged_at timestamp, received_at timestamp"
        spark.createDataFrame(full, schema).write.mode("append").parquet(str(tmp_path / "app_log.parquet"))

    def counts(**more):
        found = sessions.approx_session_counts(spark, str(tmp_path), checkpoint=str(tmp_path / "c"), result=str(tmp_path / "r"), **more)
        return {r.customer_id: r.approx_sessions for r in found.collect()}

    day = datetime(2026, 1, 1, 12)
    write([("a", "1", day), ("b", "2", day)])
    assert counts() == {"a": 1, "b": 1}
    write([("a", "1", day + timedelta(days=1)), ("a", "3", day + timedelta(days=1))])
    assert counts() == {"a": 2, "b": 1} and counts(first_day="2026-01-02") == {"a": 2}
