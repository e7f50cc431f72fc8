"""Erasing customers, and similarities kept up from day to day against full rebuilds."""

from __future__ import annotations

import random

import pytest
from finrec.sources import erasure
from finrec.sources.tables import table_path


def test_erased_customers_are_gone_and_all_else_stays(spark, sf0001, tmp_path):
    target = str(tmp_path / "new")
    known = [r[0] for r in spark.read.parquet(table_path(sf0001, "cards")).where("customer_id <> '-'").select("customer_id").distinct().limit(40).collect()]
    asked = spark.createDataFrame([(c,) for c in [*known, known[0], "-", "nobody", None]], "customer_id string")
    report = {r.table_name: (r.n_rows, r.n_erased) for r in erasure.erase_customers(spark, sf0001, asked, target).collect()}
    assert list(report) == erasure.PERSONAL_TABLES and report["cards"][1] >= 40
    owned = {}
    for key, name in erasure.OWNERS.items():
        rows = spark.read.parquet(table_path(sf0001, name)).select("customer_id", key).collect()
        owned[key] = {r[key] for r in rows if r.customer_id in known}
    for name in erasure.PERSONAL_TABLES:
        rows = spark.read.parquet(table_path(sf0001, name)).collect()
        kept = []
        for row in rows:
            values = row.asDict()
            mine = values.get("customer_id") in known
            if not (mine or values.get("customer_id") is None and any(values.get(k) in ids for k, ids in owned.items())):
                kept.append(row)
        after = spark.read.parquet(table_path(target, name)).collect()
        assert sorted(map(str, after)) == sorted(map(str, kept)), name
        assert report[name] == (len(rows), len(rows) - len(kept))
    again = erasure.erase_customers(spark, target, asked, str(tmp_path / "again")).collect()
    assert {r.n_erased for r in again} == {0}
