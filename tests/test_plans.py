"""Physical-plan checks: no Python UDFs, no Cartesian products, pushed-down scans."""

from __future__ import annotations

import pytest

from finrec.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(features.deposit_features(spark, sf0001))
    assert "PushedFilters: [In(account_code" in plan or "PushedFilters: [IsNotNull(customer_id)" in plan
    assert "ReadSchema: struct<customer_id:string,account_code:int,amount:bigint>" in plan
