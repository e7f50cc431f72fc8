"""Approximate counters against exact counts, and the restartable daily run."""

from __future__ import annotations

from finrec.plans import features, holdings
from finrec.streaming import sessions


def test_approx_sessions_within_five_percent(spark, sf001):
    exact = {r.customer_id: (r.n_sessions, r.app_sess_cnt) for r in features.session_buckets(spark, sf001).collect()}
    approx = {r.customer_id: (r.approx_sessions, r.app_sess_cnt) for r in sessions.approx_session_counts(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for customer, (estimate, bucket) in approx.items():
        n, exact_bucket = exact[customer]
        assert abs(estimate - n) <= 0.05 * n
        if round(estimate) == n:
            assert bucket == exact_bucket


def test_approx_support_within_one_percent(spark, sf001):
    exact = {(r.product_group, r.product_name): r.support for r in holdings.product_support_counts(spark, sf001).collect()}
    approx = {(r.product_group, r.product_name): r.approx_support for r in holdings.approx_product_support(spark, sf001).collect()}
    for key, support in exact.items():
        if support >= 10:
            assert key in approx
        if key in approx:
            assert abs(approx[key] - support) <= 0.01 * max(support, 1)
