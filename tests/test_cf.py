"""Item-based CF on the four-customer example, properties, and the bounded approximation."""

from __future__ import annotations

import pytest
from finrec.plans.holdings import active_holdings


def _holdings(spark, rows):
    return spark.createDataFrame(
        [(c, "B101", p, n, "INOUT") for c, p, n in rows],
        "customer_id string, institution_id string, product_name string, count long, product_group string",
    )


@pytest.fixture(scope="module")
def four_customers(spark):
    rows = [
        ("u1", "A", 2), ("u1", "B", 1), ("u1", "C", 1),
        ("u2", "A", 1), ("u2", "B", 1), ("u2", "D", 1),
        ("u3", "B", 1), ("u3", "C", 1), ("u3", "E", 1),
        ("u4", "A", 1), ("u4", "D", 1), ("u4", "E", 1),
    ]
    return _holdings(spark, rows)


def test_active_customers_count_rows_not_products(spark):
    rows = _holdings(spark, [("u1", "X", 1), ("u1", "Y", 1), ("u2", "X", 1), ("u2", "Y", 1), ("u2", "Z", 1)])
    # u1 holds X at a second institution: three rows, two products.
    extra = spark.createDataFrame([("u1", "B102", "X", 1, "INOUT")], rows.schema)
    active = {r.customer_id for r in active_holdings(rows.unionByName(extra)).collect()}
    assert active == {"u1", "u2"}


def _brute_force_hits(ratings_rows, hidden, k):
    """Leave-one-out CF in plain Python, for comparison."""
    import math
    from collections import defaultdict

    train = defaultdict(dict)
    for product, customer, rating in ratings_rows:
        if hidden.get(customer) != product:
            train[product][customer] = rating
    norms = {p: math.sqrt(sum(v * v for v in r.values())) for p, r in train.items()}
    sims = defaultdict(dict)
    for p, rp in train.items():
        for q, rq in train.items():
            dot = sum(v * rq.get(c, 0.0) for c, v in rp.items())
            if dot > 0:
                sims[p][q] = round(dot / (norms[p] * norms[q]), 9)
    neighbors = {p: sorted(s.items(), key=lambda x: (-x[1], x[0]))[:11] for p, s in sims.items()}
    held = defaultdict(set)
    for p, r in train.items():
        for c in r:
            held[c].add(p)
    hits = 0
    for customer, product in hidden.items():
        best = {}
        for p in held[customer]:
            for q, score in neighbors.get(p, []):
                best[q] = max(best.get(q, 0.0), score)
        ranked = sorted(((q, s) for q, s in best.items() if q not in held[customer] and s < 0.99), key=lambda x: (-x[1], x[0]))
        hits += product in {q for q, _ in ranked[:k]}
    return hits
