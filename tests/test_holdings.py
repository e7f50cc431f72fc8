"""Holdings selection, support filters and the CSV hand-off."""

from __future__ import annotations

import pytest

from finrec.plans import holdings as H
from finrec.sources.schemas import SCHEMAS
from helpers import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (H.unified_holdings, H.UNIFIED_HOLDINGS_SQL),
        (H.product_support_counts, H.PRODUCT_SUPPORT_SQL),
        (H.active_customers, H.ACTIVE_CUSTOMERS_SQL),
        (H.customer_group_pivot, H.CUSTOMER_GROUP_PIVOT_SQL),
        (H.deposit_holdings, H.DEPOSIT_HOLDINGS_SQL),
        (H.loan_holdings, H.LOAN_HOLDINGS_SQL),
        (H.other_holdings, H.OTHER_HOLDINGS_SQL),
        (H.holdings_dense_index, H.HOLDINGS_DENSE_INDEX_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_duckdb_statement(spark, duck, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck, sql)


def test_support_threshold_is_strict_and_counted_before_customer_filter(spark, tmp_path):
    # X has two rows, Y three rows of one customer; with threshold 2 only Y is kept.
    base = tmp_path / "extract"
    base.mkdir()
    accounts = spark.createDataFrame(
        [
            ("u1", "B101", "a1", "N", "X", 1001, "20240101", 1, 1, None),
            ("u2", "B101", "a2", "N", "X", 1001, "20240101", 1, 1, None),
            ("u1", "B101", "a3", "N", "Y", 1001, "20240101", 1, 1, None),
            ("u1", "B101", "a4", "N", "Y", 1001, "20240101", 1, 1, None),
            ("u1", "B101", "a5", "N", "Y", 1001, "20240101", 1, 1, None),
            ("-", "B101", "a6", "N", "Y", 1001, "20240101", 1, 1, None),
            (None, "B101", "a7", "N", "X", 1001, "20240101", 1, 1, None),
        ],
        SCHEMAS["bank_accounts"],
    )
    accounts.write.parquet(str(base / "bank_accounts.parquet"))
    spark.createDataFrame([("u1",), ("u2",)], "customer_id string").selectExpr(
        "customer_id", "'19800101' AS birth_date", "1 AS sex", "'01234' AS postal_code", "'addr' AS address"
    ).write.parquet(str(base / "customers.parquet"))
    got = {(r.customer_id, r.product_name, r["count"]) for r in H.deposit_holdings(spark, str(base), 1001, 2, None).collect()}
    assert got == {("u1", "Y", 3)}


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up names with leading zeros, blanks, quotes, commas and decomposed Hangul.
    names = ["  spaced  ", 'quote "q"', "comma, name", "한", "", "plain"]
    rows = spark.createDataFrame(
        [(f"00{i}", "B101", n, i, "INOUT") for i, n in enumerate(names)],
        "customer_id string, institution_id string, product_name string, count long, product_group string",
    )
    path = str(tmp_path / "csv")
    H.write_holdings_csv(rows, path)
    back = H.read_holdings_csv(spark, path)
    assert sorted(back.collect()) == sorted(rows.select(*[f.name for f in H.HOLDINGS_SCHEMA.fields]).collect())
    H.write_holdings_csv(rows, path)
    assert H.read_holdings_csv(spark, path).count() == len(names)


OTHER_KIND_SOURCES = {
    "INSU": ("SELECT customer_id, institution_id, product_name, policy_id AS unit_id FROM policies WHERE product_name IS NOT NULL", 500, True),
    "CAD": ("SELECT customer_id, institution_id, product_name FROM cards WHERE product_name IS NOT NULL", 800, False),
    "FUND": (
        "SELECT customer_id, institution_id, product_name FROM funds WHERE fund_code IN (413, 414, 415) AND product_name IS NOT NULL",
        50,
        False,
    ),
}


@pytest.mark.parametrize("kind", sorted(OTHER_KIND_SOURCES))
def test_other_kinds_match_duckdb_statement(spark, kind):
    from helpers import data_dir, duck_for

    base = data_dir("sf0.1")
    selection, support, unit = OTHER_KIND_SOURCES[kind]
    con = duck_for(base)
    assert_same_rows(H.other_holdings(spark, base, kind), con, H._single_group_sql(selection, support, None, unit=unit))
    con.close()


def test_unknown_kind_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        H.other_holdings(spark, sf001, "LOANS")
