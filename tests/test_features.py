"""Feature blocks: hand-sized cases and agreement with DuckDB statements."""

from __future__ import annotations

from decimal import Decimal

import pytest

from finrec.plans import features as FE
from helpers import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (FE.postal_region_query, FE.POSTAL_REGION_SQL),
        (FE.customer_demographics, FE.CUSTOMER_DEMOGRAPHICS_SQL),
        (FE.deposit_features, FE.DEPOSIT_FEATURES_SQL),
        (FE.pension_features, FE.PENSION_FEATURES_SQL),
        (FE.insurance_features, FE.INSURANCE_FEATURES_SQL),
        (FE.fund_features, FE.FUND_FEATURES_SQL),
        (FE.latest_fx_rates, FE.LATEST_FX_RATES_SQL),
        (FE.fx_account_latest_balances, FE.FX_ACCOUNT_LATEST_BALANCES_SQL),
        (FE.fx_features, FE.FX_FEATURES_SQL),
        (FE.loan_features, FE.LOAN_FEATURES_SQL),
        (FE.card_loan_features, FE.CARD_LOAN_FEATURES_SQL),
        (FE.card_features, FE.CARD_FEATURES_SQL),
        (FE.session_buckets, FE.SESSION_BUCKETS_SQL),
        (FE.page_category_counts, FE.PAGE_CATEGORY_COUNTS_SQL),
        (FE.favorite_category, FE.FAVORITE_CATEGORY_SQL),
        (FE.least_visited_category, FE.LEAST_VISITED_CATEGORY_SQL),
        (FE.app_features, FE.APP_FEATURES_SQL),
        (FE.customer_features, FE.CUSTOMER_FEATURES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_duckdb_statement(spark, duck, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck, sql)


def test_card_spend_nets_refunds(spark):
    cards = spark.createDataFrame([("u", "c1", "I1", "card", "20240101")], "customer_id string, card_id string, institution_id string, product_name string, issued_on string")
    ledger = spark.createDataFrame(
        [(1, "u", "c1", "SPEND", -100), (2, "u", "c1", "SPEND", 30), (3, "u", "c1", "SHORT_LOAN", 5), (4, "v", "c2", "SPEND", None)],
        "entry_id long, customer_id string, card_id string, entry_type string, amount long",
    )
    got = {r.customer_id: (r.cad_cnt, r.cad_aset) for r in FE.card_block(cards, ledger).collect()}
    assert got == {"u": (1, 70), "v": (0, 0)}


def test_policy_value_uses_last_instalment(spark):
    policies = spark.createDataFrame(
        [("u", "p1", 1, 100), ("u", "p1", 3, 120), ("u", "p1", None, 999), ("u", "p2", None, 50), ("-", "p3", 2, 10), (None, "p4", 1, 1)],
        "customer_id string, policy_id string, installment int, premium long",
    )
    got = {r.customer_id: (r.insu_cnt, r.insu_aset) for r in FE.insurance_block(policies).collect()}
    assert got == {"u": (2, 360), "-": (1, 20)}


def test_fx_value_example(spark):
    accounts = spark.createDataFrame(
        [("u", "a1", "Y", None, None), ("u", "a2", "Y", None, None), ("u", "a3", "Y", None, None), ("u", "a9", "y", None, None)],
        "customer_id string, account_id string, is_fx string, account_code int, amount long",
    )
    balances = spark.createDataFrame(
        [
            ("a1", "20240101", "KRW", Decimal("1.00"), Decimal("-100.70")),
            ("a2", "20240101", "USD", Decimal("1.00"), Decimal("2.00")),
            ("a3", "20240101", "XXX", Decimal("1.00"), Decimal("5.00")),
            ("a2", "00000000", "USD", Decimal("1.00"), Decimal("900.00")),
        ],
        "account_id string, snapshot_date string, currency string, balance decimal(18,2), amount decimal(18,2)",
    )
    rates = spark.createDataFrame(
        [("USD", "20240101", 1, Decimal("1.000000"), Decimal("1300.25"))],
        "currency string, announced_on string, announce_seq int, ratio decimal(12,6), usd_rate decimal(10,2)",
    )
    got = FE.fx_block(accounts, balances, rates).collect()
    assert [(r.customer_id, r.fract_cnt, r.fract_aset) for r in got] == [("u", 3, 2700)]


def test_session_buckets_count_null_once(spark):
    log = spark.createDataFrame(
        [("u", s) for s in ["s1", "s2", None, None, "s2"]] + [("-", "x")] + [("v", f"s{i}") for i in range(5)],
        "customer_id string, session_id string",
    )
    got = {r.customer_id: (r.n_sessions, r.app_sess_cnt) for r in FE.session_counts(log).collect()}
    assert got == {"u": (3, 3), "v": (5, 4)}


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame(
        [("u", "홈", 9), ("u", "소비", 5), ("u", "자산", 1), ("u", "공통", 3), ("u", "서비스 가입", 3)],
        "customer_id string, category string, visits long",
    )


def test_favorite_category_re_sums_other(visits):
    r = FE.favorite_of(visits).first()
    assert (r.category, r.visits, r.app_most_page) == ("기타", 6, 4)


def test_least_visited_keeps_rows_separate(visits):
    r = FE.least_visited_of(visits).first()
    assert (r.category, r.visits, r.app_most_page) == ("자산", 1, 2)


def test_demographics_prefers_new_postal_codes(spark):
    customers = spark.createDataFrame(
        [
            ("c1", "20000229", 2, "612345", "old"),
            ("c1", "20000229", 2, "31234", "new"),
            ("c2", "bad", None, "1234", "x"),
            ("c3", None, 1, "412-345", "y"),
            ("-", "19800101", 1, "01234", "z"),
        ],
        "customer_id string, birth_date string, sex int, postal_code string, address string",
    )
    got = {r.customer_id: (r.sex, r.age, r.region) for r in FE.demographics(customers, "2023-02-28").collect()}
    assert got == {"c1": (2, 22, 3), "c3": (1, 0, 1)}
