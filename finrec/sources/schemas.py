"""Fixed schemas of the source tables.

Sources are always read with these schemas, never inferred, so a type drift in
an extract fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("birth_date", S), ("sex", I), ("postal_code", S), ("address", S)
    ),
    "bank_accounts": _schema(
        ("customer_id", S),
        ("institution_id", S),
        ("account_id", S),
        ("is_fx", S),
        ("product_name", S),
        ("account_code", I),
        ("opened_on", S),
        ("balance", L),
        ("amount", L),
        ("loan_value", T.DecimalType(18, 2)),
    ),
    "fx_balances": _schema(
        ("account_id", S),
        ("snapshot_date", S),
        ("currency", S),
        ("balance", T.DecimalType(18, 2)),
        ("amount", T.DecimalType(18, 2)),
    ),
    "fx_rates": _schema(
        ("currency", S),
        ("announced_on", S),
        ("announce_seq", I),
        ("ratio", T.DecimalType(12, 6)),
        ("usd_rate", T.DecimalType(10, 2)),
    ),
    "cards": _schema(
        ("customer_id", S), ("card_id", S), ("institution_id", S), ("product_name", S), ("issued_on", S)
    ),
    "card_ledger": _schema(
        ("entry_id", L),
        ("customer_id", S),
        ("card_id", S),
        ("entry_type", S),
        ("amount", L),
        ("posted_at", TS),
        ("loaded_at", TS),
    ),
    "app_log": _schema(
        ("log_id", L),
        ("customer_id", S),
        ("session_id", S),
        ("page_id", S),
        ("action", S),
        ("logged_at", TS),
        ("received_at", TS),
    ),
    "app_pages": _schema(("page_id", S), ("category", S), ("page_name", S)),
    "policies": _schema(
        ("customer_id", S),
        ("policy_id", S),
        ("institution_id", S),
        ("product_name", S),
        ("installment", I),
        ("premium", L),
        ("paid_on", S),
    ),
    "funds": _schema(
        ("customer_id", S),
        ("account_id", S),
        ("institution_id", S),
        ("product_name", S),
        ("fund_code", I),
        ("valuation", L),
        ("valued_on", S),
    ),
    "pensions": _schema(
        ("customer_id", S), ("pension_id", S), ("institution_id", S), ("product_name", S), ("valuation", L)
    ),
    "group_membership": _schema(("customer_id", S), ("label_code", I), ("registered_on", S)),
}

SOURCE_TABLES = list(SCHEMAS)

# Schema of unified holdings as handed off between jobs.
HOLDINGS_SCHEMA = _schema(
    ("customer_id", S), ("institution_id", S), ("product_name", S), ("count", L), ("product_group", S)
)
