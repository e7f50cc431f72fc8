"""Removal of all rows that belong to given customers, from every source and result table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.functions.codes import valid_customer
from finrec.operators.relational import bounded_broadcast
from finrec.sources.storage import extract_root
from finrec.sources.tables import table_path

PERSONAL_TABLES = [
    "customers", "bank_accounts", "fx_balances", "cards", "card_ledger", "app_log", "policies", "funds", "pensions",
    "group_membership", "membership_exits", "recommendation_history", "feature_history", "segment_tag_history",
]
#: Tables that tell whose an account, card or policy is.
OWNERS = {"account_id": "bank_accounts", "card_id": "cards", "policy_id": "policies"}
MAX_BROADCAST_IDS = 1_000_000


def without_customers(rows: DataFrame, requested: DataFrame, owned: dict[str, DataFrame]) -> DataFrame:
    """The rows that belong to none of the customers in ``requested`` (``requested_id``), unchanged and as often as before.

    Rows without a customer belong to the owner of their account, card or
    policy; ``owned`` has the requested customers' ids of each kind.
    """
    anonymous = F.lit(True)
    if "customer_id" in rows.columns:
        anonymous = rows["customer_id"].isNull()
        rows = rows.join(requested, rows["customer_id"] == requested["requested_id"], "left_anti")
    for key, ids in owned.items():
        if key in rows.columns:
            rows = rows.join(ids, (rows[key] == ids["owned_id"]) & anonymous, "left_anti")
    return rows


def erase_customers(spark: SparkSession, base_dir: str, requests: DataFrame, target: str | None = None) -> DataFrame:
    """Write all tables without the customers of ``requests`` and report the rows that went.

    The tables under ``base_dir`` stay as they are; the new ones make up a complete extract under
    ``target`` (by default a folder of this extract), which then takes their
    place. As nothing is changed in place, a run that was stopped can be
    repeated. The unknown customer ``-`` can't be requested.
    """
    target = target or f"{extract_root(spark, base_dir)}/without-erased"
    requested = bounded_broadcast(requests.where(valid_customer("customer_id")).select(F.col("customer_id").alias("requested_id")).distinct(), MAX_BROADCAST_IDS)
    owned = {}
    for key, table in OWNERS.items():
        owners = spark.read.parquet(table_path(base_dir, table)).join(requested, F.col("customer_id") == F.col("requested_id"), "left_semi")
        owned[key] = bounded_broadcast(owners.select(F.col(key).alias("owned_id")).where("owned_id is not null").distinct(), MAX_BROADCAST_IDS)
    reports = []
    for name in PERSONAL_TABLES:
        before = spark.read.parquet(table_path(base_dir, name))
        without_customers(before, requested, owned).write.mode("overwrite").parquet(table_path(target, name))
        after = spark.read.schema(before.schema).parquet(table_path(target, name))
        counts = before.select(F.lit(1).alias("n")).unionAll(after.select(F.lit(-1).alias("n")))
        reports.append(counts.agg(F.lit(name).alias("table_name"), F.count_if(F.col("n") > 0).alias("n_rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_erased")))
    return reduce(DataFrame.unionAll, reports)
