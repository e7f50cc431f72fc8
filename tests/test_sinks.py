"""Snapshot partitions, validated tables with quarantine, streaming restarts."""

from __future__ import annotations

from pyspark.sql import types as T

from finrec.sources import storage, validated
from finrec.streaming import aggregates


def test_snapshot_rerun_replaces_only_that_day(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("base_date", T.StringType())])
    root = str(tmp_path / "table")
    storage.write_snapshot(spark.createDataFrame([("a", "20240101")], schema), root, "20240101")
    storage.write_snapshot(spark.createDataFrame([("b", "20240102"), ("c", "20240102")], schema), root, "20240102")
    storage.write_snapshot(spark.createDataFrame([], schema), root, "20240102")
    history = storage.read_table_history(spark, root, schema)
    assert sorted((r.k, r.base_date) for r in history.collect()) == [("a", "20240101")]
    assert storage.read_snapshot(spark, root, "20240102", schema, ["k", "base_date"]).count() == 0
    assert storage.snapshot_complete(spark, root, "20240101")


def test_validated_tables_quarantine_and_dedupe(spark, sf0001):
    clean = validated.bank_accounts_clean(spark, sf0001)
    assert clean.where("customer_id IS NULL OR customer_id = '-'").count() == 0
    assert clean.count() == clean.select("account_id").distinct().count()
    assert clean.where("opened_on = '11110101' AND opened_day IS NOT NULL").count() == 0
    first = sorted(clean.collect())
    again = validated.bank_accounts_clean(spark, sf0001)
    assert first == sorted(again.collect())
    events = validated.app_events_clean(spark, sf0001)
    assert events.count() == events.select("log_id").distinct().count()


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001, tmp_path):
    checkpoint, result = str(tmp_path / "cp"), str(tmp_path / "out")
    first = sorted(aggregates.card_total_stream(spark, sf0001, checkpoint, result).collect())
    second = sorted(aggregates.card_total_stream(spark, sf0001, checkpoint, result).collect())
    assert first == second and len(first) > 0
    fresh = sorted(aggregates.card_total_stream(spark, sf0001, str(tmp_path / "cp2"), str(tmp_path / "out2")).collect())
    assert fresh == first


def test_orphan_customer_ids_match_duckdb_statement(spark, duck, sf001):
    from helpers import assert_same_rows

    assert_same_rows(validated.orphan_customer_ids(spark, sf001), duck, validated.ORPHAN_CUSTOMER_IDS_SQL)


def test_stream_picks_up_new_files_after_restart(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from finrec.sources.tables import read_table

    ledger = read_table(spark, sf0001, "card_ledger")
    cutoff = ledger.agg(F.expr("percentile_approx(posted_at, 0.5)")).first()[0]
    base = tmp_path / "extract"
    folder = str(base / "card_ledger.parquet")
    ledger.where(F.col("posted_at") <= cutoff).coalesce(1).write.parquet(folder)
    checkpoint, result = str(tmp_path / "cp"), str(tmp_path / "out")
    first = {r.customer_id: (r.cad_aset, r.cad_loan) for r in aggregates.card_total_stream(spark, str(base), checkpoint, result).collect()}
    ledger.where(F.col("posted_at") > cutoff).coalesce(1).write.mode("append").parquet(folder)
    second = {r.customer_id: (r.cad_aset, r.cad_loan) for r in aggregates.card_total_stream(spark, str(base), checkpoint, result).collect()}
    spend = F.when(F.col("entry_type") == "SPEND", F.col("amount"))
    loan = F.when(F.col("entry_type").isin("SHORT_LOAN", "LONG_LOAN"), F.col("amount"))
    batch = (
        ledger.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.abs(F.coalesce(F.sum(spend), F.lit(0))).alias("a"), F.coalesce(F.sum(loan), F.lit(0)).alias("l"))
    )
    expected = {r.customer_id: (r.a, r.l) for r in batch.collect()}
    assert second == expected
    assert first != second
