"""Continuously maintained app-usage and card aggregates (Structured Streaming).

The app log and the card ledger arrive as files, late rows included. Each job
reads its source as a file stream with the fixed schema, keeps its state in a
checkpoint, takes all new files as one micro-batch and then rewrites the
current result table once from the complete aggregate. Because progress and state
live in the checkpoint, a restart resumes where the last committed batch
ended: no row is lost or counted twice.

There is no watermark: the aggregates are not windowed and the jobs
count rows however late they arrive, so state is the aggregate itself (one
entry per customer, plus one per distinct (customer, session) for the
session buckets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finrec.functions.codes import session_bucket
from finrec.operators.relational import bounded_broadcast
from finrec.plans.features import MAX_APP_PAGES
from finrec.sources.schemas import SCHEMAS
from finrec.sources.storage import dataset_root, is_directory, path_exists
from finrec.sources.tables import read_table, table_path

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("n_sessions", T.LongType()),
        T.StructField("app_sess_cnt", T.IntegerType()),
    ]
)
PAGE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("visits", T.LongType()),
    ]
)
CARD_TOTAL_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("cad_aset", T.LongType()),
        T.StructField("cad_loan", T.LongType()),
    ]
)


def stream_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A source table read as a file stream with its fixed schema.

    All files that have arrived make one micro-batch, so a run writes its
    result once, however many files there are.

    A table stored as a folder is streamed as that folder; a table stored as
    a single file is streamed from its parent folder restricted to its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(base_dir)


def stream_paths(spark: SparkSession, base_dir: str, job: str) -> tuple[str, str]:
    """(checkpoint folder, result table folder) of one streaming job."""
    root = f"{dataset_root(spark, base_dir)}/streams/{job}"
    return f"{root}/checkpoint", f"{root}/result"


def run_to_completion(aggregate: DataFrame, finish, checkpoint: str, result: str, name: str) -> None:
    """Process everything available, rewriting ``result`` from each complete aggregate."""

    def write_batch(batch: DataFrame, _epoch: int) -> None:
        finish(batch).write.mode("overwrite").parquet(result)

    query = (
        aggregate.writeStream.outputMode("complete")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_result(spark: SparkSession, result: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, result):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(result)


def session_bucket_stream(spark: SparkSession, base_dir: str, checkpoint: str | None = None, result: str | None = None) -> DataFrame:
    """Keep per-customer distinct-session buckets up to date from the app log stream."""
    default_cp, default_result = stream_paths(spark, base_dir, "app_session_buckets")
    checkpoint, result = checkpoint or default_cp, result or default_result
    log = stream_source(spark, base_dir, "app_log")
    # Replays repeat a (customer, session) pair; deduplication state keeps each pair once.
    pairs = log.where(F.col("customer_id") != "-").select("customer_id", "session_id").dropDuplicates(
        ["customer_id", "session_id"]
    )
    counts = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_sessions"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("customer_id", "n_sessions", session_bucket("n_sessions").alias("app_sess_cnt"))

    run_to_completion(counts, finish, checkpoint, result, "app_session_buckets")
    return _read_result(spark, result, SESSION_SCHEMA)


def app_session_buckets_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session buckets per customer maintained from the app log read as a stream."""
    return session_bucket_stream(spark, base_dir)


def page_count_stream(spark: SparkSession, base_dir: str, checkpoint: str | None = None, result: str | None = None) -> DataFrame:
    """Keep page loads per (customer, category) up to date; the app menu is a static lookup."""
    default_cp, default_result = stream_paths(spark, base_dir, "page_category_counts")
    checkpoint, result = checkpoint or default_cp, result or default_result
    log = stream_source(spark, base_dir, "app_log")
    menu = read_table(spark, base_dir, "app_pages").select("page_id", "category")
    loads = log.where((F.col("action") == "PL") & (F.col("customer_id") != "-")).select("customer_id", "page_id")
    counts = loads.join(bounded_broadcast(menu, MAX_APP_PAGES), "page_id").groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("visits")
    )
    run_to_completion(counts, lambda b: b.select("customer_id", "category", "visits"), checkpoint, result, "page_category_counts")
    return _read_result(spark, result, PAGE_COUNT_SCHEMA)


def page_category_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page loads per customer and category maintained from the app log stream."""
    return page_count_stream(spark, base_dir)


def card_total_stream(spark: SparkSession, base_dir: str, checkpoint: str | None = None, result: str | None = None) -> DataFrame:
    """Keep per-customer card spend and card-loan totals up to date from the ledger stream."""
    default_cp, default_result = stream_paths(spark, base_dir, "card_totals")
    checkpoint, result = checkpoint or default_cp, result or default_result
    ledger = stream_source(spark, base_dir, "card_ledger").where(F.col("customer_id").isNotNull())
    kind = F.col("entry_type")
    totals = ledger.groupBy("customer_id").agg(
        F.sum(F.when(kind == "SPEND", F.col("amount"))).alias("_spend"),
        F.sum(F.when(kind.isin("SHORT_LOAN", "LONG_LOAN"), F.col("amount"))).alias("_loan"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "customer_id",
            F.abs(F.coalesce(F.col("_spend"), F.lit(0))).cast("long").alias("cad_aset"),
            F.coalesce(F.col("_loan"), F.lit(0)).cast("long").alias("cad_loan"),
        )

    run_to_completion(totals, finish, checkpoint, result, "card_totals")
    return _read_result(spark, result, CARD_TOTAL_SCHEMA)


def card_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer card spend and card-loan totals maintained from the ledger stream."""
    return card_total_stream(spark, base_dir)


# DuckDB statement of the final results, for independent checks.
CARD_TOTALS_SQL = """
SELECT customer_id,
    CAST(abs(coalesce(sum(CASE WHEN entry_type = 'SPEND' THEN amount END), 0)) AS BIGINT) AS cad_aset,
    CAST(coalesce(sum(CASE WHEN entry_type IN ('SHORT_LOAN', 'LONG_LOAN') THEN amount END), 0) AS BIGINT) AS cad_loan
FROM card_ledger WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
