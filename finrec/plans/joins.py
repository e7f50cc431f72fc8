"""How likely each customer is to newly join each product group within the next month.

The propensity models recognise members. These models look ahead instead: they
learn from the features of an earlier day who joined after it, among the customers
who were not members on that day. One logistic regression per group keeps the mean
score near the share of customers who really join, so scores can be read as
probabilities and compared between groups.
"""

from __future__ import annotations

import logging
import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.config import ALL_GROUP_CODES, FEATURE_COLUMNS
from finrec.operators.relational import first_per_key, seeded_key
from finrec.plans.periods import membership_periods
from finrec.plans.propensity import ROWS_PER_TASK
from finrec.sources.storage import dataset_root
from finrec.sources.tables import table_path

log = logging.getLogger(__name__)

CODES = ["sex", "region", "app_most_page"]
AMOUNTS = [c for c in FEATURE_COLUMNS if c not in CODES]
REPORT = (
    "group_code string, has_model boolean, cases long, joined long, base_rate double, "
    "held_out long, held_out_joined long, held_out_auc double, held_out_log_loss double, base_rate_log_loss double"
)


def _inputs() -> Pipeline:
    """Amounts and counts on a logarithmic scale and codes as flags, with nulls as 0."""
    logs = [f"signum(coalesce({c}, 0)) * ln(1 + abs(coalesce({c}, 0))) AS log_{c}" for c in AMOUNTS]
    codes = [f"greatest(cast(coalesce({c}, 0) AS int), 0) AS code_{c}" for c in CODES]
    encoder = OneHotEncoder(inputCols=[f"code_{c}" for c in CODES], outputCols=[f"flags_{c}" for c in CODES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in AMOUNTS] + encoder.getOutputCols(), outputCol="inputs")
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {', '.join(logs + codes)} FROM __THIS__"), encoder, assembler])


def _day(date: str) -> Column:
    return F.to_date(F.lit(date), "yyyyMMdd")


def with_memberships(features: DataFrame, periods: DataFrame, day: str, until: str | None = None) -> DataFrame:
    """One row per customer, with the groups they are in on ``day`` (``member_of``) and those they enter later.

    ``joined`` has the groups in which a period starts after ``day`` and not after ``until``.
    """
    started, ended = F.col("started_on"), F.col("ended_on")
    now = (started <= _day(day)) & (ended.isNull() | (ended > _day(day)))
    later = (started > _day(day)) & (started <= _day(until or day))
    groups = periods.groupBy("customer_id").agg(
        F.collect_set(F.when(now, F.col("group_code"))).alias("member_of"), F.collect_set(F.when(later, F.col("group_code"))).alias("joined")
    )
    none = F.array().cast("array<string>")
    return (
        first_per_key(features, ["customer_id"], [F.lit(0)])
        .join(groups, "customer_id", "left")
        .withColumns({c: F.coalesce(c, none) for c in ("member_of", "joined")})
    )


def fit_join_models(customers: DataFrame, folder: str, test_share: float = 0.2, penalty: float = 0.01, seed: int = 915) -> DataFrame:
    """Learn from ``customers`` (see ``with_memberships``) who joins each group, and save the models in ``folder``.

    Returns, and saves as ``report``, one row per group: its cases (customers
    who are not members), how many joined, and how well the model does on about
    ``test_share`` of the customers, whom it never saw, against the constant
    base rate. A group in which all cases or none joined has no model. At least one
    case of either kind is always learned from, so rare groups have models too.
    """
    spark = customers.sparkSession
    prepared = _inputs().fit(customers)
    prepared.save(f"{folder}/inputs")
    key = F.pmod(seeded_key(seed, "customer_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    data = prepared.transform(customers).select("inputs", "member_of", "joined", key.alias("key")).persist()

    def cases(group: str) -> DataFrame:
        return data.where(~F.array_contains("member_of", group)).withColumn("label", F.array_contains("joined", group).cast("double"))

    def fit(group: str) -> tuple:
        label = F.col("label")
        n, joined, *last = cases(group).agg(F.count("*"), F.count_if(label == 1), F.max(F.when(label == 1, F.col("key"))), F.max(F.when(label == 0, F.col("key")))).first()
        if joined in (0, n):
            log.warning("no model for joining group %s: %d of %d customers joined", group, joined, n)
            return (group, False, n, joined, joined / n if n else None, 0, 0, None, None, None)
        border = min(test_share, *last)
        model = LogisticRegression(
            featuresCol="inputs", regParam=penalty, maxIter=50, probabilityCol=f"probability_{group}", rawPredictionCol=f"raw_{group}", predictionCol=f"joins_{group}"
        ).fit(cases(group).where(F.col("key") >= border).coalesce(math.ceil(n / ROWS_PER_TASK)))
        model.save(f"{folder}/{group}")
        held_out = model.transform(cases(group).where(F.col("key") < border))
        score = vector_to_array(f"probability_{group}")[1]

        def loss(p: Column) -> Column:
            return F.avg(-F.ln(F.greatest(F.when(label == 1, p).otherwise(1 - p), F.lit(1e-12))))

        tested, hits, own, constant = held_out.agg(F.count("*"), F.count_if(label == 1), loss(score), loss(F.lit(joined / n))).first()
        auc = BinaryClassificationEvaluator(rawPredictionCol=f"raw_{group}").evaluate(held_out) if 0 < hits < tested else None
        return (group, True, n, joined, joined / n, tested, hits, auc, own, constant)

    try:
        with ThreadPoolExecutor(len(ALL_GROUP_CODES)) as pool:
            report = spark.createDataFrame(list(pool.map(fit, ALL_GROUP_CODES)), REPORT)
    finally:
        data.unpersist()
    report.coalesce(1).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def score_joins(customers: DataFrame, folder: str) -> DataFrame:
    """Score every customer for each group that has a model in ``folder`` and that they are not in."""
    spark = customers.sparkSession
    rates = {r["group_code"]: r["base_rate"] for r in spark.read.parquet(f"{folder}/report").where("has_model").collect()}
    scored = PipelineModel.load(f"{folder}/inputs").transform(customers).select("customer_id", "member_of", "inputs")
    for group in sorted(rates):
        scored = LogisticRegressionModel.load(f"{folder}/{group}").transform(scored)
    rows = [
        F.struct(F.lit(g).alias("group_code"), vector_to_array(f"probability_{g}")[1].alias("score"), F.lit(rate).alias("base_rate"))
        for g, rate in sorted(rates.items())
    ]
    every = F.array(*rows) if rows else F.array().cast("array<struct<group_code:string,score:double,base_rate:double>>")
    return scored.select("customer_id", F.inline(F.filter(every, lambda r: ~F.array_contains("member_of", r["group_code"]))))


def group_join_forecast(spark: SparkSession, base_dir: str, train_date: str = "20261130", score_date: str = "20261231") -> DataFrame:
    """Learn who joined between the two dates, then score the customers of the later one.

    The models and their report stay in a new folder under ``models/joins``, which is logged.
    """
    history = spark.read.parquet(table_path(base_dir, "feature_history"))
    periods = membership_periods(spark, base_dir)
    folder = f"{dataset_root(spark, base_dir)}/models/joins/{score_date}-{uuid.uuid4().hex}"

    def on(day: str) -> DataFrame:
        return history.where(F.col("base_date") == day).select("customer_id", *FEATURE_COLUMNS)

    fit_join_models(with_memberships(on(train_date), periods, train_date, score_date), folder)
    log.info("models of joining customers and their report are in %s", folder)
    return score_joins(with_memberships(on(score_date), periods, score_date), folder)
