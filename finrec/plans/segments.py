"""Customer segments: min-max scaled features, k-means, and per-segment tags.

The 21 features are rescaled to [0, 1] with column statistics gathered in one
aggregate. Segments come from MLlib's ``KMeans`` (k-means|| start, seed 777);
a few Lloyd steps written as DataFrame aggregates then make the partition a
converged one (every customer nearest to its own segment's mean). Each
segment gets an asset and a debt tag (average rank of its mean totals) and a
sex tag; customers inherit their segment's tags.

Only k x 21 centre coordinates and column statistics reach the driver.
Distances to the k centres are plain column expressions, so assignment stays
inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finrec.config import (
    DEFAULT_RUN_TS,
    FEATURE_COLUMNS,
    KMEANS_K,
    KMEANS_MAX_ITER,
    KMEANS_SEED,
    KMEANS_TOL,
)
from finrec.functions.dates import audit_columns, audit_values, parse_day
from finrec.plans.features import CUSTOMER_FEATURES_SQL, FEATURE_TABLE, build_features, read_features
from finrec.plans.popularity import qualifying_rows, signup_days
from finrec.sources.storage import extract_root, read_snapshot, snapshot_is_of, table_root, write_snapshot
from finrec.sources.tables import Sources

# Fixed grid centres: k points evenly spaced on the diagonal of the unit
# cube of scaled features (segment j sits at j / (k - 1) on every axis).
DEFAULT_CENTRES = [[j / (KMEANS_K - 1)] * len(FEATURE_COLUMNS) for j in range(KMEANS_K)]

ASSET_COLUMNS = ["su_aset", "irp_aset", "insu_aset", "fund_aset", "fract_aset", "cad_aset"]
DEBT_COLUMNS = ["max_loan", "avg_loan", "prepay_aset", "cad_loan"]


def feature_table(spark: SparkSession, base_dir: str, as_of: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The day's feature table, building and writing it first when it is missing.

    The daily run's table serves only if it was made from this extract;
    otherwise the extract gets a feature table of its own. Ages are as of the
    run date unless ``as_of`` is given.
    """
    base_date = audit_values(run_ts)["base_date"]
    root = table_root(spark, base_dir, FEATURE_TABLE)
    if not snapshot_is_of(spark, root, base_date, base_dir):
        root = f"{extract_root(spark, base_dir)}/tables/{FEATURE_TABLE}"
        if not snapshot_is_of(spark, root, base_date, base_dir):
            day = as_of or parse_day(run_ts).strftime("%Y-%m-%d")
            write_snapshot(build_features(Sources(spark, base_dir), day), root, base_date, base_dir)
    return read_features(spark, base_dir, run_ts, root)


def scaling_expressions(features: DataFrame) -> dict[str, F.Column]:
    """Expressions rescaling each feature to [0, 1] with one pass of column statistics.

    A constant column becomes 0.
    """
    stats = features.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in FEATURE_COLUMNS],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in FEATURE_COLUMNS],
    ).first()
    out = {}
    for c in FEATURE_COLUMNS:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            out[c] = F.lit(0.0)
        else:
            out[c] = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
    return out


def scale_features(features: DataFrame) -> DataFrame:
    """customer_id plus the 21 features rescaled to [0, 1]; a constant column becomes 0."""
    exprs = scaling_expressions(features)
    return features.select("customer_id", *[exprs[c].alias(c) for c in FEATURE_COLUMNS])


def minmax_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer feature rescaled to [0, 1] over all customers."""
    return scale_features(feature_table(spark, base_dir))


def _nearest(centres: list[list[float]], coords: dict[str, F.Column] | None = None) -> F.Column:
    """struct(d, segment) of the nearest centre; ties go to the lowest segment id.

    ``coords`` gives the scaled coordinate expressions (default: the columns
    of the same names).
    """
    candidates = []
    for j, centre in enumerate(centres):
        sq = None
        for c, v in zip(FEATURE_COLUMNS, centre):
            x = coords[c] if coords else F.col(c)
            term = (x - F.lit(float(v))) * (x - F.lit(float(v)))
            sq = term if sq is None else sq + term
        candidates.append(F.struct(F.sqrt(sq).alias("d"), F.lit(j).alias("s")))
    return F.array_min(F.array(*candidates))


def assign(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """customer_id, segment and distance to the nearest centre."""
    return scaled.select("customer_id", _nearest(centres).alias("_n")).select(
        "customer_id", F.col("_n.s").cast("int").alias("segment"), F.col("_n.d").alias("distance")
    )


def _means(scaled: DataFrame, centres: list[list[float]]) -> dict[int, tuple[int, list[float]]]:
    nearest = scaled.withColumn("_seg", _nearest(centres).getField("s"))
    rows = nearest.groupBy("_seg").agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in FEATURE_COLUMNS]).collect()
    return {r["_seg"]: (r["_n"], [float(r[c]) for c in FEATURE_COLUMNS]) for r in rows}


def fit_centres(
    scaled: DataFrame,
    k: int = KMEANS_K,
    seed: int = KMEANS_SEED,
    max_iter: int = KMEANS_MAX_ITER,
    tol: float = KMEANS_TOL,
    refine_tol: float = 1e-4,
) -> list[list[float]]:
    """k-means centres of the scaled features (k-means|| start, Euclidean).

    MLlib's fit stops when no centre moves more than ``tol``; Lloyd steps
    (one aggregate pass each) then repeat "assign to nearest, move to mean"
    until no centre moves more than ``refine_tol``, so every centre is the
    mean of its members to that precision and the partition is converged.
    Raises if ``max_iter`` steps do not get there.
    """
    held = scaled.is_cached
    if not held:
        scaled.persist()
    try:
        vectors = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(scaled).select("features")
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||").fit(vectors)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        for _ in range(max_iter):
            means = _means(scaled, centres)
            empty = [j for j in range(len(centres)) if j not in means]
            if empty:
                # Re-seed an emptied segment at the point farthest from its
                # centre, then keep iterating.
                far = assign(scaled, centres).orderBy(F.col("distance").desc(), "customer_id").first()
                point = scaled.where(F.col("customer_id") == far["customer_id"]).first()
                centres[empty[0]] = [float(point[c]) for c in FEATURE_COLUMNS]
                continue
            moved = 0.0
            for j in range(len(centres)):
                new = means[j][1]
                moved = max(moved, max(abs(a - b) for a, b in zip(new, centres[j])))
                centres[j] = new
            if moved < refine_tol:
                break
        else:
            raise RuntimeError(f"k-means did not converge within {max_iter} steps")
    finally:
        if not held:
            scaled.unpersist()
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def mean_silhouettes(scaled: DataFrame, choices: dict[int, list[list[float]]]) -> dict[int, float]:
    """The mean silhouette of all customers for each choice of centres.

    Distances are squared Euclidean ones, so a customer's mean distance to the
    members of a segment follows from the segment's size, sum and sum of
    squares. Two passes over the customers are enough for all choices, and no two
    customers are ever compared.
    """
    books = {k: np.array(c, np.float64) for k, c in choices.items()}
    rows = scaled.select(*FEATURE_COLUMNS)

    def batches_of(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in batches_of(batches):
            terms = np.column_stack([np.ones(len(points)), (points**2).sum(axis=1), points])
            for k, book in books.items():
                segment = _squared_distances(points, book).argmin(axis=1)
                sums = np.stack([np.bincount(segment, t, len(book)) for t in terms.T], axis=1)
                at = np.indices(sums.shape).reshape(2, -1)
                yield pa.RecordBatch.from_pydict({"k": np.full(sums.size, k), "segment": at[0], "term": at[1], "total": sums.ravel()})

    totals = {k: np.zeros((len(book), len(FEATURE_COLUMNS) + 2)) for k, book in books.items()}
    for row in rows.mapInArrow(summed, "k long, segment long, term long, total double").groupBy("k", "segment", "term").agg(F.sum("total").alias("total")).collect():
        totals[row["k"]][row["segment"], row["term"]] = row["total"]

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in batches_of(batches):
            row, squares = np.arange(len(points)), (points**2).sum(axis=1)[:, None]
            for k, book in books.items():
                own = _squared_distances(points, book).argmin(axis=1)
                n, of_squares, sums = totals[k][:, 0], totals[k][:, 1], totals[k][:, 2:]
                apart = np.maximum(squares * n - 2 * points @ sums.T + of_squares, 0)
                a = apart[row, own] / np.maximum(n[own] - 1, 1)
                others = np.where(n > 0, apart / np.maximum(n, 1), np.inf)
                others[row, own] = np.inf
                b = others.min(axis=1)
                larger = np.maximum(a, b)
                value = np.where((n[own] > 1) & (larger > 0) & np.isfinite(b), (b - a) / np.where(larger > 0, larger, 1), 0)
                yield pa.RecordBatch.from_pydict({"k": [k], "total": [float(value.sum())], "n": [len(points)]})

    found = rows.mapInArrow(scored, "k long, total double, n long").groupBy("k").agg((F.sum("total") / F.sum("n")).alias("mean"))
    return {r["k"]: r["mean"] for r in found.collect()}


def segment_count_choice(
    spark: SparkSession, base_dir: str, counts: Sequence[int] = range(2, 11), seed: int = KMEANS_SEED
) -> DataFrame:
    """Centres and mean silhouette for each number of segments, with the best number marked.

    Numbers above that of the distinct customers' features have no row. The
    fits run side by side over one cached copy of the scaled features.
    """
    scaled = scale_features(feature_table(spark, base_dir)).persist()
    try:
        distinct = scaled.select(*FEATURE_COLUMNS).distinct().limit(max(counts)).count()
        possible = [k for k in counts if k <= distinct]
        with ThreadPoolExecutor(4) as pool:
            choices = dict(zip(possible, pool.map(lambda k: fit_centres(scaled, k, seed), possible), strict=True))
        found = mean_silhouettes(scaled, choices) if choices else {}
    finally:
        scaled.unpersist()
    best = max(possible, key=lambda k: (found[k], -k), default=None)
    rows = [(k, choices[k], found[k], k == best) for k in possible]
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, silhouette double, chosen boolean")


def kmeans_segments(spark: SparkSession, base_dir: str, k: int = KMEANS_K, seed: int = KMEANS_SEED) -> DataFrame:
    """Segment centres of the scaled features with their sizes."""
    scaled = scale_features(feature_table(spark, base_dir))
    centres = fit_centres(scaled, k=k, seed=seed)
    sizes = assign(scaled, centres).groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"))
    centre_rows = spark.createDataFrame(
        [(j, c) for j, c in enumerate(centres)],
        T.StructType([T.StructField("segment", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))]),
    )
    return centre_rows.join(sizes, "segment", "left").select(
        "segment", F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"), "center"
    )


def assigned_features(features: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest-centre segment and distance with the unscaled features, in one pass (no join)."""
    nearest = _nearest(centres, scaling_expressions(features))
    return features.select("customer_id", nearest.alias("_n"), *FEATURE_COLUMNS).select(
        "customer_id",
        F.col("_n.s").cast("int").alias("segment"),
        F.col("_n.d").alias("distance"),
        *FEATURE_COLUMNS,
    )


def assign_segments(spark: SparkSession, base_dir: str, centres: list[list[float]] | None = None) -> DataFrame:
    """Nearest of the given centres (default: the diagonal grid centres) for every customer."""
    return assigned_features(feature_table(spark, base_dir), centres or DEFAULT_CENTRES)


def with_totals(features: DataFrame) -> DataFrame:
    """Adds aset (assets incl. card spend) and debt to feature rows."""
    aset = sum((F.col(c) for c in ASSET_COLUMNS[1:]), F.col(ASSET_COLUMNS[0])).cast("long")
    debt = sum((F.col(c) for c in DEBT_COLUMNS[1:]), F.col(DEBT_COLUMNS[0]).cast("double")).cast("double")
    return features.withColumns({"aset": aset, "debt": debt})


def asset_debt_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total assets and total debt per customer."""
    return with_totals(feature_table(spark, base_dir)).select("customer_id", "aset", "debt")


PROFILE_COLUMNS = [*FEATURE_COLUMNS, "aset", "debt"]


def profiles_of(assigned: DataFrame) -> DataFrame:
    """Per segment: size and the mean of every feature, aset and debt."""
    return with_totals(assigned).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in PROFILE_COLUMNS],
    )


def segment_profiles(spark: SparkSession, base_dir: str, centres: list[list[float]] | None = None) -> DataFrame:
    """Mean of every unscaled feature, total assets and total debt per segment."""
    return profiles_of(assign_segments(spark, base_dir, centres))


def segment_profiles_long(spark: SparkSession, base_dir: str, centres: list[list[float]] | None = None) -> DataFrame:
    """Segment profiles flipped to one row per segment and feature."""
    wide = segment_profiles(spark, base_dir, centres)
    renamed = wide.select("segment", *[F.col(f"mean_{c}").alias(c) for c in PROFILE_COLUMNS])
    return renamed.unpivot(["segment"], PROFILE_COLUMNS, "feature", "mean")


def ranks_of(profiles: DataFrame) -> DataFrame:
    """Average ranks of segments by mean assets and debt (1 lowest, ties share).

    The window spans the k segment rows only.
    """

    def avg_rank(col: str) -> F.Column:
        return (
            F.rank().over(Window.orderBy(col)).cast("double")
            + (F.count(F.lit(1)).over(Window.partitionBy(col)).cast("double") - 1.0) / 2.0
        )

    return profiles.select(
        "segment", "mean_aset", "mean_debt", avg_rank("mean_aset").alias("asset_rank"), avg_rank("mean_debt").alias("debt_rank")
    )


def segment_ranks(spark: SparkSession, base_dir: str, centres: list[list[float]] | None = None) -> DataFrame:
    """Rank of each segment by mean assets and by mean debt."""
    return ranks_of(segment_profiles(spark, base_dir, centres))


def sex_tag(mean_sex: F.Column) -> F.Column:
    """1 below 1.1, 2 above 1.9, 3 otherwise (both boundaries give 3)."""
    return F.when(mean_sex < 1.1, 1).when(mean_sex > 1.9, 2).otherwise(3).cast("int")


def segment_sex_tags(spark: SparkSession, base_dir: str, centres: list[list[float]] | None = None) -> DataFrame:
    """A sex tag per segment from its mean sex code."""
    profiles = segment_profiles(spark, base_dir, centres)
    return profiles.select("segment", "mean_sex", sex_tag(F.col("mean_sex")).alias("sex_tag"))


def segment_signups(accounts: DataFrame) -> DataFrame:
    """Checking sign-ups whose open date is all digits above 20000000."""
    rows = qualifying_rows(accounts, 1001, "주택청약")
    opened = F.col("opened_on")
    dated = rows.where(opened.rlike("^[0-9]+$") & (opened.try_cast("decimal(38,0)") > F.lit(20000000)))
    return dated.select("customer_id", "opened_on", "product_name").distinct()


def top_products_of(signups: DataFrame, segments: DataFrame) -> DataFrame:
    """Sign-ups per (segment, product), ranked within the segment, with the product's first date."""
    first = signup_days(signups).groupBy("product_name").agg(F.min("opened_on").alias("first_date"))
    counts = signups.join(segments.select("customer_id", "segment"), "customer_id").groupBy("segment", "product_name").agg(
        F.count(F.lit(1)).alias("signups")
    )
    w = Window.partitionBy("segment").orderBy(F.col("signups").desc(), F.col("product_name"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).join(first, "product_name").select(
        "segment", "product_name", "signups", "rank", "first_date"
    )


def segment_top_products(spark: SparkSession, base_dir: str, centres: list[list[float]] | None = None) -> DataFrame:
    """Checking-product sign-ups per segment, ranked, with first sign-up date."""
    segments = assign_segments(spark, base_dir, centres)
    return top_products_of(segment_signups(Sources(spark, base_dir).bank_accounts), segments)


TAG_COLUMNS = ["customer_id", "base_date", "etl_date", "saved_at", "segment", "asset_tag", "debt_tag", "sex_tag"]
TAG_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("base_date", T.StringType()),
        T.StructField("etl_date", T.StringType()),
        T.StructField("saved_at", T.StringType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("asset_tag", T.DoubleType()),
        T.StructField("debt_tag", T.DoubleType()),
        T.StructField("sex_tag", T.IntegerType()),
    ]
)


def tags_of(assigned: DataFrame, run_ts: str) -> DataFrame:
    """Each customer's segment tags plus audit columns."""
    profiles = profiles_of(assigned)
    tags = ranks_of(profiles).join(profiles.select("segment", "mean_sex"), "segment").select(
        "segment",
        F.col("asset_rank").alias("asset_tag"),
        F.col("debt_rank").alias("debt_tag"),
        sex_tag(F.col("mean_sex")).alias("sex_tag"),
    )
    # One row per segment: k rows at most, so the broadcast is bounded by k.
    return (
        assigned.select("customer_id", "segment")
        .join(F.broadcast(tags), "segment")
        .withColumns(audit_columns(run_ts))
        .select(*TAG_COLUMNS)
    )


def customer_segment_tags_daily(
    spark: SparkSession,
    base_dir: str,
    run_ts: str = DEFAULT_RUN_TS,
    k: int = KMEANS_K,
    seed: int = KMEANS_SEED,
    output_root: str | None = None,
) -> DataFrame:
    """Fit k-means segments, tag every customer and write the day's snapshot."""
    features = feature_table(spark, base_dir, run_ts=run_ts)
    scaled = scale_features(features)
    centres = fit_centres(scaled, k=k, seed=seed)
    assigned = assigned_features(features, centres)
    root = output_root or table_root(spark, base_dir, "customer_segment_tags_daily")
    base_date = audit_values(run_ts)["base_date"]
    write_snapshot(tags_of(assigned, run_ts), root, base_date)
    return read_snapshot(spark, root, base_date, TAG_SCHEMA, TAG_COLUMNS)


# ------------------------------------------- DuckDB statements for checks

MINMAX_SCALED_FEATURES_SQL = (
    f"WITH f AS ({CUSTOMER_FEATURES_SQL}) SELECT customer_id, "
    + ", ".join(
        f"CAST(coalesce((CAST({c} AS DOUBLE) - min({c}) OVER ()) / nullif(CAST(max({c}) OVER () - min({c}) OVER () AS DOUBLE), 0), 0) AS DOUBLE) AS {c}"
        for c in FEATURE_COLUMNS
    )
    + " FROM f"
)

_DISTANCE_SQL = [
    "sqrt(" + " + ".join(f"({c} - {float(v)!r}) * ({c} - {float(v)!r})" for c, v in zip(FEATURE_COLUMNS, centre)) + ")"
    for centre in DEFAULT_CENTRES
]

_NEAREST_SQL = (
    f"WITH s AS ({MINMAX_SCALED_FEATURES_SQL}), d AS (SELECT customer_id, "
    + ", ".join(f"{expr} AS d{j}" for j, expr in enumerate(_DISTANCE_SQL))
    + " FROM s), m AS (SELECT *, least("
    + ", ".join(f"d{j}" for j in range(len(DEFAULT_CENTRES)))
    + ") AS dmin FROM d) SELECT customer_id, CAST(CASE "
    + " ".join(f"WHEN d{j} = dmin THEN {j}" for j in range(len(DEFAULT_CENTRES)))
    + " END AS INTEGER) AS segment, dmin AS distance FROM m"
)

ASSIGN_SEGMENTS_SQL = (
    f"SELECT n.customer_id, n.segment, n.distance, "
    + ", ".join(f"f.{c}" for c in FEATURE_COLUMNS)
    + f" FROM ({_NEAREST_SQL}) n JOIN ({CUSTOMER_FEATURES_SQL}) f USING (customer_id)"
)

ASSET_DEBT_TOTALS_SQL = (
    "SELECT customer_id, CAST(" + " + ".join(ASSET_COLUMNS) + " AS BIGINT) AS aset, CAST("
    + " + ".join(DEBT_COLUMNS) + f" AS DOUBLE) AS debt FROM ({CUSTOMER_FEATURES_SQL}) f"
)

SEGMENT_PROFILES_SQL = (
    "SELECT segment, count(*) AS n_customers, "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS mean_{c}" for c in FEATURE_COLUMNS)
    + ", avg(CAST(" + " + ".join(ASSET_COLUMNS) + " AS DOUBLE)) AS mean_aset"
    + ", avg(CAST(" + " + ".join(DEBT_COLUMNS) + " AS DOUBLE)) AS mean_debt"
    + f" FROM ({ASSIGN_SEGMENTS_SQL}) a GROUP BY segment"
)

SEGMENT_PROFILES_LONG_SQL = (
    f"SELECT segment, feature, mean FROM (UNPIVOT ({SEGMENT_PROFILES_SQL}) ON "
    + ", ".join(f"mean_{c} AS '{c}'" for c in PROFILE_COLUMNS)
    + " INTO NAME feature VALUE mean)"
)

SEGMENT_RANKS_SQL = f"""
SELECT segment, mean_aset, mean_debt,
    CAST(rank() OVER (ORDER BY mean_aset) + (count(*) OVER (PARTITION BY mean_aset) - 1) / 2.0 AS DOUBLE) AS asset_rank,
    CAST(rank() OVER (ORDER BY mean_debt) + (count(*) OVER (PARTITION BY mean_debt) - 1) / 2.0 AS DOUBLE) AS debt_rank
FROM ({SEGMENT_PROFILES_SQL}) p
"""

SEGMENT_SEX_TAGS_SQL = f"""
SELECT segment, mean_sex, CAST(CASE WHEN mean_sex < 1.1 THEN 1 WHEN mean_sex > 1.9 THEN 2 ELSE 3 END AS INTEGER) AS sex_tag
FROM ({SEGMENT_PROFILES_SQL}) p
"""

SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH r AS (SELECT * FROM bank_accounts WHERE account_code = 1001 AND customer_id IS NOT NULL AND customer_id <> '-'),
kept AS (SELECT product_name FROM r GROUP BY product_name HAVING count(*) > 2 AND strpos(product_name, '주택청약') = 0),
s AS (
    SELECT DISTINCT customer_id, opened_on, product_name FROM r
    WHERE product_name IN (SELECT product_name FROM kept)
      AND regexp_full_match(opened_on, '[0-9]+') AND TRY_CAST(opened_on AS DECIMAL(38, 0)) > 20000000
),
c AS (
    SELECT a.segment, s.product_name, count(*) AS signups
    FROM s JOIN ({_NEAREST_SQL}) a USING (customer_id) GROUP BY a.segment, s.product_name
)
SELECT c.segment, c.product_name, c.signups,
    CAST(row_number() OVER (PARTITION BY c.segment ORDER BY c.signups DESC, c.product_name) AS INTEGER) AS rank,
    (SELECT min(opened_on) FROM s WHERE s.product_name = c.product_name) AS first_date
FROM c
"""
