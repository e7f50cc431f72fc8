"""Customer-product holdings: the input of collaborative filtering.

Nine product groups select rows from four sources (bank accounts, cards,
insurance policies, funds). A product of a group is recommendable when its
support - rows with a known customer, or distinct policies for insurance -
is strictly above the group's threshold and its name does not contain the
group's excluded word. Holdings are counted per (customer, institution,
product, group) for customers of the customer master.

Plan shape: each source is scanned once; one bank-account row can belong to
several groups (a foreign-currency checking account is both INOUT and FRACT),
so groups are an ``explode`` of matching rules instead of nine scans.
Support and holding counts are hash aggregates with partial aggregation, so
the dominant checking product does not skew a task; the recommendable-product
list (one row per product) and the customer semi-join are sized by AQE.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.config import (
    CF_GROUPS,
    EXCLUDE_HOUSING,
    EXCLUDE_HOUSING_SUBSCRIPTION,
    EXCLUDE_MORTGAGE,
    LOAN_RANGES,
    RETAIL_FUND_CODES,
)
from finrec.functions.codes import valid_customer
from finrec.operators.relational import dense_index
from finrec.sources.schemas import HOLDINGS_SCHEMA
from finrec.sources.storage import dataset_root
from finrec.sources.tables import Sources

HOLDING_COLUMNS = ["customer_id", "institution_id", "product_name", "count", "product_group"]
# Groups whose holding count is distinct policies rather than rows.
UNIT_GROUPS = {"INSU"}


def _bank_groups() -> F.Column:
    code = F.col("account_code")
    rules = [
        F.when(code == 1001, F.lit("INOUT")),
        F.when(code == 1002, F.lit("BIND")),
        F.when(code == 1003, F.lit("SAVE")),
        F.when((code >= 3000) & (code < 3200), F.lit("SIN")),
        F.when((code >= 3200) & (code < 4000), F.lit("DAM")),
        F.when(F.col("is_fx") == "Y", F.lit("FRACT")),
    ]
    return F.filter(F.array(*rules), lambda g: g.isNotNull())


def _selection(src: Sources, groups: set[str]) -> tuple[DataFrame | None, DataFrame | None]:
    """Selected rows of the wanted groups, as (row-counted, policy-counted) frames.

    Columns: customer_id, institution_id, product_name, product_group (and
    unit_id, the policy id, for the policy-counted frame). Null product names
    are dropped.
    """
    base = ["customer_id", "institution_id", "product_name"]
    parts = []
    bank_groups = groups & {"INOUT", "BIND", "SAVE", "SIN", "DAM", "FRACT"}
    if bank_groups:
        bank = src.bank_accounts.select(*base, F.explode(_bank_groups()).alias("product_group"))
        parts.append(bank.where(F.col("product_group").isin(*sorted(bank_groups))))
    if "CAD" in groups:
        parts.append(src.cards.select(*base, F.lit("CAD").alias("product_group")))
    if "FUND" in groups:
        funds = src.funds.where(F.col("fund_code").isin(*RETAIL_FUND_CODES))
        parts.append(funds.select(*base, F.lit("FUND").alias("product_group")))
    rows = None
    for p in parts:
        rows = p if rows is None else rows.unionByName(p)
    units = None
    if "INSU" in groups:
        units = src.policies.select(
            *base, F.lit("INSU").alias("product_group"), F.col("policy_id").alias("unit_id")
        )
    if rows is not None:
        rows = rows.where(F.col("product_name").isNotNull())
    if units is not None:
        units = units.where(F.col("product_name").isNotNull())
    return rows, units


def _union(frames: list[DataFrame | None]) -> DataFrame:
    out = None
    for f in frames:
        if f is not None:
            out = f if out is None else out.unionByName(f)
    return out


def _support(rows: DataFrame | None, units: DataFrame | None) -> DataFrame:
    """(product_group, product_name, support) for every selected product."""
    keys = ["product_group", "product_name"]
    parts = []
    if rows is not None:
        parts.append(rows.groupBy(*keys).agg(F.count_if(valid_customer("customer_id")).cast("long").alias("support")))
    if units is not None:
        parts.append(
            units.groupBy(*keys).agg(
                F.count_distinct(F.when(valid_customer("customer_id"), F.col("unit_id"))).cast("long").alias("support")
            )
        )
    return _union(parts)


def _support_from_counts(counts: DataFrame, units: DataFrame | None) -> DataFrame:
    """Per-product support of the kept-product test, from the holding counts.

    For row-counted groups the support (rows with a known-looking customer)
    is the sum of the per-(customer, institution) counts, so the raw rows are
    not shuffled a second time. Distinct policies cannot be summed, so the
    insurance support is still counted on policy ids.
    """
    keys = ["product_group", "product_name"]
    row_part = counts.where(~F.col("product_group").isin(*sorted(UNIT_GROUPS))).groupBy(*keys).agg(
        F.sum("count").cast("long").alias("support")
    )
    if units is None:
        return row_part
    unit_part = units.where(valid_customer("customer_id")).groupBy(*keys).agg(
        F.count_distinct("unit_id").cast("long").alias("support")
    )
    return row_part.unionByName(unit_part)


def _counts(rows: DataFrame | None, units: DataFrame | None) -> DataFrame:
    keys = ["customer_id", "institution_id", "product_name", "product_group"]
    parts = []
    if rows is not None:
        parts.append(rows.where(valid_customer("customer_id")).groupBy(*keys).agg(F.count(F.lit(1)).alias("count")))
    if units is not None:
        parts.append(
            units.where(valid_customer("customer_id"))
            .groupBy(*keys)
            .agg(F.count_distinct("unit_id").cast("long").alias("count"))
        )
    return _union(parts)


def _keep_known(src: Sources, counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Holding counts of kept products and of customers in the customer master.

    Both filters are inner joins against unique keys (kept products are one
    row per product, known customers are de-duplicated) rather than semi-joins,
    which the optimizer would copy into every branch of the union below. The
    kept products are broadcast, so that the holders of one stay spread out.
    """
    known = src.customers.where(valid_customer("customer_id")).select("customer_id").distinct()
    return counts.join(F.broadcast(kept), ["product_group", "product_name"]).join(known, "customer_id")


def _rules(min_support: Mapping[str, int] | None, excludes: Mapping[str, str | None] | None):
    thresholds = {g.group: g.min_support for g in CF_GROUPS}
    words = {g.group: g.exclude for g in CF_GROUPS}
    thresholds.update(min_support or {})
    words.update(excludes or {})
    return thresholds, words


def _flag_products(support: DataFrame, thresholds: Mapping[str, int], words: Mapping[str, str | None]) -> DataFrame:
    """Adds ``excluded`` and ``kept`` to per-product support rows."""
    g = F.col("product_group")
    excluded = F.lit(False)
    threshold = F.lit(None).cast("long")
    for group, word in words.items():
        if word:
            excluded = F.when(g == group, F.col("product_name").contains(word)).otherwise(excluded)
    for group, value in thresholds.items():
        threshold = F.when(g == group, F.lit(value)).otherwise(threshold)
    return support.withColumn("excluded", excluded).withColumn(
        "kept", (F.col("support") > threshold) & ~F.col("excluded")
    )


def holdings_for_groups(
    src: Sources,
    groups: list[str] | None = None,
    min_support: Mapping[str, int] | None = None,
    excludes: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Holdings of recommendable products of the chosen groups (all nine by default)."""
    wanted = set(groups or [g.group for g in CF_GROUPS])
    thresholds, words = _rules(min_support, excludes)
    rows, units = _selection(src, wanted)
    counts = _counts(rows, units)
    kept = _flag_products(_support_from_counts(counts, units), thresholds, words).where("kept")
    return _keep_known(src, counts, kept.select("product_group", "product_name")).select(*HOLDING_COLUMNS)


def unified_holdings(
    spark: SparkSession,
    base_dir: str,
    min_support: Mapping[str, int] | None = None,
    excludes: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """All nine product groups' holdings stacked and tagged with the group.

    Columns: customer_id, institution_id, product_name, count, product_group.
    """
    return holdings_for_groups(Sources(spark, base_dir), None, min_support, excludes)


def product_support_counts(
    spark: SparkSession,
    base_dir: str,
    min_support: Mapping[str, int] | None = None,
    excludes: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Support of every selected product per group, whether it is excluded and kept."""
    src = Sources(spark, base_dir)
    thresholds, words = _rules(min_support, excludes)
    rows, units = _selection(src, {g.group for g in CF_GROUPS})
    return _flag_products(_support(rows, units), thresholds, words).select(
        "product_group", "product_name", "support", "excluded", "kept"
    )


def approx_product_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support per (group, product) for sizing thresholds on very large ledgers.

    Every estimate must be within 1% and products down to a support of 10
    must be present. A HyperLogLog++ sketch cannot promise that for small
    distinct-policy counts (it is off by one on a product of a dozen
    policies), so the distinct measure is counted exactly in two levels -
    distinct (group, product, policy) pairs, then a count per product - which
    costs one shuffle of the pairs and never builds a per-product set.
    Row-counted groups are plain partial-aggregated counts.
    """
    src = Sources(spark, base_dir)
    rows, units = _selection(src, {g.group for g in CF_GROUPS})
    keys = ["product_group", "product_name"]
    row_part = rows.groupBy(*keys).agg(F.count_if(valid_customer("customer_id")).cast("double").alias("approx_support"))
    pairs = units.select(*keys, F.when(valid_customer("customer_id"), F.col("unit_id")).alias("unit_id")).distinct()
    unit_part = pairs.groupBy(*keys).agg(F.count("unit_id").cast("double").alias("approx_support"))
    return row_part.unionByName(unit_part)


def _single_group(src: Sources, group: str, rows: DataFrame | None, units: DataFrame | None, min_support: int, exclude: str | None) -> DataFrame:
    counts = _counts(rows, units)
    kept = _flag_products(_support_from_counts(counts, units), {group: min_support}, {group: exclude}).where("kept")
    kept = kept.select("product_group", "product_name")
    return _keep_known(src, counts, kept).select("customer_id", "institution_id", "product_name", "count")


def deposit_holdings(
    spark: SparkSession,
    base_dir: str,
    code: int = 1001,
    min_support: int = 200,
    exclude: str | None = EXCLUDE_HOUSING_SUBSCRIPTION,
) -> DataFrame:
    """Holdings of one deposit account code after support and name filters."""
    src = Sources(spark, base_dir)
    rows = (
        src.bank_accounts.where(F.col("account_code") == code)
        .where(F.col("product_name").isNotNull())
        .select("customer_id", "institution_id", "product_name", F.lit("DEPOSIT").alias("product_group"))
    )
    return _single_group(src, "DEPOSIT", rows, None, min_support, exclude)


def loan_holdings(
    spark: SparkSession,
    base_dir: str,
    lo: int = 3000,
    hi: int = 3200,
    min_support: int = 100,
    exclude: str | None = "",
) -> DataFrame:
    """Holdings of loan accounts with ``lo <= account_code < hi`` after support and name filters.

    Products whose name holds ``exclude`` are left out, none if it is null. By
    default that is housing for unsecured loans and mortgages for secured ones.
    """
    if exclude == "":
        exclude = EXCLUDE_MORTGAGE if lo >= LOAN_RANGES["DAM"][0] else EXCLUDE_HOUSING
    src = Sources(spark, base_dir)
    code = F.col("account_code")
    rows = (
        src.bank_accounts.where((code >= lo) & (code < hi))
        .where(F.col("product_name").isNotNull())
        .select("customer_id", "institution_id", "product_name", F.lit("LOAN").alias("product_group"))
    )
    return _single_group(src, "LOAN", rows, None, min_support, exclude)


OTHER_KIND_SUPPORT = {"FRACT": 100, "CAD": 800, "INSU": 500, "FUND": 50}


def other_holdings(spark: SparkSession, base_dir: str, kind: str = "FRACT", min_support: int | None = None) -> DataFrame:
    """Holdings of foreign-currency accounts, cards, insurance or funds after a support filter."""
    if kind not in OTHER_KIND_SUPPORT:
        raise ValueError(f"unknown holding kind: {kind!r}; expected one of {sorted(OTHER_KIND_SUPPORT)}")
    src = Sources(spark, base_dir)
    rows, units = _selection(src, {kind})
    threshold = OTHER_KIND_SUPPORT[kind] if min_support is None else min_support
    return _single_group(src, kind, rows, units, threshold, None)


def active_holdings(holdings: DataFrame, min_rows: int = 3) -> DataFrame:
    """Holding rows of customers with at least ``min_rows`` holding rows.

    Rows are counted, not distinct products. The per-customer row count is an
    aggregate joined back on the customer, so a customer with a huge basket
    is counted with partial aggregation rather than inside one window.
    """
    counts = holdings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    active = counts.where(F.col("_rows") >= min_rows).select("customer_id")
    return holdings.join(active, "customer_id", "left_semi")


def active_customers(
    spark: SparkSession, base_dir: str, min_rows: int = 3, min_support: Mapping[str, int] | None = None
) -> DataFrame:
    """Customers with at least three holding rows, the population CF scores."""
    holdings = unified_holdings(spark, base_dir, min_support)
    return (
        holdings.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("product_name").alias("n_products"))
        .where(F.col("n_rows") >= min_rows)
    )


def holdings_dense_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active holdings with gap-free sorted integer ids of customers and products."""
    holdings = active_holdings(unified_holdings(spark, base_dir))
    customers = dense_index(holdings, "customer_id", "customer_index")
    products = dense_index(holdings, "product_name", "product_index")
    return holdings.join(customers, "customer_id").join(products, "product_name").select(
        "customer_id", "institution_id", "product_name", "product_group", "count", "customer_index", "product_index"
    )


PIVOT_GROUPS = ["INOUT", "BIND", "SAVE", "SIN", "DAM", "FRACT", "FUND", "INSU", "CAD"]


def customer_group_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active customer, the mean holding count in each of the nine groups (0 if none).

    The group domain is fixed, so the pivot needs no extra pass to find its values.
    """
    holdings = active_holdings(unified_holdings(spark, base_dir))
    wide = holdings.groupBy("customer_id").pivot("product_group", PIVOT_GROUPS).agg(F.avg("count"))
    return wide.select(
        "customer_id", *[F.coalesce(F.col(g), F.lit(0.0)).cast("double").alias(g.lower()) for g in PIVOT_GROUPS]
    )


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Nulls are written as \N so that an empty name ("") reads back as an
    # empty string rather than as null.
    "nullValue": "\\N",
    "encoding": "UTF-8",
    # Names may hold line breaks.
    "multiLine": "true",
}


def write_holdings_csv(holdings: DataFrame, path: str) -> None:
    """Hand holdings off as a folder of header CSV files (replaced on rerun)."""
    holdings.select(*[f.name for f in HOLDINGS_SCHEMA.fields]).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_holdings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read handed-off holdings with the fixed schema (no type inference)."""
    return spark.read.schema(HOLDINGS_SCHEMA).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def holdings_csv_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write unified holdings as header CSV and return the rows read back."""
    target = path or f"{dataset_root(spark, base_dir)}/exports/unified_holdings_csv"
    write_holdings_csv(unified_holdings(spark, base_dir), target)
    return read_holdings_csv(spark, target).select(*HOLDING_COLUMNS)


_GROUP_SELECTION_SQL = """
    SELECT customer_id, institution_id, product_name, 'INOUT' AS product_group, NULL AS unit_id FROM bank_accounts WHERE account_code = 1001
    UNION ALL SELECT customer_id, institution_id, product_name, 'BIND', NULL FROM bank_accounts WHERE account_code = 1002
    UNION ALL SELECT customer_id, institution_id, product_name, 'SAVE', NULL FROM bank_accounts WHERE account_code = 1003
    UNION ALL SELECT customer_id, institution_id, product_name, 'SIN', NULL FROM bank_accounts WHERE account_code >= 3000 AND account_code < 3200
    UNION ALL SELECT customer_id, institution_id, product_name, 'DAM', NULL FROM bank_accounts WHERE account_code >= 3200 AND account_code < 4000
    UNION ALL SELECT customer_id, institution_id, product_name, 'FRACT', NULL FROM bank_accounts WHERE is_fx = 'Y'
    UNION ALL SELECT customer_id, institution_id, product_name, 'CAD', NULL FROM cards
    UNION ALL SELECT customer_id, institution_id, product_name, 'INSU', policy_id FROM policies
    UNION ALL SELECT customer_id, institution_id, product_name, 'FUND', NULL FROM funds WHERE fund_code IN (413, 414, 415)
"""

_GROUP_RULES_SQL = """
    SELECT * FROM (VALUES ('INOUT', 200, '주택청약'), ('BIND', 200, '주택청약'), ('SAVE', 200, '주택청약'),
        ('SIN', 100, '주택'), ('DAM', 100, '주택담보대출'), ('FRACT', 100, NULL),
        ('CAD', 800, NULL), ('INSU', 500, NULL), ('FUND', 50, NULL)) AS r(product_group, min_support, excl)
"""

# DuckDB statement of product support per group (DuckDB dialect).
PRODUCT_SUPPORT_SQL = f"""
WITH sel AS ({_GROUP_SELECTION_SQL}),
rules AS ({_GROUP_RULES_SQL}),
support AS (
    SELECT product_group, product_name,
        CAST(CASE WHEN product_group = 'INSU'
             THEN count(DISTINCT CASE WHEN customer_id IS NOT NULL AND customer_id <> '-' THEN unit_id END)
             ELSE count(CASE WHEN customer_id IS NOT NULL AND customer_id <> '-' THEN 1 END) END AS BIGINT) AS support
    FROM sel WHERE product_name IS NOT NULL GROUP BY product_group, product_name
)
SELECT s.product_group, s.product_name, s.support,
    coalesce(r.excl IS NOT NULL AND strpos(s.product_name, r.excl) > 0, false) AS excluded,
    s.support > r.min_support AND NOT coalesce(r.excl IS NOT NULL AND strpos(s.product_name, r.excl) > 0, false) AS kept
FROM support s JOIN rules r USING (product_group)
"""

# DuckDB statement of unified holdings (DuckDB dialect).
UNIFIED_HOLDINGS_SQL = f"""
WITH sel AS ({_GROUP_SELECTION_SQL}),
support AS ({PRODUCT_SUPPORT_SQL}),
valid AS (
    SELECT * FROM sel
    WHERE customer_id IS NOT NULL AND customer_id <> '-' AND product_name IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM customers)
)
SELECT v.customer_id, v.institution_id, v.product_name,
    CAST(CASE WHEN v.product_group = 'INSU' THEN count(DISTINCT v.unit_id) ELSE count(*) END AS BIGINT) AS count,
    v.product_group
FROM valid v JOIN support s ON s.product_group = v.product_group AND s.product_name = v.product_name AND s.kept
GROUP BY v.customer_id, v.institution_id, v.product_name, v.product_group
"""

# DuckDB statement of active customers (DuckDB dialect).
ACTIVE_CUSTOMERS_SQL = f"""
WITH h AS ({UNIFIED_HOLDINGS_SQL})
SELECT customer_id, count(*) AS n_rows, count(DISTINCT product_name) AS n_products
FROM h GROUP BY customer_id HAVING count(*) >= 3
"""

ACTIVE_HOLDINGS_SQL = f"""
SELECT * FROM ({UNIFIED_HOLDINGS_SQL}) h
WHERE customer_id IN (SELECT customer_id FROM ({UNIFIED_HOLDINGS_SQL}) x GROUP BY customer_id HAVING count(*) >= 3)
"""

# DuckDB statement of the dense-index numbering (DuckDB dialect).
HOLDINGS_DENSE_INDEX_SQL = f"""
WITH h AS ({ACTIVE_HOLDINGS_SQL}),
c AS (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS customer_index FROM (SELECT DISTINCT customer_id FROM h)),
p AS (SELECT product_name, CAST(row_number() OVER (ORDER BY product_name) - 1 AS BIGINT) AS product_index FROM (SELECT DISTINCT product_name FROM h))
SELECT h.customer_id, h.institution_id, h.product_name, h.product_group, h.count, c.customer_index, p.product_index
FROM h JOIN c USING (customer_id) JOIN p USING (product_name)
"""

# DuckDB statement of the per-group pivot (DuckDB dialect).
CUSTOMER_GROUP_PIVOT_SQL = f"""
WITH h AS ({ACTIVE_HOLDINGS_SQL})
SELECT customer_id,
    coalesce(avg(CASE WHEN product_group = 'INOUT' THEN count END), 0) AS inout,
    coalesce(avg(CASE WHEN product_group = 'BIND' THEN count END), 0) AS bind,
    coalesce(avg(CASE WHEN product_group = 'SAVE' THEN count END), 0) AS save,
    coalesce(avg(CASE WHEN product_group = 'SIN' THEN count END), 0) AS sin,
    coalesce(avg(CASE WHEN product_group = 'DAM' THEN count END), 0) AS dam,
    coalesce(avg(CASE WHEN product_group = 'FRACT' THEN count END), 0) AS fract,
    coalesce(avg(CASE WHEN product_group = 'FUND' THEN count END), 0) AS fund,
    coalesce(avg(CASE WHEN product_group = 'INSU' THEN count END), 0) AS insu,
    coalesce(avg(CASE WHEN product_group = 'CAD' THEN count END), 0) AS cad
FROM h GROUP BY customer_id
"""


def _single_group_sql(selection: str, min_support: int, exclude: str | None, unit: bool = False) -> str:
    excl = f"AND strpos(product_name, '{exclude}') = 0" if exclude else ""
    measure = "count(DISTINCT unit_id)" if unit else "count(*)"
    return f"""
WITH sel AS ({selection}),
valid AS (SELECT * FROM sel WHERE customer_id IS NOT NULL AND customer_id <> '-'),
kept AS (SELECT product_name FROM valid GROUP BY product_name HAVING {measure} > {min_support})
SELECT customer_id, institution_id, product_name, CAST({measure} AS BIGINT) AS count
FROM valid
WHERE product_name IN (SELECT product_name FROM kept) {excl}
  AND customer_id IN (SELECT customer_id FROM customers)
GROUP BY customer_id, institution_id, product_name
"""


# DuckDB statements of the single-group holdings with their default parameters.
DEPOSIT_HOLDINGS_SQL = _single_group_sql(
    "SELECT customer_id, institution_id, product_name FROM bank_accounts WHERE account_code = 1001 AND product_name IS NOT NULL",
    200,
    "주택청약",
)
LOAN_HOLDINGS_SQL = _single_group_sql(
    "SELECT customer_id, institution_id, product_name FROM bank_accounts WHERE account_code >= 3000 AND account_code < 3200 AND product_name IS NOT NULL",
    100,
    "주택",
)
OTHER_HOLDINGS_SQL = _single_group_sql(
    "SELECT customer_id, institution_id, product_name FROM bank_accounts WHERE is_fx = 'Y' AND product_name IS NOT NULL",
    100,
    None,
)

