"""The customer feature table read by segmentation and propensity models.

Ten blocks, each reduced to one row per customer before anything is joined:
demographics (sex, age, region), deposits (su_*), pensions (irp_*), insurance
(insu_*), funds (fund_*), foreign currency (fract_*), loans (max_loan,
avg_loan, prepay_aset), card loans (cad_loan), cards (cad_cnt, cad_aset) and
app usage (app_sess_cnt, app_most_page). The blocks are left-joined onto the
customers that have a region, and anything missing becomes 0.

Every block ends in a hash aggregate keyed by customer_id, so the final
left-join chain reads children that are already partitioned on customer_id
and adds no extra exchange. "First row per key" steps are aggregates over
ordered structs, which stay skew-safe when one key holds many rows. Small
fixed lookups (exchange rates per currency, the app menu) are broadcast only
after their row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finrec.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, FEATURE_COLUMNS, HOME_CATEGORY
from finrec.functions.codes import category_code, postal_region, relabel_category, session_bucket, valid_customer
from finrec.functions.dates import age_years, audit_values, real_date
from finrec.operators.relational import bounded_broadcast, first_per_key, nulls_last
from finrec.sources.storage import read_snapshot, table_root, write_snapshot
from finrec.sources.tables import Sources

# Upper bounds on fixed lookup tables before they are broadcast.
MAX_CURRENCIES = 10_000
MAX_APP_PAGES = 100_000

FEATURE_TYPES = {
    "su_cnt": "long",
    "su_aset": "long",
    "irp_cnt": "long",
    "irp_aset": "long",
    "insu_cnt": "long",
    "insu_aset": "long",
    "fund_cnt": "long",
    "fund_aset": "long",
    "fract_cnt": "long",
    "fract_aset": "long",
    "sex": "int",
    "age": "int",
    "region": "int",
    "max_loan": "long",
    "avg_loan": "double",
    "prepay_aset": "long",
    "cad_loan": "long",
    "cad_cnt": "long",
    "cad_aset": "long",
    "app_sess_cnt": "int",
    "app_most_page": "int",
}
_SPARK_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType()}
FEATURE_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType(), True)]
    + [T.StructField(c, _SPARK_TYPES[t], True) for c, t in FEATURE_TYPES.items()]
)


def _zero_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


# ---------------------------------------------------------------- demographics


def postal_regions(customers: DataFrame) -> DataFrame:
    """Region of every distinct non-null postal code as written."""
    return (
        customers.where(F.col("postal_code").isNotNull())
        .select("postal_code")
        .distinct()
        .select("postal_code", postal_region("postal_code").alias("region"))
    )


def postal_region_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region code of every postal code value in the customer master."""
    return postal_regions(Sources(spark, base_dir).customers)


def demographics(customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sex, age and region per customer from one chosen master row.

    Rows without a region are dropped. Among a customer's remaining rows,
    five-character postal codes win, then the lowest first character, then
    postal code, birth date, sex and address ascending with nulls last.
    """
    rows = customers.where(valid_customer("customer_id")).withColumn("region", postal_region("postal_code"))
    rows = rows.where(F.col("region").isNotNull())
    order = [
        F.length("postal_code") != 5,
        F.substring("postal_code", 1, 1),
        F.col("postal_code"),
        *nulls_last("birth_date"),
        *nulls_last("sex"),
        *nulls_last("address"),
    ]
    picked = first_per_key(rows.select("customer_id", "postal_code", "birth_date", "sex", "address", "region"), ["customer_id"], order)
    return picked.select(
        "customer_id",
        F.coalesce(F.col("sex"), F.lit(0)).cast("int").alias("sex"),
        F.coalesce(age_years("birth_date", as_of), F.lit(0)).cast("int").alias("age"),
        F.col("region").cast("int").alias("region"),
    )


def customer_demographics(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sex, age and region per customer with a region."""
    return demographics(Sources(spark, base_dir).customers, as_of)


# ------------------------------------------------------------------ asset blocks


def deposit_block(accounts: DataFrame) -> DataFrame:
    """su_cnt: deposit account rows (codes 1001-1003); su_aset: |sum of amount|."""
    deposits = accounts.where(valid_customer("customer_id") & F.col("account_code").isin(1001, 1002, 1003))
    return deposits.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("su_cnt"), F.abs(_zero_sum("amount")).cast("long").alias("su_aset")
    )


def deposit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of deposit accounts and absolute net deposit amount per customer."""
    return deposit_block(Sources(spark, base_dir).bank_accounts)


def pension_block(pensions: DataFrame) -> DataFrame:
    """irp_cnt: distinct pensions; irp_aset: sum of valuations over all rows."""
    return pensions.groupBy("customer_id").agg(
        F.count_distinct("pension_id").alias("irp_cnt"), _zero_sum("valuation").alias("irp_aset")
    )


def pension_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of retirement pensions and their total valuation per customer."""
    return pension_block(Sources(spark, base_dir).pensions)


def insurance_block(policies: DataFrame) -> DataFrame:
    """insu_cnt: distinct policies; insu_aset: |sum of each policy's paid-up value|.

    A policy's value is its highest non-null instalment number times the
    largest premium paid at that instalment.
    """
    rows = policies.where(F.col("customer_id").isNotNull())
    per_policy = rows.groupBy("customer_id", "policy_id").agg(
        F.max(F.when(F.col("installment").isNotNull(), F.struct("installment", "premium"))).alias("_last")
    )
    valued = per_policy.select(
        "customer_id", "policy_id", (F.col("_last.installment").cast("long") * F.col("_last.premium")).alias("value")
    )
    return valued.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("insu_cnt"), F.abs(_zero_sum("value")).cast("long").alias("insu_aset")
    )


def insurance_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of policies and absolute total paid-up value per customer."""
    return insurance_block(Sources(spark, base_dir).policies)


def fund_block(funds: DataFrame) -> DataFrame:
    """fund_cnt: rows (every fund code); fund_aset: signed sum of valuations."""
    return funds.groupBy("customer_id").agg(F.count(F.lit(1)).alias("fund_cnt"), _zero_sum("valuation").alias("fund_aset"))


def fund_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of fund accounts and total fund valuation per customer."""
    return fund_block(Sources(spark, base_dir).funds)


def latest_rates(rates: DataFrame) -> DataFrame:
    """Latest announcement per currency; base_rate = ratio * usd_rate (won per unit)."""
    latest = rates.groupBy("currency").agg(
        F.max(F.struct("announced_on", "announce_seq", "ratio", "usd_rate")).alias("_l")
    )
    return latest.select(
        "currency",
        F.col("_l.announced_on").alias("announced_on"),
        F.col("_l.announce_seq").alias("announce_seq"),
        (F.col("_l.ratio") * F.col("_l.usd_rate")).cast("double").alias("base_rate"),
    )


def latest_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest announced exchange rate per currency, in won per unit."""
    return latest_rates(Sources(spark, base_dir).fx_rates)


def latest_balances(balances: DataFrame) -> DataFrame:
    """Each account's snapshot on its latest real date; ties by smallest currency, balance, amount."""
    dated = balances.where(real_date("snapshot_date").isNotNull())
    order = [
        -F.col("snapshot_date").cast("long"),
        *nulls_last("currency"),
        *nulls_last("balance"),
        *nulls_last("amount"),
    ]
    return first_per_key(dated, ["account_id"], order).select(
        "account_id", "snapshot_date", "currency", "balance", "amount"
    )


def fx_account_latest_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest balance snapshot of each foreign-currency account."""
    return latest_balances(Sources(spark, base_dir).fx_balances)


def _fx_values(fx_rows: DataFrame, balances: DataFrame, rates: DataFrame) -> DataFrame:
    """fract_aset per customer from its FX accounts' latest balances.

    fract_aset = trunc(|sum of KRW amounts|) + trunc(sum of other amounts *
    base_rate); a currency without a rate, or a null amount, adds 0.
    """
    pairs = fx_rows.select("customer_id", "account_id").distinct()
    rated = latest_balances(balances).join(bounded_broadcast(latest_rates(rates), MAX_CURRENCIES), "currency", "left")
    krw = F.when(F.col("currency") == "KRW", F.col("amount"))
    other = F.when(F.col("currency") != "KRW", F.col("amount").cast("double") * F.col("base_rate"))
    return (
        pairs.join(rated, "account_id")
        .groupBy("customer_id")
        .agg(F.sum(krw).alias("_krw"), F.sum(other).alias("_other"))
        .select(
            "customer_id",
            (
                F.coalesce(F.abs(F.col("_krw")).cast("long"), F.lit(0))
                + F.coalesce(F.col("_other").cast("long"), F.lit(0))
            ).alias("fract_aset"),
        )
    )


def _fx_rows(accounts: DataFrame) -> DataFrame:
    return accounts.where(valid_customer("customer_id") & (F.col("is_fx") == "Y"))


def fx_block(accounts: DataFrame, balances: DataFrame, rates: DataFrame) -> DataFrame:
    """fract_cnt: FX account rows; fract_aset: won value of their latest balances."""
    fx_rows = _fx_rows(accounts)
    counts = fx_rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("fract_cnt"))
    return counts.join(_fx_values(fx_rows, balances, rates), "customer_id", "left").select(
        "customer_id", "fract_cnt", F.coalesce(F.col("fract_aset"), F.lit(0)).cast("long").alias("fract_aset")
    )


def fx_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of foreign-currency accounts and their latest won value per customer."""
    src = Sources(spark, base_dir)
    return fx_block(src.bank_accounts, src.fx_balances, src.fx_rates)


def loan_block(accounts: DataFrame) -> DataFrame:
    """max_loan / avg_loan of whole-won principals (code > 3000); prepay_aset (3000-3999)."""
    code = F.col("account_code")
    rows = accounts.where(valid_customer("customer_id"))
    principal = F.when((code > 3000) & F.col("loan_value").isNotNull(), F.col("loan_value").cast("long"))
    prepaid = F.when((code >= 3000) & (code < 4000), F.col("amount"))
    in_either = ((code > 3000) & F.col("loan_value").isNotNull()) | ((code >= 3000) & (code < 4000))
    return (
        rows.where(in_either)
        .groupBy("customer_id")
        .agg(
            F.max(principal).alias("max_loan"),
            F.avg(principal).cast("double").alias("avg_loan"),
            F.coalesce(F.sum(prepaid), F.lit(0)).cast("long").alias("prepay_aset"),
        )
    )


def loan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest and average loan principal and total prepaid amount per customer."""
    return loan_block(Sources(spark, base_dir).bank_accounts)


def card_loan_block(ledger: DataFrame) -> DataFrame:
    """cad_loan: sum of cash-advance and card-loan amounts."""
    loans = ledger.where(valid_customer("customer_id") & F.col("entry_type").isin("SHORT_LOAN", "LONG_LOAN"))
    return loans.groupBy("customer_id").agg(_zero_sum("amount").alias("cad_loan"))


def card_loan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total card cash-advance and card-loan amount per customer."""
    return card_loan_block(Sources(spark, base_dir).card_ledger)


def card_block(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """cad_cnt: card rows; cad_aset: |net SPEND amount|; customers of either side.

    Both sides are stacked and aggregated once instead of a full outer join.
    """
    card_rows = cards.where(valid_customer("customer_id")).select(
        "customer_id", F.lit(1).alias("_card"), F.lit(None).cast("long").alias("_spend"), F.lit(0).alias("_is_spend")
    )
    spend_rows = ledger.where(valid_customer("customer_id") & (F.col("entry_type") == "SPEND")).select(
        "customer_id", F.lit(0).alias("_card"), F.col("amount").alias("_spend"), F.lit(1).alias("_is_spend")
    )
    return (
        card_rows.unionByName(spend_rows)
        .groupBy("customer_id")
        .agg(F.sum("_card").cast("long").alias("cad_cnt"), F.abs(_zero_sum("_spend")).cast("long").alias("cad_aset"))
    )


def card_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of cards and absolute net card spend per customer."""
    src = Sources(spark, base_dir)
    return card_block(src.cards, src.card_ledger)


# --------------------------------------------------------------------- app usage


def session_counts(log: DataFrame) -> DataFrame:
    """Distinct sessions per customer (null is one value) and its activity bucket.

    ``distinct`` on (customer, session) spreads a very busy customer over
    many tasks; the per-customer count then uses partial aggregation.
    """
    pairs = log.where(F.col("customer_id") != "-").select("customer_id", "session_id").distinct()
    counts = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    return counts.select("customer_id", "n_sessions", session_bucket("n_sessions").alias("app_sess_cnt"))


def session_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct app sessions per customer, bucketed into four activity levels."""
    return session_counts(Sources(spark, base_dir).app_log)


def page_counts(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Page loads ('PL') per customer and page category; unmatched pages dropped."""
    loads = log.where((F.col("action") == "PL") & (F.col("customer_id") != "-")).select("customer_id", "page_id")
    menu = bounded_broadcast(pages.select("page_id", "category"), MAX_APP_PAGES)
    return loads.join(menu, "page_id").groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("visits"))


def page_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page loads per customer and page category."""
    src = Sources(spark, base_dir)
    return page_counts(src.app_log, src.app_pages)


def favorite_of(counts: DataFrame) -> DataFrame:
    """Most visited category per customer after folding the 'other' names and re-summing."""
    kept = counts.where(~F.col("category").eqNullSafe(HOME_CATEGORY))
    summed = kept.groupBy("customer_id", relabel_category("category").alias("category")).agg(
        F.sum("visits").cast("long").alias("visits")
    )
    coded = summed.withColumn("app_most_page", category_code("category"))
    order = [-F.col("visits"), F.col("app_most_page"), *nulls_last("category")]
    return first_per_key(coded, ["customer_id"], order).select("customer_id", "category", "visits", "app_most_page")


def favorite_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each app user's most visited page category, coded for the feature table."""
    src = Sources(spark, base_dir)
    return favorite_of(page_counts(src.app_log, src.app_pages))


def least_visited_of(counts: DataFrame) -> DataFrame:
    """Least visited row per customer, relabelled but not re-summed (the literal rule)."""
    kept = counts.where(~F.col("category").eqNullSafe(HOME_CATEGORY))
    coded = kept.select(
        "customer_id",
        F.col("category").alias("original"),
        relabel_category("category").alias("category"),
        "visits",
        category_code(relabel_category("category")).alias("app_most_page"),
    )
    order = [F.col("visits"), F.col("app_most_page"), *nulls_last("original")]
    return first_per_key(coded, ["customer_id"], order).select("customer_id", "category", "visits", "app_most_page")


def least_visited_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each app user's least visited category without re-summing relabelled names."""
    src = Sources(spark, base_dir)
    return least_visited_of(page_counts(src.app_log, src.app_pages))


def app_block(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Session bucket and favourite category code per customer of either side."""
    sessions = session_counts(log).select("customer_id", "app_sess_cnt", F.lit(None).cast("int").alias("app_most_page"))
    favorite = favorite_of(page_counts(log, pages)).select(
        "customer_id", F.lit(None).cast("int").alias("app_sess_cnt"), "app_most_page"
    )
    return (
        sessions.unionByName(favorite)
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max("app_sess_cnt"), F.lit(0)).cast("int").alias("app_sess_cnt"),
            F.coalesce(F.max("app_most_page"), F.lit(0)).cast("int").alias("app_most_page"),
        )
    )


def app_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """App-usage features per customer: session bucket and favourite category code."""
    src = Sources(spark, base_dir)
    return app_block(src.app_log, src.app_pages)


# ---------------------------------------------------------------- feature table


def bank_summary_block(accounts: DataFrame) -> DataFrame:
    """Deposit, loan and FX-count features from one scan and one aggregate of the ledger.

    Same values as ``deposit_block``, ``loan_block`` and the count of
    ``fx_block`` wherever a customer has the corresponding rows; a customer
    without them gets nulls here, which the feature table turns into 0.
    """
    code = F.col("account_code")
    deposit = code.isin(1001, 1002, 1003)
    principal = F.when((code > 3000) & F.col("loan_value").isNotNull(), F.col("loan_value").cast("long"))
    return (
        accounts.where(valid_customer("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count_if(deposit).alias("su_cnt"),
            F.abs(F.coalesce(F.sum(F.when(deposit, F.col("amount"))), F.lit(0))).cast("long").alias("su_aset"),
            F.max(principal).alias("max_loan"),
            F.avg(principal).cast("double").alias("avg_loan"),
            F.coalesce(F.sum(F.when((code >= 3000) & (code < 4000), F.col("amount"))), F.lit(0)).cast("long").alias("prepay_aset"),
            F.count_if(F.col("is_fx") == "Y").alias("fract_cnt"),
        )
    )


def fx_value_block(accounts: DataFrame, balances: DataFrame, rates: DataFrame) -> DataFrame:
    """fract_aset of customers with FX accounts (the value part of ``fx_block``)."""
    return _fx_values(_fx_rows(accounts), balances, rates)


def card_summary_block(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Card count, net spend and card-loan total from one aggregate over cards and ledger rows."""
    card_rows = cards.where(valid_customer("customer_id")).select(
        "customer_id", F.lit(1).alias("_card"), F.lit(None).cast("long").alias("_spend"), F.lit(None).cast("long").alias("_loan")
    )
    kind = F.col("entry_type")
    ledger_rows = ledger.where(valid_customer("customer_id") & kind.isin("SPEND", "SHORT_LOAN", "LONG_LOAN")).select(
        "customer_id",
        F.lit(0).alias("_card"),
        F.when(kind == "SPEND", F.col("amount")).alias("_spend"),
        F.when(kind != "SPEND", F.col("amount")).alias("_loan"),
    )
    return (
        card_rows.unionByName(ledger_rows)
        .groupBy("customer_id")
        .agg(
            F.sum("_card").cast("long").alias("cad_cnt"),
            F.abs(_zero_sum("_spend")).cast("long").alias("cad_aset"),
            _zero_sum("_loan").alias("cad_loan"),
        )
    )


def build_features(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 21-feature table: every block left-joined onto customers with a region.

    Blocks over the same source share one aggregate (bank ledger, card
    tables), so each source is scanned and shuffled once.
    """
    blocks = [
        bank_summary_block(src.bank_accounts),
        fx_value_block(src.bank_accounts, src.fx_balances, src.fx_rates),
        pension_block(src.pensions),
        insurance_block(src.policies),
        fund_block(src.funds),
        card_summary_block(src.cards, src.card_ledger),
        app_block(src.app_log, src.app_pages),
    ]
    table = demographics(src.customers, as_of)
    for block in blocks:
        table = table.join(block, "customer_id", "left")
    return table.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in FEATURE_TYPES.items()],
    )


def customer_features(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The feature table computed on the fly (not written)."""
    return build_features(Sources(spark, base_dir), as_of)


FEATURE_TABLE = "customer_features_daily"


def customer_features_daily(
    spark: SparkSession,
    base_dir: str,
    as_of: str = DEFAULT_AS_OF,
    run_ts: str = DEFAULT_RUN_TS,
    output_root: str | None = None,
) -> DataFrame:
    """Write the day's feature table (replacing that day's rows) and return it."""
    root = output_root or table_root(spark, base_dir, FEATURE_TABLE)
    base_date = audit_values(run_ts)["base_date"]
    write_snapshot(build_features(Sources(spark, base_dir), as_of), root, base_date, base_dir)
    return read_features(spark, base_dir, run_ts, root)


def read_features(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS, output_root: str | None = None) -> DataFrame:
    """The feature table written for ``run_ts``'s base date."""
    root = output_root or table_root(spark, base_dir, FEATURE_TABLE)
    base_date = audit_values(run_ts)["base_date"]
    return read_snapshot(spark, root, base_date, FEATURE_SCHEMA, ["customer_id", *FEATURE_COLUMNS])


# ------------------------------------------- DuckDB statements for checks

_REAL_DATE_SQL = "(regexp_full_match({x}, '[0-9]{{8}}') AND try_strptime({x}, '%Y%m%d') IS NOT NULL)"

POSTAL_REGION_EXPR_SQL = """
CASE WHEN length(postal_code) = 5 AND substr(postal_code, 1, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7')
     THEN CAST(substr(postal_code, 1, 1) AS INTEGER)
     WHEN length(postal_code) >= 6 THEN CASE substr(postal_code, 1, 1)
         WHEN '1' THEN 0 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 1 WHEN '5' THEN 5 WHEN '6' THEN 4 WHEN '7' THEN 7 END
END"""

POSTAL_REGION_SQL = f"""
SELECT postal_code, {POSTAL_REGION_EXPR_SQL} AS region
FROM (SELECT DISTINCT postal_code FROM customers WHERE postal_code IS NOT NULL)
"""

CUSTOMER_DEMOGRAPHICS_SQL = f"""
WITH r AS (
    SELECT *, {POSTAL_REGION_EXPR_SQL} AS region FROM customers WHERE customer_id IS NOT NULL AND customer_id <> '-'
),
picked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY length(postal_code) <> 5, substr(postal_code, 1, 1),
        postal_code, birth_date NULLS LAST, sex NULLS LAST, address NULLS LAST) AS rn
    FROM r WHERE region IS NOT NULL
)
SELECT customer_id, CAST(coalesce(sex, 0) AS INTEGER) AS sex,
    CAST(CASE WHEN {_REAL_DATE_SQL.format(x="birth_date")}
         THEN floor((20270101 - CAST(birth_date AS BIGINT)) / 10000) ELSE 0 END AS INTEGER) AS age,
    CAST(region AS INTEGER) AS region
FROM picked WHERE rn = 1
"""

DEPOSIT_FEATURES_SQL = """
SELECT customer_id, count(*) AS su_cnt, CAST(abs(coalesce(sum(amount), 0)) AS BIGINT) AS su_aset
FROM bank_accounts WHERE customer_id IS NOT NULL AND customer_id <> '-' AND account_code IN (1001, 1002, 1003)
GROUP BY customer_id
"""

PENSION_FEATURES_SQL = """
SELECT customer_id, count(DISTINCT pension_id) AS irp_cnt, CAST(coalesce(sum(valuation), 0) AS BIGINT) AS irp_aset
FROM pensions GROUP BY customer_id
"""

INSURANCE_FEATURES_SQL = """
WITH p AS (
    SELECT customer_id, policy_id, max(installment) AS top FROM policies
    WHERE customer_id IS NOT NULL GROUP BY customer_id, policy_id
),
v AS (
    SELECT p.customer_id, p.policy_id,
        p.top * (SELECT max(x.premium) FROM policies x WHERE x.customer_id = p.customer_id AND x.policy_id = p.policy_id
                 AND x.installment = p.top) AS value
    FROM p
)
SELECT customer_id, count(*) AS insu_cnt, CAST(abs(coalesce(sum(value), 0)) AS BIGINT) AS insu_aset
FROM v GROUP BY customer_id
"""

FUND_FEATURES_SQL = """
SELECT customer_id, count(*) AS fund_cnt, CAST(coalesce(sum(valuation), 0) AS BIGINT) AS fund_aset
FROM funds GROUP BY customer_id
"""

LATEST_FX_RATES_SQL = """
SELECT currency, announced_on, announce_seq, CAST(ratio * usd_rate AS DOUBLE) AS base_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY announced_on DESC, announce_seq DESC) AS rn FROM fx_rates
) WHERE rn = 1
"""

FX_ACCOUNT_LATEST_BALANCES_SQL = f"""
SELECT account_id, snapshot_date, currency, balance, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC,
        currency NULLS LAST, balance NULLS LAST, amount NULLS LAST) AS rn
    FROM fx_balances WHERE {_REAL_DATE_SQL.format(x="snapshot_date")}
) WHERE rn = 1
"""

FX_FEATURES_SQL = f"""
WITH fx AS (SELECT * FROM bank_accounts WHERE customer_id IS NOT NULL AND customer_id <> '-' AND is_fx = 'Y'),
cnt AS (SELECT customer_id, count(*) AS fract_cnt FROM fx GROUP BY customer_id),
pairs AS (SELECT DISTINCT customer_id, account_id FROM fx),
lb AS ({FX_ACCOUNT_LATEST_BALANCES_SQL}),
rt AS ({LATEST_FX_RATES_SQL}),
val AS (
    SELECT p.customer_id,
        trunc(abs(sum(CASE WHEN lb.currency = 'KRW' THEN lb.amount END))) AS krw,
        trunc(sum(CASE WHEN lb.currency <> 'KRW' THEN CAST(lb.amount AS DOUBLE) * rt.base_rate END)) AS other
    FROM pairs p JOIN lb ON lb.account_id = p.account_id LEFT JOIN rt ON rt.currency = lb.currency
    GROUP BY p.customer_id
)
SELECT c.customer_id, c.fract_cnt,
    CAST(coalesce(CAST(v.krw AS BIGINT), 0) + coalesce(CAST(v.other AS BIGINT), 0) AS BIGINT) AS fract_aset
FROM cnt c LEFT JOIN val v USING (customer_id)
"""

LOAN_FEATURES_SQL = """
WITH r AS (SELECT * FROM bank_accounts WHERE customer_id IS NOT NULL AND customer_id <> '-')
SELECT customer_id,
    max(CASE WHEN account_code > 3000 AND loan_value IS NOT NULL THEN CAST(trunc(loan_value) AS BIGINT) END) AS max_loan,
    avg(CASE WHEN account_code > 3000 AND loan_value IS NOT NULL THEN CAST(trunc(loan_value) AS BIGINT) END) AS avg_loan,
    CAST(coalesce(sum(CASE WHEN account_code >= 3000 AND account_code < 4000 THEN amount END), 0) AS BIGINT) AS prepay_aset
FROM r
WHERE (account_code > 3000 AND loan_value IS NOT NULL) OR (account_code >= 3000 AND account_code < 4000)
GROUP BY customer_id
"""

CARD_LOAN_FEATURES_SQL = """
SELECT customer_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS cad_loan FROM card_ledger
WHERE customer_id IS NOT NULL AND customer_id <> '-' AND entry_type IN ('SHORT_LOAN', 'LONG_LOAN')
GROUP BY customer_id
"""

CARD_FEATURES_SQL = """
WITH c AS (SELECT customer_id, count(*) AS cad_cnt FROM cards WHERE customer_id IS NOT NULL AND customer_id <> '-' GROUP BY customer_id),
s AS (SELECT customer_id, abs(coalesce(sum(amount), 0)) AS cad_aset FROM card_ledger
      WHERE customer_id IS NOT NULL AND customer_id <> '-' AND entry_type = 'SPEND' GROUP BY customer_id)
SELECT coalesce(c.customer_id, s.customer_id) AS customer_id, CAST(coalesce(c.cad_cnt, 0) AS BIGINT) AS cad_cnt,
    CAST(coalesce(s.cad_aset, 0) AS BIGINT) AS cad_aset
FROM c FULL OUTER JOIN s ON c.customer_id = s.customer_id
"""

SESSION_BUCKETS_SQL = """
SELECT customer_id, n_sessions,
    CAST(CASE WHEN n_sessions <= 1 THEN 1 WHEN n_sessions = 2 THEN 2 WHEN n_sessions <= 4 THEN 3 ELSE 4 END AS INTEGER) AS app_sess_cnt
FROM (SELECT customer_id, count(DISTINCT session_id) + max(CASE WHEN session_id IS NULL THEN 1 ELSE 0 END) AS n_sessions
      FROM app_log WHERE customer_id <> '-' GROUP BY customer_id)
"""

PAGE_CATEGORY_COUNTS_SQL = """
SELECT l.customer_id, p.category, count(*) AS visits
FROM app_log l JOIN app_pages p ON p.page_id = l.page_id
WHERE l.action = 'PL' AND l.customer_id <> '-'
GROUP BY l.customer_id, p.category
"""

_RELABEL_SQL = """CASE WHEN {x} IN ('데이터설정', '데이터 설정', '데이터·설정', '서비스 가입', '긴급공지 안내', '공통') THEN '기타' ELSE {x} END"""
_CODE_SQL = """CAST(CASE {x} WHEN '소비' THEN 1 WHEN '자산' THEN 2 WHEN '플랜' THEN 3 WHEN '기타' THEN 4 ELSE 0 END AS INTEGER)"""

FAVORITE_CATEGORY_SQL = f"""
WITH pc AS ({PAGE_CATEGORY_COUNTS_SQL}),
s AS (
    SELECT customer_id, {_RELABEL_SQL.format(x="category")} AS category, CAST(sum(visits) AS BIGINT) AS visits
    FROM pc WHERE category IS DISTINCT FROM '홈' GROUP BY 1, 2
)
SELECT customer_id, category, visits, app_most_page FROM (
    SELECT *, {_CODE_SQL.format(x="category")} AS app_most_page,
        row_number() OVER (PARTITION BY customer_id ORDER BY visits DESC, {_CODE_SQL.format(x="category")}, category NULLS LAST) AS rn
    FROM s
) WHERE rn = 1
"""

LEAST_VISITED_CATEGORY_SQL = f"""
WITH pc AS ({PAGE_CATEGORY_COUNTS_SQL})
SELECT customer_id, category, visits, app_most_page FROM (
    SELECT customer_id, {_RELABEL_SQL.format(x="category")} AS category, visits,
        {_CODE_SQL.format(x=_RELABEL_SQL.format(x="category"))} AS app_most_page,
        row_number() OVER (PARTITION BY customer_id ORDER BY visits,
            {_CODE_SQL.format(x=_RELABEL_SQL.format(x="category"))}, category NULLS LAST) AS rn
    FROM pc WHERE category IS DISTINCT FROM '홈'
) WHERE rn = 1
"""

APP_FEATURES_SQL = f"""
SELECT coalesce(s.customer_id, f.customer_id) AS customer_id,
    CAST(coalesce(s.app_sess_cnt, 0) AS INTEGER) AS app_sess_cnt, CAST(coalesce(f.app_most_page, 0) AS INTEGER) AS app_most_page
FROM ({SESSION_BUCKETS_SQL}) s FULL OUTER JOIN ({FAVORITE_CATEGORY_SQL}) f ON s.customer_id = f.customer_id
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT d.customer_id,
    coalesce(su.su_cnt, 0) AS su_cnt, coalesce(su.su_aset, 0) AS su_aset,
    coalesce(irp.irp_cnt, 0) AS irp_cnt, coalesce(irp.irp_aset, 0) AS irp_aset,
    coalesce(ins.insu_cnt, 0) AS insu_cnt, coalesce(ins.insu_aset, 0) AS insu_aset,
    coalesce(fu.fund_cnt, 0) AS fund_cnt, coalesce(fu.fund_aset, 0) AS fund_aset,
    coalesce(fx.fract_cnt, 0) AS fract_cnt, coalesce(fx.fract_aset, 0) AS fract_aset,
    d.sex, d.age, d.region,
    coalesce(lo.max_loan, 0) AS max_loan, coalesce(lo.avg_loan, 0) AS avg_loan, coalesce(lo.prepay_aset, 0) AS prepay_aset,
    coalesce(cl.cad_loan, 0) AS cad_loan, coalesce(cd.cad_cnt, 0) AS cad_cnt, coalesce(cd.cad_aset, 0) AS cad_aset,
    coalesce(ap.app_sess_cnt, 0) AS app_sess_cnt, coalesce(ap.app_most_page, 0) AS app_most_page
FROM ({CUSTOMER_DEMOGRAPHICS_SQL}) d
LEFT JOIN ({DEPOSIT_FEATURES_SQL}) su USING (customer_id)
LEFT JOIN ({PENSION_FEATURES_SQL}) irp USING (customer_id)
LEFT JOIN ({INSURANCE_FEATURES_SQL}) ins USING (customer_id)
LEFT JOIN ({FUND_FEATURES_SQL}) fu USING (customer_id)
LEFT JOIN ({FX_FEATURES_SQL}) fx USING (customer_id)
LEFT JOIN ({LOAN_FEATURES_SQL}) lo USING (customer_id)
LEFT JOIN ({CARD_LOAN_FEATURES_SQL}) cl USING (customer_id)
LEFT JOIN ({CARD_FEATURES_SQL}) cd USING (customer_id)
LEFT JOIN ({APP_FEATURES_SQL}) ap USING (customer_id)
"""
