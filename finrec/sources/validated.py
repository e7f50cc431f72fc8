"""Validated copies of the raw extracts, with bad rows set aside.

Each job reads a source with its fixed schema, sends rows without a usable
customer to a quarantine table, removes replayed copies and writes the clean
table. Copies share their key and are identical, so de-duplication is a
``dropDuplicates`` on the key (an aggregate with partial aggregation, safe
when one key repeats often). Both tables are rewritten as a whole on a
rerun, which therefore yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.functions.codes import postal_region, valid_customer
from finrec.functions.dates import real_date
from finrec.sources.schemas import SCHEMAS, SOURCE_TABLES
from finrec.sources.storage import table_root
from finrec.sources.tables import Sources


def _write_pair(spark: SparkSession, base_dir: str, name: str, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    clean_root = table_root(spark, base_dir, name)
    quarantine_root = table_root(spark, base_dir, f"{name}_quarantine")
    quarantine.write.mode("overwrite").parquet(quarantine_root)
    clean.write.mode("overwrite").parquet(clean_root)
    return spark.read.schema(clean.schema).parquet(clean_root)


def customer_master_rows(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated, quarantined) customer master rows."""
    sentinel = F.col("customer_id") == "-"
    clean = (
        customers.where(~sentinel)
        .distinct()
        .withColumns({"birth_day": real_date("birth_date"), "region": postal_region("postal_code")})
    )
    return clean, customers.where(sentinel)


def customer_master_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer master rows with parsed birth day and region; '-' rows quarantined."""
    clean, quarantine = customer_master_rows(Sources(spark, base_dir).customers)
    return _write_pair(spark, base_dir, "customer_master_validated", clean, quarantine)


# Open-date values the account system writes for "unknown"; they parse as
# calendar dates but are not meant as such.
OPEN_DATE_PLACEHOLDERS = ["11110101", "00010101"]


def bank_account_rows(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) bank accounts: one row per account with its open date."""
    known = valid_customer("customer_id")
    opened = F.col("opened_on")
    opened_day = F.when(~opened.isin(*OPEN_DATE_PLACEHOLDERS), real_date(opened))
    clean = accounts.where(known).dropDuplicates(["account_id"]).withColumn("opened_day", opened_day)
    return clean, accounts.where(~known | F.col("customer_id").isNull())


def bank_accounts_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated bank-account ledger; rows without a customer quarantined."""
    clean, quarantine = bank_account_rows(Sources(spark, base_dir).bank_accounts)
    return _write_pair(spark, base_dir, "bank_accounts_clean", clean, quarantine)


# A posting loaded more than this long after it was posted arrived late.
LATE_AFTER = "INTERVAL 24 HOURS"


def card_ledger_rows(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) card postings: one row per entry with a late flag."""
    has_customer = F.col("customer_id").isNotNull()
    clean = (
        ledger.where(has_customer)
        .dropDuplicates(["entry_id"])
        .withColumn("is_late", F.col("loaded_at") > F.col("posted_at") + F.expr(LATE_AFTER))
    )
    return clean, ledger.where(~has_customer)


def card_ledger_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated card postings; rows without a customer quarantined."""
    clean, quarantine = card_ledger_rows(Sources(spark, base_dir).card_ledger)
    return _write_pair(spark, base_dir, "card_ledger_clean", clean, quarantine)


def app_event_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) app events: each log_id once."""
    sentinel = F.col("customer_id") == "-"
    return log.where(~sentinel).dropDuplicates(["log_id"]), log.where(sentinel)


def app_events_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated app events; '-' customers quarantined."""
    clean, quarantine = app_event_rows(Sources(spark, base_dir).app_log)
    return _write_pair(spark, base_dir, "app_events_clean", clean, quarantine)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and non-null count of every column of one table, in one pass."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    tall = wide.select(
        F.col("_n_rows").alias("n_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null")) for i, c in enumerate(cols)])
        ).alias("_c"),
    )
    return tall.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("_c.non_null").cast("long").alias("non_null"),
        (F.col("_c.non_null") == 0).alias("empty"),
    )


def empty_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null count of every column of every source table, marking empty columns."""
    src = Sources(spark, base_dir)
    out = None
    for name in SOURCE_TABLES:
        part = column_profile(getattr(src, name), name)
        out = part if out is None else out.unionByName(part)
    return out


# Tables whose rows name a customer of the customer master.
CUSTOMER_TABLES = ["bank_accounts", "cards", "card_ledger", "policies", "funds", "pensions", "app_log", "group_membership"]


def orphan_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer-keyed table: rows with a known-looking customer id, and how many
    of those rows and distinct ids are missing from the customer master.

    Rows are first counted per customer (partial aggregation absorbs a very
    busy customer), so the anti-join against the master moves one row per id.
    """
    src = Sources(spark, base_dir)
    master = src.customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    out = None
    for name in CUSTOMER_TABLES:
        per_id = (
            getattr(src, name)
            .where(valid_customer("customer_id"))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        orphan = F.col("_known").isNull()
        part = per_id.join(master, "customer_id", "left").agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_customers"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB statements, for independent checks.
_REAL = "CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')::DATE END"

CUSTOMER_MASTER_VALIDATION_SQL = f"""
SELECT DISTINCT customer_id, birth_date, sex, postal_code, address, {_REAL.format(x="birth_date")} AS birth_day,
    CASE WHEN length(postal_code) = 5 AND substr(postal_code, 1, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7')
         THEN CAST(substr(postal_code, 1, 1) AS INTEGER)
         WHEN length(postal_code) >= 6 THEN CASE substr(postal_code, 1, 1)
             WHEN '1' THEN 0 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 1 WHEN '5' THEN 5 WHEN '6' THEN 4 WHEN '7' THEN 7 END
    END AS region
FROM customers WHERE customer_id <> '-'
"""

BANK_ACCOUNTS_CLEAN_SQL = f"""
SELECT DISTINCT *, CASE WHEN opened_on NOT IN ('11110101', '00010101') THEN {_REAL.format(x="opened_on")} END AS opened_day FROM bank_accounts
WHERE customer_id IS NOT NULL AND customer_id <> '-'
"""

CARD_LEDGER_CLEAN_SQL = """
SELECT DISTINCT *, loaded_at > posted_at + INTERVAL 24 HOUR AS is_late FROM card_ledger WHERE customer_id IS NOT NULL
"""

APP_EVENTS_CLEAN_SQL = """
SELECT DISTINCT * FROM app_log WHERE customer_id <> '-'
"""

EMPTY_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows, "
    f"count({field.name}) AS non_null, count({field.name}) = 0 AS empty FROM {table}"
    for table, schema in SCHEMAS.items()
    for field in schema.fields
)

ORPHAN_CUSTOMER_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS orphan_rows, "
    f"count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS orphan_customers "
    f"FROM {t} WHERE customer_id IS NOT NULL AND customer_id <> '-'"
    for t in CUSTOMER_TABLES
)
