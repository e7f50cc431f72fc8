"""The day's extracts as catalogue tables, which jobs read by name.

Any daily job takes ``catalog:<database>`` in place of an extract folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.sources.schemas import SCHEMAS
from finrec.sources.storage import CATALOG, shared_root
from finrec.sources.tables import read_table, table_path


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def checked_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source extract, if its columns and types are exactly those of the fixed schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    want = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields]
    if _columns(df) != want:
        raise ValueError(f"extract {name} has other columns or types: {sorted(set(_columns(df)) ^ set(want)) or 'in another order'}")
    return df


def load_catalog(spark: SparkSession, base_dir: str, database: str | None = None) -> str:
    """Load all source extracts into tables of ``database`` (by default the current one) and return its address.

    All extracts are checked and written to a new folder before the first table
    changes, so a missing or changed extract leaves every table as it was.
    Then each table is pointed at its new rows, one after the other. Earlier rows
    stay in their folders for whoever still reads them.
    """
    database = database or spark.catalog.currentDatabase()
    extracts = {name: checked_extract(spark, base_dir, name) for name in SCHEMAS}
    exists = {name: spark.catalog.tableExists(f"`{database}`.`{name}`") for name in SCHEMAS}
    for name in SCHEMAS:
        if exists[name] and _columns(spark.table(f"`{database}`.`{name}`")) != _columns(extracts[name]):
            raise ValueError(f"the catalogue has a table {database}.{name} with other columns")
    folder = f"{shared_root(spark)}/finrec/catalog/{database}/{uuid.uuid4().hex}"
    for name, rows in extracts.items():
        rows.write.parquet(f"{folder}/{name}")
    for name in SCHEMAS:
        table = f"`{database}`.`{name}`"
        if exists[name]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}/{name}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=f"{folder}/{name}", source="parquet", schema=SCHEMAS[name])
    return f"{CATALOG}{database}"


def table_contents(rows: DataFrame, name: str) -> DataFrame:
    """Columns, rows and repeated rows (all columns equal, nulls included) of a table."""
    copies = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    return copies.select(
        F.lit(name).alias("table_name"), F.lit(len(rows.columns)).alias("n_columns"), F.col("copies")
    ).groupBy("table_name", "n_columns").agg(F.sum("copies").alias("n_rows"), F.sum(F.col("copies") - 1).alias("n_repeats"))


def source_catalog_load(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load the day's extracts into catalogue tables and report what each table holds."""
    address = load_catalog(spark, base_dir, database)
    names = spark.createDataFrame([(name, len(SCHEMAS[name].fields)) for name in SCHEMAS], "table_name string, n_columns int")
    found = reduce(DataFrame.unionByName, [table_contents(read_table(spark, address, name), name) for name in SCHEMAS])
    return names.join(found.drop("n_columns"), "table_name", "left").select(
        "table_name", "n_columns", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_repeats")]
    )


SOURCE_CATALOG_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({len(schema.fields)} AS INTEGER) AS n_columns, (SELECT count(*) FROM {name}) AS n_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_repeats"
    for name, schema in SCHEMAS.items()
)
