"""Readers of the source extracts.

Each source is one Parquet file (or folder) named after the table under a
base folder. Reads use the fixed schemas of ``finrec.sources.schemas`` so that
Parquet column pruning and filter pushdown apply and types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finrec.sources.schemas import SCHEMAS
from finrec.sources.storage import CATALOG


def table_path(base_dir: str, name: str) -> str:
    """Location of a source table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its fixed schema.

    ``base_dir`` is a folder of extracts, or ``catalog:<database>`` for the
    catalogue tables of that database.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown source table: {name}")
    if base_dir.startswith(CATALOG):
        return spark.table(f"`{base_dir.removeprefix(CATALOG)}`.`{name}`")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Sources:
    """Lazily opened source tables of one extract folder.

    ``Sources(spark, base_dir).bank_accounts`` is the ``bank_accounts`` table.
    Frames are created once per instance so a plan that uses a table twice
    shares one scan definition (Spark can then reuse the exchange).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]
