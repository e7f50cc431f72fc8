"""Tables that stand for years and change by replacing some of their rows.

The rows lie in folders by the values of the key columns. A replacement writes new
folders beside the old ones and then a list of the folders that now make up
the table. Readers follow the newest list, so they see a replacement as a whole
or not at all, and a run that fails leaves the table as it was. Only replaced
folders are written, however long the history is. Folders that no list needs any
more may be deleted by whoever keeps the store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finrec.sources.storage import file_names, path_exists, read_text, write_text


class StandingTable:
    """The table under ``root``, with rows of ``schema`` replaced by the values of ``keys``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root, schema, keys

    def version(self) -> int:
        """The number of the newest list of folders, 0 before the first write."""
        if not path_exists(self.spark, f"{self.root}/versions"):
            return 0
        return max((int(n) for n in file_names(self.spark, f"{self.root}/versions") if n.isdigit()), default=0)

    def _folders(self, version: int) -> list[str]:
        return read_text(self.spark, f"{self.root}/versions/{version:09d}").splitlines() if version else []

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        folders = [f"{self.root}/{f}" for f in self._folders(self.version())]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*folders)

    def _written(self, rows: DataFrame) -> list[str]:
        """Write rows into new folders and name these, relative to the root."""
        part = f"rows/{uuid.uuid4().hex}"
        copies = {f"_{k}": F.col(k) for k in self.keys}
        names = [f.name for f in self.schema.fields]
        rows.select(*names).withColumns(copies).write.partitionBy(*copies).parquet(f"{self.root}/{part}")
        folders = [part]
        for _ in self.keys:
            folders = [f"{f}/{n}" for f in folders for n in file_names(self.spark, f"{self.root}/{f}") if "=" in n]
        return folders

    def replace(self, rows: DataFrame, **values: str) -> None:
        """Put ``rows`` in place of all that have these key ``values``, which they must have themselves.

        Without ``values``, the whole table is replaced. If another run changed
        the table meanwhile, this one fails and changes nothing.
        """
        before = self.version()
        key = [F.col(k).eqNullSafe(values[k]) for k in self.keys if k in values]
        if set(values) - set(self.keys):
            raise ValueError(f"rows can be replaced by {self.keys} only")
        for condition in key:
            rows = rows.where(condition)
        new = self._written(rows)
        gone = {f"_{k}={v}" for k, v in values.items()}
        kept = [f for f in self._folders(before) if values and not gone <= set(f.split("/"))]
        write_text(self.spark, f"{self.root}/versions/{before + 1:09d}", "\n".join([*kept, *new]))
