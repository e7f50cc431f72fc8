"""Where jobs write: result tables, exports, models and streaming checkpoints.

All outputs live under one shared root that every executor can reach. The root
is, in order of preference, the session setting ``finrec.output.dir``, the
cluster's ``spark.checkpoint.dir``, or - in local mode only - a fresh
temporary folder created for this application. On a cluster without either
setting the jobs refuse to run rather than write to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Prefix of an extract address that names a database of catalogue tables instead of a folder.
CATALOG = "catalog:"

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder that holds every output of this library."""
    explicit = spark.conf.get("finrec.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir (or finrec.output.dir) must name a shared folder on a cluster"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="finrec-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(root, "checkpoints"))
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a cluster's own setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or os.path.join(shared_root(spark), "checkpoints"))


def dataset_root(spark: SparkSession, base_dir: str) -> str:
    """Output folder of the jobs that read the extract under ``base_dir``.

    With ``finrec.output.dir`` set, all extracts share its tables, so that
    daily extracts build one history by ``base_date``. Otherwise outputs of
    different extracts never mix: the folder name carries a short digest of the
    extract's full address, which does not depend on the working directory.
    """
    if spark.conf.get("finrec.output.dir", None):
        return f"{shared_root(spark)}/finrec"
    return extract_root(spark, base_dir)


def extract_digest(spark: SparkSession, base_dir: str) -> str:
    """A short digest of an extract's full address.

    For catalogue tables (``catalog:<database>``) it covers where their present
    data lies, so it changes with every load.
    """
    if base_dir.startswith(CATALOG):
        tables = spark.sql(f"SHOW TABLE EXTENDED IN `{base_dir.removeprefix(CATALOG)}` LIKE '*'").collect()
        places = sorted(line for t in tables for line in t["information"].split("\n") if line.startswith("Location:"))
        address = "\n".join([base_dir, *places])
    else:
        path, system = _hadoop_path(spark, base_dir)
        address = system.makeQualified(path).toString()
    return hashlib.sha1(address.encode("utf-8")).hexdigest()[:12]


def extract_root(spark: SparkSession, base_dir: str) -> str:
    """A folder for what belongs to the extract under ``base_dir`` alone."""
    return f"{shared_root(spark)}/finrec/{extract_digest(spark, base_dir)}"


def table_root(spark: SparkSession, base_dir: str, table_name: str) -> str:
    return f"{dataset_root(spark, base_dir)}/tables/{table_name}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system holds it."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in a folder."""
    hpath, fs = _hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    return "\n".join(row[0] for row in spark.read.text(path, wholetext=True).collect())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name as a whole. Fails if there is one already."""
    target, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, f"{target.getParent()}/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{path} was written by another run")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself and needs no more."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of part files) rather than one file."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def partition_path(root: str, base_date: str) -> str:
    return f"{root}/base_date={base_date}"


def snapshot_complete(spark: SparkSession, root: str, base_date: str) -> bool:
    """Whether a snapshot for ``base_date`` was fully committed."""
    return path_exists(spark, f"{partition_path(root, base_date)}/_SUCCESS")


def snapshot_is_of(spark: SparkSession, root: str, base_date: str, base_dir: str) -> bool:
    """Whether the snapshot for ``base_date`` is complete and was made from the extract under ``base_dir``."""
    return path_exists(spark, f"{partition_path(root, base_date)}/_extract-{extract_digest(spark, base_dir)}")


def write_snapshot(df: DataFrame, root: str, base_date: str, base_dir: str | None = None) -> None:
    """Replace the rows of one ``base_date`` partition of a result table.

    The partition folder is overwritten as a whole, so a rerun replaces that
    day's rows, an empty result leaves the day empty, and other days are not
    touched. (Dynamic partition overwrite would keep a day's old rows when the
    new result is empty, which is why the partition is addressed directly.)
    With ``base_dir``, the finished snapshot is marked as made from that extract.
    """
    out = df.drop("base_date") if "base_date" in df.columns else df
    out.write.mode("overwrite").parquet(partition_path(root, base_date))
    if base_dir:
        spark = df.sparkSession
        marker, fs = _hadoop_path(spark, f"{partition_path(root, base_date)}/_extract-{extract_digest(spark, base_dir)}")
        fs.create(marker).close()


def append_rows(df: DataFrame, root: str, partition_cols: list[str] | None = None) -> None:
    """Bulk-append rows to a Parquet result table (no rows are replaced)."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(root)


def read_snapshot(
    spark: SparkSession, root: str, base_date: str, schema: T.StructType, columns: list[str]
) -> DataFrame:
    """Rows of one ``base_date`` partition, with ``base_date`` as a string column."""
    data_schema = T.StructType([f for f in schema.fields if f.name != "base_date"])
    df = spark.read.schema(data_schema).parquet(partition_path(root, base_date))
    if "base_date" in columns:
        df = df.withColumn("base_date", F.lit(base_date))
    return df.select(*columns)


def read_table_history(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All partitions of a result table, ``base_date`` read back as a string."""
    return spark.read.schema(schema).option("basePath", root).parquet(root)
