"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on: UTC for timestamp columns, AQE to size shuffles,
# broadcast small sides at runtime and split skewed join partitions, and a
# disk-backed state store for the streaming aggregates (one entry per customer).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "finrec", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings plus any ``conf`` overrides.

    On a cluster pass ``spark.checkpoint.dir`` (a shared folder) in ``conf`` or
    in the cluster's defaults; every output of the jobs goes under it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
