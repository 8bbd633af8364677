"""Session helpers: a configured session and fresh output folders under the checkpoint folder.

Jobs that persist tables write them below the shared folder the cluster names in
``spark.checkpoint.dir``, each run into a fresh sub-folder, so that a re-run never mixes with a
previous one and executors on other machines can read what was written. Only a local session
with no checkpoint folder gets a temporary one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every ledger job relies on. Constraint propagation is off because the activity filters
# sum dozens of parsed amount columns, and inferring constraints over those aliases grows
# exponentially in the optimizer; pushdown and pruning do not depend on it. A JSON object may name a
# key twice; such replies are still JSON. Partitioned tables here have few folders (years, stages,
# batches), so a task keeps a file open for each instead of first sorting its rows by folder, which
# spills wide rows to disk; beyond that many folders Spark sorts the rest. Zstandard takes far less disk than
# the default for repetitive text.
JOB_SQL_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the ledger plans need to an existing session."""
    for k, v in JOB_SQL_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "spark-ledger"):
    """A session tuned for the ledger jobs (adaptive execution, skew handling, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session.

    Only a local session may leave it unset; its tables then go below the JVM's temporary folder,
    in a folder of the running application.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = f"{sc._jvm.java.lang.System.getProperty('java.io.tmpdir')}/spark-ledger-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output table."""
    return f"{work_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
