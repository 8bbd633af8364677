"""Streaming maintenance of bronze, the fact table and the landing audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from spark_ledger.operators import catalog as K
from spark_ledger.plans.bronze import to_bronze
from spark_ledger.plans.star import FACT_COLUMNS, fact_candidates

# Input that one micro-batch takes on.
BATCH_BYTES = 64 << 30
# Keys seen so far outgrow memory, so their state lives on the executors' disks. Counting the keys held would
# look up each new key once more, and a batch need only save what it changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _keep_state_on_disk(spark: SparkSession) -> None:
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # No folder yet, or one that nothing was written to.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def run_bronze_stream(spark: SparkSession, source_dir: str, schema: StructType, bronze_path: str,
                      checkpoint: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Append newly arrived extract files to bronze until the input is drained.

    The file sink records committed batches in its log, and the checkpoint records consumed
    files, so running again after a stop resumes without loss or duplicates.
    """
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source_dir)
    q = (
        to_bronze(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    q.awaitTermination()


def run_fact_stream(spark: SparkSession, source_dir: str, schema: StructType, dims, fact_path: str,
                    checkpoint: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Maintain the fact from arriving extract files with insert-if-absent on the fact key.

    Dimensions are fixed beforehand and joined as static tables. The keys already loaded live in
    the stream's state store (``dropDuplicates`` on the fact key), so the first arrival of a key
    is appended and every later one is dropped without reading the fact back; the state and the
    file sink's log are checkpointed together, so a restart neither repeats nor loses a key.
    """
    _keep_state_on_disk(spark)
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source_dir)
    cand = fact_candidates(to_bronze(stream), dims)
    firsts = cand.select(*FACT_COLUMNS).dropDuplicates(["fact_key"])
    q = (
        firsts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(fact_path)
    )
    q.awaitTermination()


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def run_landing_stream(spark: SparkSession, source_dir: str, schema: StructType, seen_path: str,
                       checkpoint: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Record each landing file once as listing rows arrive (a path seen twice counts once);
    the paths seen so far are kept in the stream's checkpointed state."""
    _keep_state_on_disk(spark)
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source_dir)
    firsts = stream.select("path", "length", "modification_time").dropDuplicates(["path"])
    q = (
        firsts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(seen_path)
    )
    q.awaitTermination()


def current_landing_audit(spark: SparkSession, responses: DataFrame, seen_path: str) -> DataFrame:
    """The landing audit over the files recorded so far."""
    periods = K.manifest(responses).select("period").distinct()
    seen = _read_or_none(spark, seen_path)
    if seen is None:
        seen = spark.createDataFrame([], "path string, length bigint")
    return K.landing_audit(periods, seen.select("path", "length"))
