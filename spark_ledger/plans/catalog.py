"""Jobs over stored catalogue replies and the landing-folder listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spark_ledger.operators import catalog as K
from spark_ledger.sources.sinks import manifest_json_io
from spark_ledger.sources.tables import CATALOG_RESPONSES, LANDING_FILES, read_table

MANIFEST_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("period", StringType()),
        StructField("id", StringType()),
        StructField("url", StringType()),
        StructField("name", StringType()),
        StructField("format", StringType()),
    ]
)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_RESPONSES)


def json_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reply's JSON payload (also from HTML-wrapped bodies) and its success flag."""
    return K.with_payload(_responses(spark, data_dir)).select("response_id", "payload", "success")


def catalog_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages listed by successful catalogue searches."""
    return K.packages(_responses(spark, data_dir))


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources of successful package replies, by name descending, with the listed period."""
    return K.resources_by_name(_responses(spark, data_dir))


def resource_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download manifest: one resource per period per package reply, last listed wins."""
    return K.manifest(_responses(spark, data_dir))


def cached_manifest(spark: SparkSession, data_dir: str, path: str, refresh: bool = False) -> DataFrame:
    """The manifest saved as JSON at ``path``, rebuilt only when absent or on refresh."""
    return manifest_json_io(spark, lambda: resource_manifest(spark, data_dir), path, MANIFEST_SCHEMA, refresh)


def manifest_periods(responses: DataFrame) -> DataFrame:
    periods = K.manifest(responses).select("period").distinct()
    return periods


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which manifest periods already have a CSV in the landing folder, and how many megabytes."""
    periods = manifest_periods(_responses(spark, data_dir))
    files = read_table(spark, data_dir, LANDING_FILES)
    audit = K.landing_audit(periods, files)
    return K.period_rank(audit).select("period", "period_rank", "missing", "size_mb")


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names of the first record of each successful record-sample reply."""
    return K.first_record_fields(_responses(spark, data_dir))


def catalog_latest_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request URL, the most recently fetched successful reply."""
    return K.latest_success_per_url(_responses(spark, data_dir))


def download_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to download next: newest listed resources whose period has not landed yet."""
    return K.download_queue(_responses(spark, data_dir), read_table(spark, data_dir, LANDING_FILES))
