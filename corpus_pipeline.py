"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the session, the documents that the stage before kept, and the folder of the
input tables, and returns documents with the same columns; the last returns token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spark_ledger.llm.common import read_table, stored
from spark_ledger.llm.line_chunks import cut_repeated_chunks
from spark_ledger.llm.mixing import mix_documents
from spark_ledger.llm.near_duplicates import drop_near_duplicates
from spark_ledger.llm.packing import pack_in_order
from spark_ledger.llm.quality import drop_low_quality


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out texts that are short, repetitive or unlike others of their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut multi-line passages that an earlier document, or place, holds too."""
    return cut_repeated_chunks(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents for training, with sources in their target shares; some appear twice."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens, in training order."""
    return pack_in_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
