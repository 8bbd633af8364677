"""Packing of tokenized documents into training sequences by best fit."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_ledger.llm.common import read_table

WINDOW = 2048
#: The id that ends each document.
END_ID = 1
#: Documents that are packed together; the last windows of each such group stay partly empty.
GROUP_DOCUMENTS = 2048

#: How the vocabulary's texts are split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that the faster library can't tokenize alike: it has no special tokens, and its search for
#: words takes a step of its stack for each character of white space.
SPECIAL = re.compile(r"<\|endoftext\|>|\s{50000}")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """The ranks in a .tiktoken file: a line per token, its bytes in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(path: str) -> Callable[[], Callable[[str], list[int]]]:
    """What makes, in each task, a function from a text to its ids.

    ``path`` is a .tiktoken file; beside it lies the same vocabulary as a .json file of ``tokenizers``,
    whose ids these are.
    """
    ranks = read_vocabulary(path)
    with open(f"{os.path.splitext(path)[0]}.json") as vocabulary:
        settings = vocabulary.read()

    def build() -> Callable[[str], list[int]]:
        fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        exact = []

        def encode(text: str) -> list[int]:
            if not SPECIAL.search(text):
                return fast.encode_ordinary(text)
            if not exact:
                exact.append(Tokenizer.from_str(settings))
            return exact[0].encode(text, add_special_tokens=False).ids

        return encode

    return build


def _tokenize(build: Callable[[], Callable[[str], list[int]]], keep_ids: bool) -> Callable:
    """Token ids of each text, cut into full windows and a rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build()
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids + ["group"]
        types = [pa.int64()] * 5 + [pa.binary()] * keep_ids + [pa.int64()]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                pieces = []
                part = batch.slice(at, 1000)
                for doc_id, text, group in zip(part.column("doc_id").to_pylist(), part.column("text"), part.column("group").to_pylist()):
                    ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                    for start in range(0, len(ids), WINDOW):
                        piece = ids[start : start + WINDOW].tobytes()
                        row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids))
                        pieces.append(row + (piece,) * keep_ids + (group,))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)

    return run


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, window: int = WINDOW):
        self.window, self.n_windows = window, 0
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.filled[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least capacity of an open window that is at least ``length``."""
        node = self.leaves + length
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """The window that a piece goes to and its offset there."""
        capacity = self._tightest(length)
        if capacity is None:
            capacity, window = self.window, self.n_windows
            self.n_windows += 1
        else:
            window = self.open[capacity].pop()
            self._change(capacity, -1)
        if left := capacity - length:
            self.open[left].append(window)
            self._change(left, 1)
        return window, self.window - capacity


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places for pieces that come group by group, longest first."""
    group, windows = None, OpenWindows()
    for batch in batches:
        places = []
        for own, length in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
            if own != group:
                group, windows = own, OpenWindows()
            window, offset = windows.place(length)
            places.append(((own << 32) + window, offset))
        sequence, offset = (pa.array([p[i] for p in places], pa.int64()) for i in (0, 1))
        yield batch.append_column("sequence_id", sequence).append_column("offset", offset)


def _pack_groups(docs: DataFrame, vocabulary: str, keep_ids: bool) -> DataFrame:
    """Pack the rows of ``docs`` (doc_id, text, group) group by group."""
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids + ", group long"
    pieces = docs.mapInArrow(_tokenize(encoder(vocabulary), keep_ids), kinds)
    grouped = pieces.repartition("group").sortWithinPartitions("group", F.desc("length"), "doc_id", "start")
    return grouped.mapInArrow(_pack, f"{kinds}, sequence_id long, offset long").drop("group")


def pack_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document of ``docs`` (doc_id, text) lies in the training sequences.

    A document is its text's token ids and an end id. Documents longer than a window are first cut
    into full windows; the rests go, longest first, to the fullest window that has room. Documents
    are packed in groups by a hash of their id, so that no task sees more than one group at a time.
    ``ids`` (binary, 32-bit little-endian) comes along if asked for. A null or empty text is its end
    id alone. The special token's name in a text becomes its id. Repeated rows are packed as often as
    they occur.
    """
    n_groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    group = F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(n_groups)).cast("long")
    return _pack_groups(docs.select("doc_id", "text", group.alias("group")), vocabulary, keep_ids)


def pack_in_order(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """As ``pack_documents``, with sequences that follow the order of the documents.

    ``docs`` is a table as read from the Parquet files of one write, whose names and rows give the
    order. Each group is a stretch of about ``GROUP_DOCUMENTS`` consecutive documents, and the
    sequences of an earlier stretch have lower ids.
    """
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # Part numbers have five digits or more, so that a longer name is a later one.
    files = sorted(rows.groupBy("file").count().collect(), key=lambda r: (len(r["file"]), r["file"]))
    ends = list(accumulate((r["count"] for r in files), initial=0))
    n_groups = max(1, round(ends[-1] / GROUP_DOCUMENTS))
    starts = docs.sparkSession.createDataFrame([(r["file"], end) for r, end in zip(files, ends)], "file string, before long")
    group = F.floor((F.col("before") + F.col("row")) * n_groups / F.lit(max(1, ends[-1]))).cast("long")
    placed = rows.join(starts, "file").select("doc_id", "text", group.alias("group"))
    return _pack_groups(placed, vocabulary, keep_ids)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens.

    ``tokenizers`` is the folder of ``byte_bpe_50k.tiktoken``, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)
