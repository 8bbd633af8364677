"""Ranked search for documents that share rare words with given texts.

Only the words of the searched texts matter. Documents that hold the same of them equally often, and
count as equally long, get the same scores; they form a class that is scored once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored
from spark_ledger.llm.ranking import highest

BEST = 10
#: Terms of the items that are searched for in one pass over the documents.
PASS_TERMS = 1 << 16
#: Classes scored at once.
CLASS_ROWS = 128
#: An id after all others, for documents without one.
NO_ID = (1 << 63) - 1

#: ASCII letters and digits, letters in lower case, and all other characters beyond ASCII make up terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def _bags(vocabulary: dict[bytes, int]) -> Callable:
    """Each document's number of terms, and which ones of the vocabulary it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column("text").cast(pa.binary()):
                found = terms(text.as_py())
                counts = Counter(found)
                lengths.append(len(found))
                bags.append(np.array(sorted((vocabulary[t], counts[t]) for t in counts.keys() & known), "<u4").tobytes())
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "bag"])

    return run


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bag number, term and count of every entry."""
    parts = [bag.as_py() for bag in bags]
    entries = np.frombuffer(b"".join(parts), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(parts)), [len(p) // 8 for p in parts]), entries[:, 0], entries[:, 1]


def _holders(n_terms: int) -> Callable:
    """How many of the task's documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column("bag"))[1], minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    return run


def _score(items: list[list[int]], weights: np.ndarray, k: int) -> Callable:
    """The task's ``k`` best classes for each item, through lists of the items that hold a term."""
    holders = [[] for _ in weights]
    for item, own in enumerate(items):
        for term in own:
            holders[term].append(item)
    n_holders = np.array([len(x) for x in holders], np.int64)
    first, held_by = np.cumsum(n_holders) - n_holders, np.array([i for x in holders for i in x], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(items), np.int64)
        for batch in batches:
            for at in range(0, len(batch), CLASS_ROWS):
                part = batch.slice(at, CLASS_ROWS)
                bag, term, count = _pairs(part.column("bag"))
                length = part.column("length").to_numpy()[bag]
                worth = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length))
                times = n_holders[term]
                skipped = np.cumsum(times) - times
                item = held_by[np.arange(times.sum()) + np.repeat(first[term] - skipped, times)]
                # Sums stay far below 2^53, up to which doubles are exact.
                cells = np.bincount(item * len(part) + np.repeat(bag, times), np.repeat(worth, times), len(items) * len(part))
                scores = cells.astype(np.int64).reshape(len(items), len(part))
                rows, columns = highest(scores, part.column("first_id").to_numpy(), k, least)
                taken = part.select(["key", "length", "first_id"]).take(pa.array(columns))
                yield taken.append_column("item", pa.array(rows)).append_column("score", pa.array(scores[rows, columns]))

    return run


def _search(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """One pass of ``rank_documents`` for items (id, distinct terms) that fit on every machine."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, own in items for t in own}))}
    bags = docs.select("doc_id", "text").mapInArrow(_bags(vocabulary), "doc_id long, n_terms long, bag binary")
    bags = stored(bags.filter("n_terms > 0"), "term-bags")
    n_docs, n_terms = bags.agg(F.count("*"), F.sum("n_terms")).first()
    held = np.zeros(len(vocabulary))
    counts = bags.select("bag").mapInArrow(_holders(len(vocabulary)), "term long, n long")
    for term, n in counts.groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

    length = F.expr(f"10 + (90 * n_terms * {n_docs}L) div {n_terms or 1}L").alias("length")
    ranked_id = F.coalesce("doc_id", F.lit(NO_ID))
    members = bags.filter("length(bag) > 0").select("doc_id", ranked_id.alias("id"), length, "bag").withColumn("key", F.xxhash64("bag"))
    classes = members.groupBy("key", "length", "bag").agg(F.min("id").alias("first_id"))
    scorer = _score([[vocabulary[t] for t in own] for _, own in items], weights, k)
    found = classes.mapInArrow(scorer, "key long, length long, first_id long, item long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "first_id")
    winners = stored(found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k), "best-classes")

    # Grouping by the bag itself tells classes of equal hashes apart.
    same = Window.partitionBy("key", "length", "bag").orderBy("id")
    called = members.join(winners.select("key", "length").distinct(), ["key", "length"], "left_semi")
    called = called.withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= k)
    called = called.withColumn("first_id", F.min("id").over(same)).select("key", "length", "first_id", "doc_id", "id")
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = winners.join(called, ["key", "length", "first_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` rows of ``docs`` (doc_id, text) that share most with each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. A term weighs the more the fewer documents hold
    it; its repetition counts less and less, and less in long documents. Equal scores go by doc_id,
    null last. Documents that share no term of any weight are left out, so an item may have fewer
    than ``k`` or none. Null and empty texts have no terms. Repeated rows each count.

    Items with together more than ``PASS_TERMS`` terms are searched for in several passes, so that
    what each task keeps in memory is bounded.
    """
    texts = items.select("item_id", "text")
    text_terms = "item_id long, terms array<binary>"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [sorted(set(terms(text.as_py()))) for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(own, pa.list_(pa.binary()))], ["item_id", "terms"])

    split_items = stored(texts.mapInArrow(split, text_terms).filter("size(terms) > 0"), "search-terms")
    total = split_items.agg(F.sum(F.size("terms"))).first()[0] or 0
    n_passes = max(1, -(-total // PASS_TERMS))
    share = F.pmod(F.xxhash64("item_id", "terms"), F.lit(n_passes))
    results = None
    for i in range(n_passes):
        own = [(r.item_id, [bytes(t) for t in r.terms]) for r in split_items.filter(share == i).collect()]
        found = _search(docs, own, k)
        results = found if results is None else results.union(found)
    return results


def documents_like_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test data."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: The same ranking, with every document scored by itself.
DOCUMENTS_LIKE_ITEMS_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM found GROUP BY 1),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
uses AS (SELECT doc_id, term, count(*) AS tf FROM found WHERE term IN (SELECT term FROM wanted) GROUP BY 1, 2),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM uses, totals GROUP BY term, docs
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN uses USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals GROUP BY 1, 2
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
