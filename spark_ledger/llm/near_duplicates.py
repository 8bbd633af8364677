"""Near-duplicate documents: an LSH forest over MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored
from spark_ledger.llm.components import connected_components

SHINGLE_WORDS = 5
#: Documents are linked from this percentage of common shingles among all shingles of the two.
LINK_PERCENT = 75
#: Sorted orders, and signature values in the key of each. Two documents at the link threshold
#: share the first two values of some order in all but about one case in 600,000.
TREES, DEPTH = 16, 6
LEAST_DEPTH = 2
#: A region of equal leading values is told apart by more values while it holds more rows than this.
REGION_ROWS = 64
#: Following rows of a sorted order that a row is compared with.
NEIGHBOURS = 4
#: Estimated similarity from which two documents belong to a family: four standard errors below
#: the threshold.
FAMILY_SIMILARITY = 0.57
#: Shingles of a family that one task confirms at a time, on average.
BLOCK_SHINGLES = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles: A-Z in lower case, five words each.

    A text of fewer words has one shingle with all of them, a text without words none.
    """
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    if not len(found):
        return found
    width = min(SHINGLE_WORDS, len(found))
    joined = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        joined = (joined ^ (joined >> np.uint64(29))) * _MIX + found[i : i + len(joined)]
    joined = (joined ^ (joined >> np.uint64(32))) * _MIX
    return np.unique(joined ^ (joined >> np.uint64(29)))


def node_of(found: np.ndarray) -> int | None:
    """A 64-bit name that equal shingle sets share; none for the empty set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)) if len(found) else None


def signature(found: np.ndarray) -> bytes:
    """The least of each hash order, as big-endian values, so that bytes sort as the values do."""
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(found), 1 << 14):
        part = (found[None, at : at + (1 << 14)] * _FACTORS[:, None] >> np.uint64(32)).min(1)
        least = np.minimum(least, part.astype(np.uint32))
    return least.astype(">u4").tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([node_of(s) for s in sets], pa.int64()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
            ],
            ["doc_id", "text_id", "n_shingles", "node", "signature"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows in a sorted order that agree to the depth of their region."""
    keys, nodes = np.empty((0, DEPTH + 1), ">u4"), np.empty(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        read = np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u4").reshape(len(batch), DEPTH + 1)
        keys = np.concatenate([keys, read])
        nodes = np.concatenate([nodes, batch.column("node").to_numpy()])
        n = len(keys)
        depth = np.full(n, DEPTH)
        for d in reversed(range(LEAST_DEPTH, DEPTH)):
            starts = np.flatnonzero(np.r_[True, (keys[1:, : d + 1] != keys[:-1, : d + 1]).any(1)])
            rows = np.diff(np.r_[starts, n])
            depth[np.repeat(rows <= REGION_ROWS, rows)] = d
        pairs = []
        for step in range(1, min(NEIGHBOURS, n - 1) + 1):
            common = (keys[step:] == keys[:-step]).cumprod(1).sum(1) - 1
            i = np.flatnonzero(common >= depth[:-step])
            pairs.append(np.stack([nodes[i], nodes[i + step]]))
        keys, nodes = keys[-NEIGHBOURS:], nodes[-NEIGHBOURS:]
        if pairs:
            a, b = np.concatenate(pairs, 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures agree often enough for one family."""
    for batch in batches:
        if len(batch):
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u4").reshape(len(batch), -1) for c in ("one", "two")
            )
            yield batch.filter(pa.array((one == two).mean(1) >= FAMILY_SIMILARITY)).select(["a", "b"])


def exact_links(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set the index of the first one that it reaches by links, itself included.

    A set is counted against all others through an index of shingles. Sets in the largest
    component found so far need no count of their own: their links to the rest show from there.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    label = np.arange(n)
    every, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(every, kind="stable")
    owners, (_, starts, counts) = owners[order], np.unique(every[order], return_index=True, return_counts=True)
    place = np.empty(len(every), np.int64)
    place[order] = np.repeat(np.arange(len(starts)), counts)
    begins = np.r_[0, np.cumsum(sizes)]
    waiting = np.ones(n, bool)
    while True:
        largest = np.bincount(label, minlength=n).argmax()
        left = np.flatnonzero(waiting & (label != largest))
        if not len(left):
            return label
        i = left[0]
        waiting[i] = False
        own = place[begins[i] : begins[i + 1]]
        lengths = counts[own]
        at = np.repeat(starts[own] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[at], minlength=n)
        linked = np.flatnonzero(100 * common >= LINK_PERCENT * (sizes + sizes[i] - common))
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links inside each block; the rows of a block follow each other."""

    def links(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        label = exact_links(sets)
        moved = np.flatnonzero(label != np.arange(len(label)))
        names = np.array(nodes, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[label[moved]])], ["a", "b"])

    block, nodes, sets = None, [], []
    for batch in batches:
        for key, node, text in zip(batch.column("block").to_pylist(), batch.column("node").to_pylist(), batch.column("text")):
            if key != block:
                if len(nodes) > 1:
                    yield links(nodes, sets)
                block, nodes, sets = key, [], []
            if nodes and nodes[-1] == node:
                continue
            found = shingles(text.as_py())
            if node_of(found) == node:
                nodes.append(node)
                sets.append(found)
    if len(nodes) > 1:
        yield links(nodes, sets)


def signatures(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingle set's name, size and signature for each row of ``docs``, and for each set.

    ``text_id`` finds a text that has the set: it is the document's id or, without one, a hash.
    """
    kinds = "doc_id long, text_id long, n_shingles long, node long, signature binary"
    signed = stored(docs.select("doc_id", "text", _text_id().alias("text_id")).mapInArrow(_sign, kinds), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"),
        F.min("text_id").alias("text_id"),
        F.max("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature"),
    )
    return signed, stored(nodes, "shingle-sets")


def _text_id() -> Column:
    return F.coalesce("doc_id", F.xxhash64("text"))


def confirmed_links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between shingle sets that connect all sets which similar texts connect."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    key = F.concat(
        F.unhex(F.lpad(F.hex("tree"), 8, "0")), F.substring("signature", F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH))
    )
    forest = nodes.select("node", "signature", trees).select(key.alias("key"), "node")
    near = forest.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(_neighbours, "a long, b long")
    sides = {c: nodes.select(F.col("node").alias(c), F.col("signature").alias(s)) for c, s in (("a", "one"), ("b", "two"))}
    alike = near.distinct().join(sides["a"], "a").join(sides["b"], "b").mapInArrow(_alike, "a long, b long")

    families = connected_components(alike).withColumnRenamed("root", "family")
    members = families.join(nodes.drop("signature"), "node")
    sizes = members.groupBy("family").agg(_blocks_for("n_shingles").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    placed = members.join(sizes, "family").select("family", "node", "n_shingles", "text_id", "parts", part)
    texts = docs.select(_text_id().alias("text_id"), "text")
    return family_links(stored(placed.join(texts, "text_id").drop("text_id"), "family-texts"))


def _blocks_for(size: str) -> Column:
    return F.ceil(F.sum(size) / BLOCK_SHINGLES)


def _every(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)


def family_links(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect what similar texts of a family (family, node, n_shingles, parts, part, text) connect.

    A large family lies in several parts. Its first node visits all of them, so most near copies are
    connected to it within their own part, and need no comparison across parts. Only the others then
    visit every part. The work thus grows with the family, not with its square, unless its texts are
    alike but not linked.
    """

    def confirmed(rows: DataFrame, *block: str) -> DataFrame:
        rows = rows.select(F.struct("family", *block).alias("block"), "node", "text")
        return rows.repartition("block").sortWithinPartitions("block", "node").mapInArrow(_confirm, "a long, b long")

    hub = F.col("node") == F.col("family")
    everywhere = members.withColumn("part", F.explode(F.when(hub, _every("parts")).otherwise(F.array("part"))))
    links = stored(confirmed(everywhere, "part"), "links-in-parts")

    split = members.filter("parts > 1")
    ids = split.select("family", "node", "n_shingles").distinct()
    if ids.isEmpty():
        return links
    roots = connected_components(links.join(ids.select(F.col("node").alias("a")), "a", "left_semi"))
    rooted = ids.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    hubs = rooted.filter(hub).select("family", F.col("root").alias("hub_root"))
    loose = stored(rooted.join(hubs, "family").filter("root <> hub_root").drop("root", "hub_root"), "loose-members")
    slices = loose.groupBy("family").agg(_blocks_for("n_shingles").alias("slices"))
    own_slice = F.pmod(F.xxhash64("node", F.lit("slice")), F.col("slices"))
    at_home = split.join(slices, "family").withColumn("slice", F.explode(_every("slices"))).drop("slices")
    visitors = split.join(loose.select("node"), "node", "left_semi").join(slices, "family")
    visitors = visitors.withColumn("slice", own_slice).withColumn("visited", F.explode(_every("parts")))
    visitors = visitors.filter("visited <> part").withColumn("part", F.col("visited")).drop("visited", "slices")
    return links.union(confirmed(at_home.unionByName(visitors), "part", "slice"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (doc_id, text).

    1. Documents with equal shingle sets become one node.
    2. Nodes are sorted by each tree's part of the signature; neighbours with a long common prefix
       whose whole signatures are alike form families.
    3. Within a family, all documents are compared on whole shingle sets, in blocks.

    ``component_id`` is the smallest id that a document reaches by links; the document with that id
    is ``kept``. A null, empty or blank text links with nothing. Rows with one id and equal texts
    share all values; a null id never names a component with another id in it.
    """
    signed, nodes = signatures(docs)
    links = confirmed_links(docs, nodes)
    roots = connected_components(links)
    rooted = nodes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(named, "root").select("node", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("signature", "text_id").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller id, with all columns."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return near_duplicates(read_table(spark, folder, "documents"))
