"""Near-duplicate vectors: an exact metric range join over pivot cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored
from spark_ledger.llm.components import connected_components

LEAST_COSINE = 0.9
#: Vectors that a block holds in memory, at least and at most. Cells above a block's size are split.
BLOCK_ROWS, MOST_BLOCK_ROWS = 1536, 1 << 18
#: Blocks grow before they become more than this, since a vector may have to visit half of them.
BLOCKS = 16
#: Cosines that a task holds at a time.
COMPARED = 1 << 24
#: Slack in bounds on distances, far above the rounding of double precision.
SLACK = 1e-9


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors, one per row, in double precision and of length 1."""
    rows = batch.column("embedding").flatten().to_numpy().astype(float).reshape(len(batch), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(pivots: np.ndarray) -> Callable:
    """Each vector's nearest pivot and its angle to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = _matrix(batch) @ pivots.T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.argmax(1)), pa.array(np.arccos(np.clip(near.max(1), -1, 1)))], ["cell", "angle"]
                )

    return run


def _blocks(pivots: np.ndarray, radius: np.ndarray, parts: np.ndarray) -> Callable:
    """Send each vector to its own block and to the blocks that may hold a partner.

    A partner is within the angle ``reach``. It can be in a cell only if the vector is within that
    cell's radius plus ``reach`` of its pivot (triangle inequality), and within the matching
    distance of the plane that parts the two cells. Of two blocks, one visits the other, so that
    each pair meets once.
    """
    reach = np.arccos(LEAST_COSINE)
    chord = np.sqrt(2 - 2 * LEAST_COSINE)
    first = np.r_[0, np.cumsum(parts)]
    cell_of = np.repeat(np.arange(len(parts)), parts)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(cell_of)
        for batch in batches:
            if not len(batch):
                continue
            near = _matrix(batch) @ pivots.T
            cell = near.argmax(1)
            own = first[cell] + batch.column("node").to_numpy() % parts[cell]
            angle = np.arccos(np.clip(near, -1, 1))
            may = angle <= radius + reach + SLACK
            may &= near.max(1, keepdims=True) - near <= chord * apart[cell] + SLACK
            for block in range(n):
                ahead = (own - block) % n
                visits = may[:, cell_of[block]] & (ahead > 0) & ((2 * ahead < n) | ((2 * ahead == n) & (own > block)))
                for visitor, rows in ((False, own == block), (True, visits)):
                    if rows.any():
                        sent = batch.filter(pa.array(rows))
                        k = len(sent)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(k, block)), pa.array([visitor] * k), *sent.columns],
                            ["block", "visitor", *sent.schema.names],
                        )

    return run


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block and vector with partners there: their number, and a vector it is connected to.

    A block's own vectors come first and stay in memory; visitors pass by in batches.
    """
    made = lambda nodes, links, other: pa.RecordBatch.from_arrays(
        [pa.array(nodes), pa.array(links), pa.array(other)], ["node", "n_links", "other"]
    )
    block, home = None, None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        visiting = batch.column("visitor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(visiting.astype(int)) != 0)) + 1
        for low, high in zip(np.r_[0, cuts], np.r_[cuts, len(batch)]):
            if low == high:
                continue
            part = batch.slice(low, high - low)
            vectors, nodes, weights = _matrix(part), part.column("node").to_numpy(), part.column("weight").to_numpy()
            if blocks[low] != block:
                if home:
                    yield made(*home.result())
                block, home = blocks[low], _Home(vectors.shape[1])
            if visiting[low]:
                yield made(*home.visit(vectors, nodes, weights))
            else:
                home.add(vectors, nodes, weights)
    if home:
        yield made(*home.result())


class _Home:
    """A block's own vectors, their partners so far, and which of them are connected."""

    def __init__(self, width: int):
        self.vectors, self.nodes, self.weights = np.empty((0, width)), np.empty(0, np.int64), np.empty(0, np.int64)
        self.n_links, self.label = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, vectors: np.ndarray, nodes: np.ndarray, weights: np.ndarray) -> None:
        old = len(self.nodes)
        self.vectors = np.concatenate([self.vectors, vectors])
        self.nodes, self.weights = np.r_[self.nodes, nodes], np.r_[self.weights, weights]
        self.n_links = np.r_[self.n_links, np.zeros(len(nodes), np.int64)]
        self.label = np.r_[self.label, nodes]
        for part in self._parts(len(nodes)):
            linked = vectors[part] @ self.vectors.T >= LEAST_COSINE
            itself = np.arange(len(linked)), np.arange(old + part.start, old + part.start + len(linked))
            linked[itself] = False
            self.n_links[itself[1]] += linked @ self.weights
            self.n_links[:old] += weights[part] @ linked[:, :old]
            linked[itself] = True
            self._unite(linked)

    def visit(self, vectors: np.ndarray, nodes: np.ndarray, weights: np.ndarray) -> tuple:
        found = []
        for part in self._parts(len(nodes)):
            linked = vectors[part] @ self.vectors.T >= LEAST_COSINE
            some = linked.any(1)
            linked = linked[some]
            self.n_links += weights[part][some] @ linked
            self._unite(linked)
            found.append((nodes[part][some], linked @ self.weights, self.nodes[linked.argmax(1)]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _parts(self, n: int) -> list[slice]:
        step = max(1, COMPARED // max(1, len(self.nodes)))
        return [slice(low, low + step) for low in range(0, n, step)]

    def _unite(self, linked: np.ndarray) -> None:
        for row in linked[linked.sum(1) > 1]:
            labels = np.unique(self.label[row])
            if len(labels) > 1:
                self.label[np.isin(self.label, labels)] = labels[0]

    def result(self) -> tuple:
        some = self.n_links > 0
        return self.nodes[some], self.n_links[some], self.label[some]


def block_size(n: int) -> int:
    """Vectors of a block for n vectors: few blocks, so that few copies of a vector are shuffled."""
    return min(MOST_BLOCK_ROWS, max(BLOCK_ROWS, -(-n // BLOCKS)))


def near_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``rows`` (vec_id, embedding).

    Two vectors are linked from a cosine of 0.9. Equal vectors are compared once and counted as
    often as they occur. Vectors that are null, empty or zero, that hold a null or a value that is
    not finite, or that differ in length from most others, link with nothing. A repeated id shares
    the links of each of its vectors; a null id names a component only if it holds no other.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    width = rows.filter(usable).agg(F.mode(F.size("embedding"))).first()[0] or 0
    usable = F.when(usable & (F.size("embedding") == width), F.xxhash64("embedding"))
    named = stored(rows.select("vec_id", "embedding", usable.alias("node")), "vectors")
    nodes = named.filter("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight"), F.any_value("embedding").alias("embedding")
    )
    nodes = stored(nodes, "distinct-vectors")
    vectors = nodes.select("node", "weight", "embedding")

    n_nodes = nodes.count()
    block_rows = block_size(n_nodes)
    n_pivots = min(BLOCKS, -(-n_nodes // block_rows))
    chosen = [r[0] for r in nodes.orderBy(F.xxhash64("node")).limit(n_pivots).select("embedding").collect()]
    pivots = np.array(chosen, float).reshape(len(chosen), width)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    radius, parts = np.zeros(len(pivots)), np.ones(len(pivots), int)
    cells = vectors.mapInArrow(_cells(pivots), "cell long, angle double")
    for cell, angle, n in cells.groupBy("cell").agg(F.max("angle"), F.count("*")).collect():
        radius[cell], parts[cell] = angle, -(-n // block_rows)

    kind = nodes.schema["embedding"].dataType.simpleString()
    sent = vectors.mapInArrow(
        _blocks(pivots, radius, parts), f"block long, visitor boolean, node long, weight long, embedding {kind}"
    )
    met = sent.repartition("block").sortWithinPartitions("block", "visitor")
    found = stored(met.mapInArrow(_links, "node long, n_links long, other long"), "vector-links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    rooted = nodes.select("node", "first_id", "weight").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    judged = rooted.join(ids, "root").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return named.drop("embedding").join(judged, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which vectors are near copies of each other, and which one of each group stays."""
    return near_vectors(read_table(spark, folder, "embeddings"))
