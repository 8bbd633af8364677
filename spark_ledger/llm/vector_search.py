"""Exact search for the largest inner products, in buckets of vectors of similar length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored
from spark_ledger.llm.ranking import LOWEST, highest

NEIGHBOURS = 10
#: Components are compared as whole multiples of 1 / SCALE.
SCALE = 1024
#: Vectors of a bucket, and the most that a region, held by one task, may have.
BUCKET_ROWS, REGION_ROWS = 4096, 1 << 18
#: Queries that meet a bucket at once.
QUERY_ROWS = 512
#: From this cosine to a bucket's vectors on, a query looks at single coordinates, of which it takes
#: its ``FOCUS`` largest; below, few vectors would be ruled out, and only their length counts.
COORDINATE_COSINE, FOCUS = 0.9, 4
#: Slack in bounds, far above the rounding of double precision.
SLACK = 1e-9


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors, one per row, as whole numbers in double precision."""
    rows = batch.column("embedding").flatten().to_numpy().astype(float).reshape(len(batch), -1)
    return np.floor(np.clip(rows, -(2.0**50), 2.0**50) * SCALE)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond a 64-bit integer become the nearest one."""
    lengths = [np.linalg.norm(x, axis=1).max(initial=0) for x in (queries, vectors)]
    if lengths[0] * lengths[1] < 2.0**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = [np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape) for rows in (queries, vectors)]
    return np.clip(exact[0] @ exact[1].T, LOWEST + 1, -(LOWEST + 1)).astype(np.int64)


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.vectors, self.rows, self.ids, self.lengths = vectors[order], rows[order], ids[order], lengths[order]
        self.by_coordinate: tuple | None = None

    def near(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Places of all vectors that may have that cosine to a direction.

        Two unit vectors that include at most an angle differ by at most that angle in the angle to
        each axis. Of the axes that the direction is closest to, the one that leaves fewest counts.
        """
        if self.by_coordinate is None:
            unit = self.vectors / np.maximum(self.lengths, 1)[:, None]
            order = unit.argsort(axis=0)
            self.by_coordinate = order, np.take_along_axis(unit, order, 0)
        order, values = self.by_coordinate
        reach, spans = np.arccos(min(cosine, 1)), []
        for axis in np.abs(direction).argsort()[-FOCUS:]:
            angle = np.arccos(np.clip(direction[axis], -1, 1))
            ends = np.cos(min(angle + reach, np.pi)) - SLACK, np.cos(max(angle - reach, 0)) + SLACK
            low, high = np.searchsorted(values[:, axis], ends)
            spans.append((high - low, low, high, axis))
        _, low, high, axis = min(spans)
        return np.sort(order[low:high, axis])

    def search(self, queries: np.ndarray, lengths: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple]:
        """(queries, places, scores) of all that may be among a query's ``k`` best; raises ``least``.

        A score can only reach ``least`` if the cosine reaches ``least`` over both lengths. Beyond 1
        the bucket is skipped; close to 1 coordinates rule vectors out, else the length alone does.
        """
        reach = lengths * (self.lengths[0] * (1 + SLACK))
        cosine = np.where(least > 0, least / np.maximum(reach, SLACK), -1.0)
        for i in np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1)):
            yield from self._best(np.array([i]), self.near(queries[i] / lengths[i], cosine[i]), queries, own, least, k)
        some = np.flatnonzero(cosine < COORDINATE_COSINE)
        if len(some):
            shortest = np.where(least[some] > 0, least[some] / np.maximum(lengths[some], SLACK), 0).min() * (1 - SLACK)
            places = np.arange(np.searchsorted(-self.lengths, -shortest, "right"))
            yield from self._best(some, places, queries, own, least, k)

    def _best(self, some: np.ndarray, places: np.ndarray, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int):
        if len(places):
            scores = products(queries[some], self.vectors[places])
            scores[own[some][:, None] == self.rows[places]] = LOWEST
            bound = least[some]
            rows, columns = highest(scores, self.ids[places], k, bound)
            least[some] = bound
            yield some[rows], places[columns], scores[rows, columns]


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    """Ids in an order that puts null last."""
    return batch.column("vec_id").fill_null(np.iinfo(np.int64).max).to_numpy()


def _send(longest: Bucket, tops: list[float], k: int) -> Callable:
    """Each query with a score that its ``k`` best reach, once for each region that may hold one.

    The longest vectors of all give the first bound.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(at, QUERY_ROWS)
                queries, least = _whole(part), np.full(len(part), LOWEST)
                lengths = np.linalg.norm(queries, axis=1)
                for _ in longest.search(queries, lengths, part.column("row").to_numpy(), least, k):
                    pass
                for region, top in enumerate(tops):
                    may = lengths * top * (1 + SLACK) >= least
                    if may.any():
                        sent = part.append_column("least", pa.array(least)).filter(pa.array(may))
                        yield sent.append_column("region", pa.array([region] * len(sent), pa.int32()))

    return run


def _search(k: int) -> Callable:
    """The best of each region for the queries that visit it. The region's own vectors come first."""

    def answers(region: list[Bucket], visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(visitors), QUERY_ROWS):
            part = visitors.slice(at, QUERY_ROWS)
            queries, own, least = _whole(part), part.column("row").to_numpy(), part.column("least").to_numpy().copy()
            lengths = np.linalg.norm(queries, axis=1)
            for bucket in region:
                for rows, places, scores in bucket.search(queries, lengths, own, least, k):
                    ids = bucket.ids[places]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own[rows]),
                            part.column("vec_id").take(pa.array(rows)),
                            pa.array(ids, mask=ids == np.iinfo(np.int64).max),
                            pa.array(scores),
                        ],
                        ["row", "query_id", "vec_id", "score"],
                    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, buckets = None, [], []
        for batch in batches:
            regions, visiting = batch.column("region").to_numpy(), batch.column("least").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(regions) != 0) | (np.diff(visiting.astype(int)) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(low, high - low)
                if not len(part):
                    continue
                if regions[low] != current:
                    current, own, buckets = regions[low], [], []
                if not visiting[low]:
                    own.append((_whole(part), part.column("row").to_numpy(), _ids(part)))
                    continue
                if own:
                    whole = [np.concatenate(x) for x in zip(*own)]
                    cut = range(BUCKET_ROWS, len(whole[0]), BUCKET_ROWS)
                    buckets, own = [Bucket(*x) for x in zip(*(np.split(x, cut) for x in whole))], []
                yield from answers(buckets, part)

    return run


def largest_products(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner products with each query.

    ``queries`` says which rows are queries; a query does not meet its own row. Returns query_id,
    rank (from 1), vec_id and score. Each component x counts as floor(1024 * x), and the products
    are exact. Equal scores go by vec_id, null last.

    Vectors that are null, that hold a null or a value that is not finite, or that differ in length
    from most others, take no part. Rows with equal ids each count, as queries too.

    Vectors are range-partitioned by length into regions, whose number and size both grow with the
    root of the table. One number per region and the ``BUCKET_ROWS`` longest vectors reach the
    driver. Queries travel to the regions that may hold one of their best.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.filter(F.coalesce(finite, F.lit(False)))
    width = usable.agg(F.mode(F.size("embedding"))).first()[0] or 0
    usable = usable.filter(F.size("embedding") == width).select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("query"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda sum_, x: sum_ + F.pow(x.cast("double") * SCALE, F.lit(2)))
    # Rounding down moves a vector by less than the diagonal of a unit cube.
    usable = usable.withColumn("top", F.sqrt(squares) + width**0.5)
    n = usable.count()
    n_regions = max(1, -(-n // REGION_ROWS), round(n**0.5 / 32))
    ranged = usable.repartitionByRange(n_regions, F.desc("top"), F.xxhash64("vec_id")).sortWithinPartitions(F.desc("top"))
    placed = ranged.withColumns({"region": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    placed = stored(placed, "vectors-by-length")

    tops = dict(placed.groupBy("region").agg(F.max("top")).collect())
    first = placed.orderBy(F.desc("top"), "row").limit(BUCKET_ROWS).select("row", "vec_id", "embedding").toArrow()
    first = first.combine_chunks().to_batches()
    kind = placed.schema["embedding"].dataType.simpleString()
    own = placed.select("row", "vec_id", "embedding", F.lit(None).cast("long").alias("least"), "region")
    if first:
        longest = Bucket(_whole(first[0]), first[0].column("row").to_numpy(), _ids(first[0]))
        send = _send(longest, [tops.get(i, 0.0) for i in range(n_regions)], k)
        asked = placed.filter("query").select("row", "vec_id", "embedding")
        own = own.union(asked.mapInArrow(send, f"row long, vec_id long, embedding {kind}, least long, region int"))
    met = own.repartition("region").sortWithinPartitions("region", F.asc_nulls_first(F.col("least").isNotNull()), "row")
    found = met.mapInArrow(_search(k), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner products."""
    return largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


#: The same search by comparing every query with every vector.
SIMILAR_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
