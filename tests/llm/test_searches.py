"""Searches for similar vectors and texts, compared with SQL and with plain loops."""

import glob
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle_compare import compare
from spark_ledger.llm import embeddings, lexical_search, vector_search


def duck(pattern):
    con = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        if glob.glob(pattern.format(name)):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern.format(name)}'")
    return con


def ranked(rows, ids, queries, k):
    """(query, rank, id, score) by comparing each query with every other row."""
    out = []
    for q in queries:
        scores = [(-sum(int(a) * int(b) for a, b in zip(rows[q], rows[i])), ids[i] is None, ids[i] or 0, i) for i in range(len(ids)) if i != q]
        out += [(ids[q], rank, ids[i], -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_vectors_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    ok, detail = compare(vector_search.similar_vectors(spark, path), duck(f"{path}/{{}}.parquet"), vector_search.SIMILAR_VECTORS_SQL)
    assert ok, detail


def test_vectors_of_all_lengths(spark, monkeypatch):
    """Copies, ties, zeros, repeated and missing ids, lengths over many powers of two, small buckets."""
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 16)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 4))
    vectors = np.concatenate([base * rng.lognormal(0, 2, (30, 1)), base * 3 + rng.normal(0, 0.01, (30, 4)), base[:5], base[:5], np.zeros((2, 4))])
    ids = [None if i == 7 else 40 if i == 41 else i for i in range(len(vectors))]
    odd = [(100, None), (101, []), (102, [1.0]), (103, [float("nan")] * 4), (104, [None] * 4), (105, [float("inf")] * 4)]
    frame = spark.createDataFrame([*zip(ids, vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    found = vector_search.largest_products(frame.repartition(3), F.col("vec_id") % 5 == 0, 4)
    whole = np.floor(vectors * 1024)
    assert sorted(map(tuple, found.collect()), key=repr) == ranked(whole, ids, [i for i, x in enumerate(ids) if x is not None and x % 5 == 0], 4)
    assert vector_search.largest_products(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_close_vectors_are_found_by_coordinates():
    """A bucket rules out most vectors by one coordinate and loses none that reach the cosine."""
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(500, 3))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    bucket = vector_search.Bucket(unit * 1e6, np.arange(500), np.arange(500))
    for cosine in (0.9, 0.99, 1.0):
        for direction in unit[:50]:
            near = bucket.rows[bucket.near(direction, cosine)]
            assert set(np.flatnonzero(unit @ direction >= cosine + 1e-6)) <= set(near) and len(near) < 400


def test_large_products_are_exact():
    a = np.array([[2.0**40, 1.0], [2.0**60, 0.0]])
    b = np.array([[2.0**20, 1.0], [2.0**60, 3.0]])
    assert vector_search.products(a, b).tolist() == [[2**60 + 1, 2**63 - 1], [2**63 - 1, 2**63 - 1]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranked_documents_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = lexical_search.documents_like_items(spark, path)
    ok, detail = compare(found, duck(f"{path}/{{}}.parquet"), lexical_search.DOCUMENTS_LIKE_ITEMS_SQL)
    assert ok, detail


def test_ranks_in_several_passes(spark, monkeypatch, tmp_path):
    """Many copies, words in other scripts and case, nulls, and items that are searched for in turns."""
    texts = ["Alpha beta-gamma", "alpha BETA", "été alpha", None, "", "...", *["beta gamma delta"] * 15, "delta " * 300, "Été"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "beta gamma"), (2, "été!"), (3, None), (4, "none of these"), (5, "delta alpha")], "item_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    con = duck(f"{tmp_path}/{{}}.parquet/*.parquet")
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 3)
    monkeypatch.setattr(lexical_search, "CLASS_ROWS", 2)
    ok, detail = compare(lexical_search.rank_documents(docs, items), con, lexical_search.DOCUMENTS_LIKE_ITEMS_SQL)
    assert ok, detail
    assert lexical_search.rank_documents(docs.limit(0), items).count() == lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 8, F.col("doc_id"))).withColumn("rank", F.lit("extra"))
    rows = lexical_search.rank_documents(unnamed, items).filter("item_id = 1").orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in rows] == [(i, 8 + i) for i in range(1, 11)]


def test_few_large_blocks_find_every_close_pair(spark, monkeypatch):
    # Small limits, so that 400 vectors fill many blocks and each block is compared in parts.
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 8)
    monkeypatch.setattr(embeddings, "COMPARED", 256)
    made = np.random.default_rng(5)
    centres = made.normal(size=(60, 6))
    vectors = centres[made.integers(0, 60, 400)] + made.normal(scale=0.3, size=(400, 6))
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    reached = linked.copy()
    while (further := reached @ reached).sum() > reached.sum():
        reached = further
    assert [found[i].n_links for i in range(400)] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(400)] == reached.argmax(1).tolist()
    assert -(-400 // embeddings.block_size(400)) <= embeddings.BLOCKS
