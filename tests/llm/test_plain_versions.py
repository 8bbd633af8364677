"""Whole results of corpus operators against plain Python versions, on made-up random input."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from spark_ledger.llm import quality, secret_scan, sharding, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_archive_of_many_pages(spark, tmp_path):
    """Payloads that repeat, are null or empty, across several shards and files."""
    random = np.random.default_rng(1)
    kinds = [None, "", "<p>é</p>", *("x" * int(n) for n in random.integers(1, 30_000, 60))]
    pages = [(int(i), f"http://a/{i}", kinds[random.integers(len(kinds))]) for i in random.permutation(300)]
    folder = str(tmp_path / "archive")
    files = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=2_000)
    assert files.select("shard").distinct().count() > 3
    first, expected = {}, {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        holder = first.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = holder == page_id
        expected[page_id] = (len(payload), digest, "response" if own else "revisit", None if own else holder)
    read = warc.read_archive(spark, folder).collect()
    assert len(read) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read} == expected


def test_archive_of_odd_pages(spark, tmp_path):
    """No pages at all, and pages that share an id."""
    kinds = "page_id long, url string, html string"
    assert warc.write_archive(spark.createDataFrame([], kinds), str(tmp_path / "none")).count() == 0
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0
    same = [(1, "http://a", "one"), (1, "http://b", "one"), (1, "http://c", "two"), (2, "http://d", "one")]
    warc.write_archive(spark.createDataFrame(same, kinds), str(tmp_path / "same"))
    read = warc.read_archive(spark, str(tmp_path / "same")).collect()
    assert sorted((r.url, r.record_type, r.refers_to) for r in read) == [
        ("http://a", "response", None), ("http://b", "response", None), ("http://c", "response", None), ("http://d", "revisit", 1),
    ]


def test_shards_of_equal_size(spark, tmp_path):
    """A third of the texts are copies of one; sizes differ by a factor of 1,000."""
    random = np.random.default_rng(2)
    texts = ["same text" if i % 3 == 0 else None if i % 50 == 1 else "é" * int(10 ** random.uniform(0, 3)) for i in range(3000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.document_shards(spark, str(tmp_path), 7).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(3000)) and set(slots) == set(range(7))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


def test_text_statistics(spark):
    random = np.random.default_rng(3)
    pieces = ["a", "b", "c#", "|", "é", "\n", "\n", "\t", " ", "\x0b", "\x1f", "𝒳y"]
    texts = [" ".join(random.choice(pieces, random.integers(0, 60))) for _ in range(200)]
    expected = {}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text), text.split("\n")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for k in range(3)}
        again = sum(bool(WORD.search(line)) and line in lines[:at] for at, line in enumerate(lines))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[i] = (len(words), sum(map(len, words)), symbols, again, len(repeated))
    rows = quality.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == expected


def test_secrets_without_the_prefilter():
    """All credentials here are made up for the test."""
    plain = {
        "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                   r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    random = np.random.default_rng(4)
    pieces = ["token", "PassWord", "api_key", "apikey", "secret", ":", "=", " ", "'", '"', "AKIA", "Q7" * 8, "ab12" * 3, "0f" * 12, "é", "ſ", "\n", "x"]
    automaton = secret_scan.keyword_automaton()
    for _ in range(3000):
        text = "".join(random.choice(pieces, random.integers(0, 25)))
        expected = {
            (m.start(), kind, m.end()) for kind, (pattern, least) in plain.items() for m in re.finditer(pattern, text) if len(m[1]) >= least
        }
        found = {(start, secret_scan.KINDS[kind], end) for start, kind, end in secret_scan.find_secrets(text, automaton)}
        assert {span for span in found if span[1] in plain} == expected, text


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    """All stages in a row, over nulls, empty texts, copies, and columns named like those that stages use."""
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in random.integers(0, 5000, 120)) for _ in range(60)]
    near = texts[7].replace(texts[7].split()[60], "other", 1)
    texts += [texts[3], near, None, "", " \n"]
    rows = [(i, t, None if i == 5 else "en", None if i == 6 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({c: F.col("doc_id") for c in ("row", "size", "node", "kept_id", "spans")})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == columns
        if name in ("quality_rules", "line_dedup"):
            assert {r.doc_id for r in docs.collect()} >= set(range(60))
        if name == "near_dedup":
            assert sorted(r.doc_id for r in docs.collect()) == list(range(60))
    assert docs.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
