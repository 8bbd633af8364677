"""Corpus operators on small inputs, compared with plain Python versions of what they compute."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spark_ledger.llm import embeddings, language_model, line_chunks, mixing, near_duplicates, packing, quality
from spark_ledger.llm import secret_scan, sharding, warc
from spark_ledger.llm.components import connected_components

KINDS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    """Made-up words that stand for a text."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 3000)
    near = prose(2).split()
    near[60] = "other"
    shared = "\n".join(prose(i, 12) for i in range(10, 18))
    return [prose(0), prose(2), " ".join(near), prose(2), long, None, "", "  \n", "word", f"{prose(3)}\n{shared}", f"{prose(4)}\n{prose(5)}\n{shared}"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 3 else "en", None if i % 4 == 3 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, KINDS)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    docs.limit(0).write.parquet(f"{path}/none/documents.parquet")
    return path


def test_near_copies_share_a_component(docs):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(9)] == [0, 1, 1, 1, 4, 5, 6, 7, 8]
    assert {i for i in rows if not rows[i].kept} == {2, 3}
    assert rows[5].n_shingles == 0 and rows[8].n_shingles == 1


def test_repeated_lines_go_once(docs, texts):
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert rows[9].text == texts[9] and rows[5].text is None
    gone = {i for span in rows[10].removed for i in range(span.start, span.start + span.n_lines)}
    assert gone and min(gone) >= 2
    assert rows[10].text == "\n".join(line for i, line in enumerate(texts[10].split("\n")) if i not in gone)


def test_long_lines_are_passages(spark):
    passage = prose(20, 60)
    texts = [f"one\n{passage}\n{prose(21, 30)}", f"{prose(22, 30)}\n{passage}\ntwo", f"short\n{passage}", "one\nother"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], KINDS)
    rows = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert rows == {0: texts[0], 1: f"{prose(22, 30)}\ntwo", 2: "short", 3: texts[3]}
    left = {r.doc_id: r.n_chars for r in line_chunks.cut_repeated_chunks(docs).collect()}
    assert left == {i: len(text) for i, text in rows.items() if i != 2}


def test_own_words_stay(spark):
    """A text of 24 own words beside a shared passage keeps them; a mere copy goes."""
    passage, own = prose(40, 40), prose(41, 24)
    texts = [passage, f"{own}\n{passage}", f"{passage}\n"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], KINDS)
    assert {r.doc_id: r.text for r in line_chunks.cut_repeated_chunks(docs).collect()} == {0: passage, 1: own}


def test_scraps_of_near_copies_go(spark):
    """Of two texts that differ in one of ten lines, one document is left."""
    lines = [prose(600 + i, 30) for i in range(10)]
    texts = ["\n".join(lines), "\n".join([*lines[:4], prose(650, 30), *lines[5:]])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], KINDS)
    assert [tuple(r) for r in line_chunks.cut_repeated_chunks(docs).collect()] == [(0, texts[0], "en", "s", len(texts[0]))]


def test_columns_named_like_those_of_the_cutting(docs, texts):
    names = ["lines", "document", "spans", "gone", "filled", "passages", "removed", "row", "span"]
    more = docs.withColumns({name: F.col("doc_id") for name in names})
    rows = line_chunks.cut_repeated_chunks(more).collect()
    assert len(rows) >= 9 and all(r[name] == r.doc_id for r in rows for name in names)


def test_repeated_short_lines(spark):
    """Passages of 3 to 8 short lines between others, and exact copies that mix short and long lines."""
    texts, own = [], []
    for n in range(3, 9):
        shared = [prose(100 * n + i, 15) for i in range(n)]
        for copy in range(2):
            before, after = ([prose(100 * n + 10 * k + copy, 12) for k in ks] for ks in ((2, 3, 4), (5, 6)))
            texts.append("\n".join(before + shared + after))
            own.append("\n".join(before + after) if copy else texts[-1])
    mixed = "\n".join(prose(2000 + i, 40 if i % 2 else 5) + "\n" * (i % 3 == 0) for i in range(9))
    texts += [mixed, mixed, "same\nother\n\nalone", "alone\n\nlast"]
    own += [mixed, "", *texts[-2:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert [rows[i].text.strip("\n") for i in range(len(texts))] == [text.strip("\n") for text in own]
    assert [tuple(span) for span in rows[1].removed] == [(3, 3)]


def passages_gone(texts):
    """Lines that are not blank and stay, per text, by comparing every passage with all earlier ones."""
    seen, left = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line.split()]
        long = {i for i in filled if len(lines[i].split()) >= line_chunks.PASSAGE_WORDS}
        spans = [(i, i) for i in long] + [(i, j) for i, j in zip(filled, filled[1:]) if not {i, j} <= long]
        for i, j in sorted(spans):
            passage = "\n".join(lines[i : j + 1])
            gone |= set(range(i, j + 1)) if passage in seen else set()
            seen.add(passage)
        left.append([lines[i] for i in filled if i not in gone])
    return left


def test_repeated_passages_by_brute_force(spark):
    """Made-up texts that copy stretches of each other and of themselves, blank lines included."""
    random = np.random.default_rng(3)
    texts = []
    for n in range(60):
        lines = [prose(int(k), 30 if k % 5 == 0 else 4) if k % 7 else "" for k in random.integers(3000, 9000, 12)]
        for _ in range(n and 2):
            source = texts[random.integers(len(texts))].split("\n")
            start = random.integers(len(source))
            at = random.integers(len(lines))
            lines[at:at] = source[start : start + random.integers(1, 40)]
        texts.append("\n".join(lines))
    rows = line_chunks.drop_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    left = {r.doc_id: [line for line in r.text.split("\n") if line.split()] for r in rows.collect()}
    assert [left[i] for i in range(len(texts))] == passages_gone(texts)


def test_chunks_do_not_shift(spark):
    """Lines put before a text move none of its chunks but the first."""
    lines = [prose(5000 + i, 6) for i in range(80)]
    texts = ["\n".join(lines), "\n".join(["one", "two", "three", *lines])]
    rows = line_chunks._with_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    chunks = [{(p.start - 3 * r.doc_id, p.n_lines) for p in r.passages if p.chunk == line_chunks.WHOLE} for r in rows]
    assert len(chunks[0]) > 4 and len(chunks[0] - chunks[1]) <= 1


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    """Links between parts of a family are found, those of texts far from its first node too."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    random, texts = np.random.default_rng(4), []
    for group in range(3):
        words = prose(7000 + group, 100).split()
        for _ in range(25):
            # Each text changes one word of an earlier one, so that the last differ much from the first.
            words = (texts[-random.integers(1, 4)] if len(texts) % 25 > 3 else " ".join(words)).split()
            words[random.integers(len(words))] = f"new{len(texts)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(label))

    # One family of all texts: those of other groups are never linked to its first node.
    nodes = [near_duplicates.node_of(near_duplicates.shingles(t)) for t in texts]
    rows = [(min(nodes), n, len(s), 5, i % 5, t) for i, (n, s, t) in enumerate(zip(nodes, sets, texts))]
    family = spark.createDataFrame(rows, "family long, node long, n_shingles long, parts long, part long, text string")
    roots = connected_components(near_duplicates.family_links(family)).collect()
    found = {r.node: r.root for r in roots}
    for i, j in zip(range(len(texts)), label):
        assert found.get(nodes[i], nodes[i]) == found.get(nodes[j], nodes[j])
    assert len({found.get(n, n) for n in nodes}) == len(set(label))


def test_copies_without_an_id(spark):
    """Rows whose id is null, two of them equal, are compared like all others."""
    words = prose(30).split()
    near = " ".join(words[:-1] + ["other"])
    texts = [(None, " ".join(words)), (None, near), (None, near), (None, prose(31)), (7, prose(31))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], KINDS)
    rows = near_duplicates.near_duplicates(docs)
    assert rows.count() == 5 and {r.component_id for r in rows.collect()} == {None, 7}
    shingles = [near_duplicates.shingles(t) for _, t in texts]
    links = near_duplicates.confirmed_links(docs, near_duplicates.signatures(docs)[1]).collect()
    assert [{r.a, r.b} for r in links] == [{near_duplicates.node_of(s) for s in shingles[:2]}]
    cut = line_chunks.drop_repeated_chunks(docs)
    assert sorted((r.doc_id or 0, bool(r.removed)) for r in cut.collect()) == [(0, False)] * 4 + [(7, True)]


def test_quality_statistics(spark):
    text = "a b c d a b c x\nsame line\nsame line\n# |"
    row = quality.text_statistics(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words) == (14, 2, 1, 6)
    assert row[1].n_words == row[1].n_repeat_words == 0


def test_quality_finds_outliers(spark):
    """Texts with many symbols among plain ones of the same source."""
    rows = [(i, prose(i) if i % 10 else prose(i).replace("w", "# $"), "en", "s", 0) for i in range(300)]
    judged = quality.judge_quality(spark.createDataFrame(rows, KINDS)).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 300, 10))


def test_small_sources_are_judged_by_their_language(spark):
    """Three made-up texts full of symbols, alone in a source, among plain ones from another."""
    odd = [(300 + i, prose(300 + i).replace("w", "# $"), "en", "rare", 0) for i in range(3)]
    plain = [(i, prose(i), "en", "s" if i < 297 else "few", 0) for i in range(300)]
    few = [(400, prose(400), "xx", None, 0), (401, prose(401).replace("w", "# $"), "xx", None, 0)]
    judged = quality.judge_quality(spark.createDataFrame(plain + odd + few, KINDS)).collect()
    assert {r.doc_id for r in judged if not r.kept} == {300, 301, 302, 401}


def test_each_statistic_finds_outliers(spark):
    """One made-up text for each statistic, usual in all others, among plain ones."""
    phrase = prose(1001, 29)
    odd = {
        "word_length": prose(1000).replace("w", "w" * 12),
        "symbols": prose(1002).replace("w", "#"),
        "dup_lines": "\n".join([prose(1003, 300), *["Home"] * 15]),
        "repeat_words": f"{phrase} {prose(1004, 62)} {phrase}",
    }
    rows = [(i, prose(i), "en", "s", 0) for i in range(300)] + [(300 + i, t, "en", "s", 0) for i, t in enumerate(odd.values())]
    judged = quality.judge_quality(spark.createDataFrame(rows, KINDS)).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == set(range(300, 304))


def test_shards_are_even_and_gapless(spark, folder):
    rows = sharding.document_shards(spark, folder, 3).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in {r.shard for r in rows}}
    assert len(rows) == 11 and all(slots == list(range(len(slots))) for slots in shards.values())


def test_mix_meets_targets(spark):
    rows = spark.createDataFrame([(i, f"s{i % 4}" if i % 4 else None, 10 + i % 7, i) for i in range(2000)], "id long, source string, size long, tie long")
    taken = mixing.training_positions(rows).withColumn("taken", F.col("size") * F.size("positions"))
    for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 16
    assert taken.filter("exists(positions, p -> p < 0 or p > 1)").count() == 0


def test_packing_keeps_every_token(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", keep_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(zlib.crc32(p.ids) == p.ids_crc32 for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_ids_of_special_texts():
    """The name of the special token, and more white space than a stack holds."""
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encode = packing.encoder(f"{folder}/byte_bpe_50k.tiktoken")()
    for text in ("a <|endoftext|> b", "x" + " " * 2_000_000 + "y", "x" + "\n" * 60_000, "a" * 60_000, " " * 49_999 + "b"):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_sequences_follow_the_mix(spark, tmp_path):
    """Documents that come later in the mixed table lie in later sequences."""
    n = 3 * packing.GROUP_DOCUMENTS
    mixed = spark.range(0, n, 1, 5).select((n - 1 - F.col("id")).alias("doc_id"), F.lit("some words").alias("text"))
    mixed.write.parquet(f"{tmp_path}/mixed")
    rows = corpus_pipeline.packed_sequences(spark, spark.read.parquet(f"{tmp_path}/mixed"), str(tmp_path)).collect()
    stretch = {r.doc_id: r.sequence_id >> 32 for r in rows}
    assert stretch == {i: (n - 1 - i) // packing.GROUP_DOCUMENTS for i in range(n)}


def test_scores_of_single_tokens(docs, texts):
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in enumerate(texts)}
    count = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    n, v = sum(count.values()), len(count)
    for i, ws in tokens.items():
        assert rows[i].base_score == pytest.approx(sum(np.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert rows[i].score <= 0 and rows[i].n_known == sum(count[w] > 0 for w in ws)


def word_model(texts):
    """The chance of a word after others, by plain dictionaries; and the chance left for all unknown words."""
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    words = Counter(w for ws in tokens for w in ws)
    pairs = Counter(p for ws in tokens for p in zip(["", *ws], ws))
    triples = Counter(p for ws in tokens for p in zip(["", *ws], ws, ws[1:]))
    letters = Counter(b for ws in tokens for w in ws for b in w.encode())
    n, ends = sum(words.values()), sum(words.values())
    total = sum(letters.values()) + ends + 257 - 6
    unknown = (sum(c == 1 for c in words.values()) + 1) / (n + 2)
    power = []
    for own, more in ((words, pairs), (pairs, triples)):
        binned = Counter(), Counter()
        for c in own.values():
            binned[0][c.bit_length()] += 1
            binned[1][c.bit_length()] += c
        power.append(language_model.followers_power(len(more), *(np.array([b[i] for i in range(64)]) for b in binned)))

    def spelled(word):
        return np.prod([(letters[b] + 1) / total for b in word.encode()]) * (ends + 1) / total

    def chance(word, before, root=None):
        p = (1 - unknown) * words[word] / n + unknown * (spelled(word) if root is None else root)
        states = [(words[before[-1]], pairs[before[-1], word])]
        if len(before) > 1:
            states.append((pairs[before], triples[(*before, word)]))
        for (state, uses), own in zip(states, power):
            followers = max(state, 1) ** own
            p = (uses + followers * p) / (state + followers)
        return p

    return chance, words, 1 - sum(map(spelled, words))


def test_word_model(spark):
    """Scores equal those of the plain version, whose chances add up to 1 after any words."""
    rng = np.random.default_rng(8)
    vocabulary = ["a", "b", "ab", "the", "é", "new"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 9))) for _ in range(60)] + ["zzz the xq", "The the THE"]
    training = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    chance, words, others = word_model(training)
    for before in (("",), ("", "the"), ("a", "b"), ("the", "the"), ("x", "y"), ("b", "x")):
        assert sum(chance(w, before) for w in words) + chance(None, before, others) == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in language_model.score_documents(docs).collect():
        ws = ["", *texts[r.doc_id].lower().split(), ""]
        steps = [chance(w, tuple(ws[max(0, i - 2) : i])) for i, w in enumerate(ws) if i]
        assert r.score == pytest.approx(sum(np.log10(steps)))


def test_nonsense_scores_below_prose(spark):
    """Held-out texts of unknown words are less likely, word for word, than those of known ones."""
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 1]
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 200, 50)) for _ in range(400)]
    for i in held[::2]:
        texts[i] = " ".join("".join(rng.choice(list("qxzjkv"), 5)) for _ in range(50))
    rows = {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert max(rows[i] for i in held[::2]) < min(rows[i] for i in held[1::2])


def test_secrets():
    """All credentials here are made up for the test."""
    body = "a1B2c3D4e5" * 3
    good = f"ghp_{body}{secret_scan.checksum(body)}"
    text = f"é Password: hunter22 token=abc AKIA{'Q' * 16} {'0a' * 12} {good} ghp_{body}000000"
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text, secret_scan.keyword_automaton())]
    assert found == [("assign", "Password: hunter22"), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12), ("github", good)]


def test_vectors_and_odd_ones(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 8))
    rows = [*base.tolist(), *(base + 0.01).tolist(), base[0].tolist(), [0.0] * 8, None, [float("nan")] * 8, [None] * 8]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embeddings.near_vectors(frame).collect()}
    unit = np.array(rows[:81]) / np.linalg.norm(rows[:81], axis=1, keepdims=True)
    assert [got[i].n_links for i in range(81)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(81, 85))
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/x y", "<p>é</p>"), (2, None, None), (3, "http://b", "<p>é</p>"), (None, "http://c", "z" * 5000)]
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_bytes=300)
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes) == ("revisit", 1, 9)
    assert got[1].payload == "<p>é</p>".encode() and got[2].payload == b"" and len(got[None].payload) == 5000
    assert got[1].payload_digest == warc.base32_digest(hashlib.sha1(got[1].payload).hexdigest())


def test_empty_tables(spark, folder):
    none = f"{folder}/none"
    for query in (
        sharding.document_shards,
        mixing.training_mix,
        near_duplicates.near_duplicate_documents,
        line_chunks.deduplicated_lines,
        quality.document_quality,
        packing.packed_documents,
        language_model.document_scores,
        secret_scan.document_secrets,
    ):
        assert query(spark, none).count() == 0
