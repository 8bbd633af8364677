"""Removal of multi-line passages that repeat anywhere in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored, word_count

#: A line with so many words is a passage by itself.
PASSAGE_WORDS = 25
#: Lines of a chunk, on average.
CHUNK_LINES = 8
WHOLE, ACROSS = -2, -1
#: A text that lost so much of its words, and has fewer than so many left, was a near copy.
COPIED, LEAST_WORDS = 0.75, 50
_PASSAGE = f"^[\\x20\\x09-\\x0D]*+([^\\x20\\x09-\\x0D]++[\\x20\\x09-\\x0D]*+){{{PASSAGE_WORDS}}}"
_SPANS = "array<struct<start:int,n_lines:int>>"


def _place() -> Column:
    """Where a ``span`` lies, in the order of the corpus."""
    return F.struct("doc_id", "document", "span.start", "span.n_lines")


def _spans() -> Column:
    return F.collect_set(F.struct("place.start", "place.n_lines")).alias("spans")


def _with_lines(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lines", F.split("text", "\n", -1))


def _text_of(span: Column) -> Column:
    """The bytes of a span of ``lines``."""
    places = F.sequence(span["start"], span["start"] + span["n_lines"] - 1)
    return F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")


def _with_passages(rows: DataFrame) -> DataFrame:
    """Add ``lines``, and ``passages``: the spans (start, n_lines) whose repetition counts.

    First come chunks. A chunk ends after a line where a rolling hash over the hashes of the last two
    lines is a multiple of ``CHUNK_LINES``, so equal passages have equal chunks wherever they stand.
    Then come the parts that tell how far a passage reaches beyond its chunks: each line of
    ``PASSAGE_WORDS`` or more, and each line with the next one, unless both are that long. ``chunk`` is
    the first line of the chunk that such a part lies in: ``WHOLE`` for chunks themselves, ``ACROSS`` for
    parts of two chunks. Blank lines are passed over. A null text has no passages.
    """
    line = lambda text, i: F.struct(
        i.alias("at"), text.rlike(_PASSAGE).alias("long"), text.rlike("\\S").alias("filled"), F.xxhash64(text).alias("hash")
    )
    rows = _with_lines(rows).withColumn("filled", F.filter(F.transform("lines", line), lambda x: x["filled"]))

    def end(x: Column, i: Column) -> Column:
        rolling = F.xxhash64(F.get("filled", i - 1)["hash"], x["hash"])
        return F.when((F.pmod(rolling, F.lit(CHUNK_LINES)) == 0) | (i == F.size("filled") - 1), i)

    rows = rows.withColumn("ends", F.array_compact(F.transform("filled", end)))

    def span(start: Column, end: Column, chunk: Column) -> Column:
        return F.struct(start.alias("start"), (end - start + 1).alias("n_lines"), chunk.alias("chunk"))

    def parts(end: Column, n: Column) -> Column:
        first = F.coalesce(F.get("ends", n - 1) + 1, F.lit(0))
        start = F.get("filled", first)["at"]
        # Two lines are a part anyway.
        whole = F.when(end - first > 1, span(start, F.get("filled", end)["at"], F.lit(WHOLE)))

        def pair(i: Column) -> Column:
            x, after = F.get("filled", i), F.get("filled", i + 1)
            inside = F.when(i < end, start).otherwise(F.lit(ACROSS))
            return F.when(after.isNotNull() & ~(x["long"] & after["long"]), span(x["at"], after["at"], inside))

        def alone(i: Column) -> Column:
            x = F.get("filled", i)
            return F.when(x["long"], span(x["at"], x["at"], start))

        places = F.sequence(first, end)
        return F.array_compact(F.concat(F.array(whole), F.transform(places, pair), F.transform(places, alone)))

    return rows.withColumn("passages", F.flatten(F.transform("ends", parts))).drop("filled", "ends")


def _repeats(passages: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """``document`` and ``place`` of the passages (document, place, hash) whose bytes an earlier place holds.

    Rows are told apart by their place, not joined by hash or text: a passage that a third of all
    documents hold would otherwise fill one task.
    """
    alone = passages.groupBy("hash").agg(F.min("place").alias("place"), F.max("place").alias("high")).filter("place = high")
    repeated = stored(passages.select("document", "place").join(alone.select("place"), "place", "left_anti"), f"repeated-{name}")
    suspects = repeated.groupBy("document").agg(_spans())
    with_bytes = F.transform("spans", lambda span: F.struct(span.alias("span"), _text_of(span).alias("bytes")))
    found = _with_lines(texts.join(suspects.hint("merge"), "document")).select("doc_id", "document", F.inline(with_bytes))
    first = found.select(_place().alias("place"), "bytes").groupBy("bytes").agg(F.min("place").alias("place"))
    return repeated.join(first.select("place"), "place", "left_anti")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) without passages that an earlier place holds too.

    A passage is two lines or more that are not blank, with the blank ones between them, or a single
    line of ``PASSAGE_WORDS`` or more. Places are ordered by id, then text, then line. The first place
    of a line always stays, so that no line leaves the corpus altogether.
    Content-defined chunks of lines are looked up first, then what is left around them. Passages with
    equal hashes are compared byte by byte before anything goes. ``text`` loses the
    lines; ``removed`` (array of start, n_lines; lines counted from 0) says which, in place of any column
    of that name; all others stay as they are.

    Texts meet their line numbers in merge joins at any size, so that plans tried on a small corpus
    are those of a large one.

    A null text stays null. Rows with equal id and text count as one and lose the same lines. A
    text may end up empty.
    """
    document = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", document.alias("document"))
    texts = rows.select("document", "doc_id", "text")
    hashes = F.transform("passages", lambda span: F.struct(span.alias("span"), F.xxhash64(_text_of(span)).alias("hash")))
    hashed = _with_passages(texts).select("doc_id", "document", F.inline(hashes))
    hashed = stored(hashed.select("document", _place().alias("place"), "span.chunk", "hash"), "passage-hashes")
    chunks = stored(_repeats(hashed.filter(F.col("chunk") == WHOLE), texts, "chunks"), "removed-chunks")
    # What lies in a removed chunk goes with it; its first place still has all its parts.
    covered = chunks.select("document", F.col("place.start").alias("chunk"))
    parts = hashed.filter(F.col("chunk") != WHOLE).join(covered, ["document", "chunk"], "left_anti")
    later = chunks.unionByName(_repeats(parts, texts, "parts"))
    removed = stored(later.groupBy("document").agg(_spans()), "removed-passages")

    cut = _with_lines(rows.join(removed.hint("merge"), "document", "left"))
    places = F.transform("spans", lambda span: F.sequence(span["start"], span["start"] + span["n_lines"] - 1))
    cut = cut.withColumn("gone", F.array_sort(F.array_distinct(F.flatten(places))))
    beside = lambda i, step: F.coalesce(F.get("gone", i), F.lit(-2)) == step
    starts = F.filter("gone", lambda line, i: ~beside(i - 1, line - 1))
    ends = F.filter("gone", lambda line, i: ~beside(i + 1, line + 1))
    runs = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), (end - start + 1).alias("n_lines")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNotNull(), left).otherwise(F.col("text")).alias("text")
    removed = F.coalesce(runs, F.array().cast(_SPANS)).cast(_SPANS).alias("removed")
    others = [c for c in docs.columns if c != "removed"]
    return cut.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in others), removed)


def cut_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with shorter texts where passages repeat.

    A text that loses passages and keeps no word goes. So does one that loses ``COPIED`` of its words and
    keeps fewer than ``LEAST_WORDS``: it is the scraps of a near copy. One that keeps more of its own
    stays. ``n_chars`` follows the text; all other columns stay as they are.
    """
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text", word_count(F.col("text")).alias("n_words"))
    cut = drop_repeated_chunks(whole)
    shorter = F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("text"), "n_chars": shorter}
    row = F.struct(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
    left = word_count(F.col("text"))
    scraps = (left < LEAST_WORDS) & (left <= (1 - COPIED) * F.col("n_words"))
    # A plain filter would be moved below the cutting and repeat all of it.
    kept = F.when((F.size("removed") == 0) | ~scraps, F.array(row))
    return cut.select(F.explode(kept).alias("row")).select("row.*")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and the line ranges that went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_chunks(docs).select("doc_id", "text", "removed")
