"""Quality rules: text statistics, fixed limits, and robust outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored, words

SYMBOLS = "[#*$%&|<>]"
#: Words of a window whose repetition in a text counts, and the least words of a document.
WINDOW_WORDS = 3
LEAST_WORDS = 50

#: Most of a text's words, as a share, that may lie in repeated windows.
MOST_REPEATED = 0.5
#: Squared distance from which a document is an outlier; a normal one is there once in 200,000.
MOST_DISTANCE = 30.0
#: Part of its range from which a share of repetition makes an outlier by itself, where it is usually 0.
EXTREME = 2 / 3


def _floor(top: float) -> float:
    """The least deviation of the square root of a share that lies between 0 and ``top``."""
    return (EXTREME * top / MOST_DISTANCE) ** 0.5


#: The vector that a document is judged by, and for each entry the least standard deviation that a
#: group is taken to have. Without it, a group whose usual value is exactly 0 would reject any other.
VECTOR = {
    "word_length": (lambda: F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), 0.08),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 1)), 0.04),
    "dup_lines": (lambda: F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 1)), _floor(1.0)),
    "repeat_words": (lambda: F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 1)), _floor(MOST_REPEATED)),
}
#: Part of a group that its estimate rests on, and what makes the covariance of that central part
#: of a four-dimensional normal distribution that of the whole.
CORE, CORE_FACTOR = 0.5, 2.11
#: A group below this size is judged by its whole language, and that, if still below, by all documents.
GROUP_ROWS = 100
#: Concentration ends once no group's covariance shrinks by more than this part of its size.
SETTLED = 0.01
#: Parts that the rows of each group are dealt out to, so that a large group is no single task's.
SALTS = 64


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts of words, characters in words, symbols and repetition.

    ``n_dup_lines`` counts lines with a word that equal an earlier one; ``n_repeat_words`` counts
    the words in any three-word window that the text holds twice or more. A null text has none.
    """
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, *(F.get("words", i + k) for k in range(1, WINDOW_WORDS))).alias("window"), i.alias("at")
        ),
    )
    same = lambda window, k: F.coalesce(F.get("windows", k)["window"] == window["window"], F.lit(False))
    repeated = F.filter("windows", lambda window, i: same(window, i - 1) | same(window, i + 1))
    covered = F.aggregate(
        F.array_sort(F.transform("repeated", lambda window: window["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda so_far, at: F.struct(
            (so_far["n"] + F.least(F.lit(WINDOW_WORDS), at - so_far["last"])).alias("n"), at.alias("last")
        ),
        lambda so_far: so_far["n"],
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counted = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumns({"words": words(F.col("text")), "lines": lines})
    counted = counted.withColumns(
        {
            "windows": F.sort_array(windows),
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        }
    )
    return counted.withColumn("repeated", repeated).withColumn("n_repeat_words", covered.cast("long")).drop(
        "text", "words", "lines", "windows", "repeated"
    )


def _triangle() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace covariances ``c_i_j`` by their Cholesky factor ``l_i_j`` and the determinant's log."""
    for i, j in _triangle():
        rest = F.col(f"c_{i}_{j}")
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    log_size = sum((F.log(f"l_{i}_{i}") for i in range(len(VECTOR))), F.lit(0.0))
    return estimates.withColumn("log_size", log_size).drop(*(f"c_{i}_{j}" for i, j in _triangle()))


def _salted(groups: DataFrame) -> DataFrame:
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each row's squared Mahalanobis ``distance`` from the estimates of its group."""
    rows = rows.join(_salted(estimates), ["group", "salt"])
    for i, name in enumerate(VECTOR):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"y_{k}")
        rows = rows.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    squares = sum((F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(VECTOR))), F.lit(0.0))
    made = [f"{x}_{i}" for x in "my" for i in range(len(VECTOR))] + [f"l_{i}_{j}" for i, j in _triangle()]
    return rows.withColumn("distance", squares).drop("log_size", *made)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of the vector for each ``group`` of ``rows``.

    ``salt``, a number below ``SALTS``, spreads the rows of a group.

    Two starts per group, at the medians with quartile scales and with the least deviations, are
    concentrated: the nearest ``CORE`` of the group gives the next mean and covariance, until no
    determinant shrinks any more. The start that ends with the smaller one counts.
    """
    names, floors = list(VECTOR), [floor for _, floor in VECTOR.values()]
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in names]
    starts = rows.groupBy("group").agg(*quartiles).withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    spread = [F.when(F.col("start") == 0, (F.get(n, F.lit(2)) - F.get(n, F.lit(0))) / 1.35).otherwise(0.0) for n in names]
    estimates = starts.select(
        "group",
        "start",
        *(F.get(name, F.lit(1)).alias(f"m_{i}") for i, name in enumerate(names)),
        *(
            (spread[i] * spread[i] + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
            for i, j in _triangle()
        ),
    )
    estimates, shrinks = stored(_factored(estimates), "quality-estimates"), True
    while shrinks:
        near = _distances(rows, estimates)
        core = near.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("most"))
        moments = near.join(_salted(core), ["group", "start", "salt"]).filter("distance <= most").groupBy("group", "start").agg(
            *(F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in _triangle()),
        )
        scaled = {
            f"c_{i}_{j}": F.col(f"c_{i}_{j}") * CORE_FACTOR + (floors[i] ** 2 if i == j else 0.0) for i, j in _triangle()
        }
        before = estimates.select("group", "start", F.col("log_size").alias("before"))
        estimates = stored(_factored(moments.withColumns(scaled)), "quality-estimates")
        shrinks = not estimates.join(before, ["group", "start"]).filter(F.col("log_size") < F.col("before") - SETTLED).isEmpty()
    columns = [c for c in estimates.columns if c not in ("group", "start")]
    best = estimates.groupBy("group").agg(F.min_by(F.struct(*columns), F.struct("log_size", "start")).alias("best"))
    return stored(best.select("group", "best.*"), "quality-estimates")


def judge_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``statistics``, ``base_failed`` and ``kept``; ``text`` is left out.

    ``docs`` has text, lang and source, and any other columns. ``base_failed`` marks texts of fewer
    than 50 words and those with more than half their words in repeated windows. Of the others,
    ``kept`` drops the outliers of their language and source; a null of either counts as empty. Where
    those are too few to tell, all documents of the language, or all there are, say what is usual.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    counted = text_statistics(rows)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumns({name: value() for name, (value, _) in VECTOR.items()})
    counted = stored(counted, "quality-statistics")

    sizes = counted.filter("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    in_lang = F.sum("n").over(Window.partitionBy("lang"))
    none = F.lit("")
    levels = [F.struct(none.alias("lang"), none.alias("source")), F.struct("lang", none.alias("source")), F.struct("lang", "source")]
    level = F.when(F.col("n") >= GROUP_ROWS, 2).when(in_lang >= GROUP_ROWS, 1).otherwise(0)
    group = lambda level: F.struct(F.lit(level).alias("level"), levels[level].alias("of"))
    own = F.when(F.col("level") == 2, group(2)).when(F.col("level") == 1, group(1)).otherwise(group(0))
    groups = stored(sizes.withColumn("level", level).select("lang", "source", own.alias("group")), "quality-groups")
    salted = counted.filter("not base_failed").withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    # Each document counts in every group that it belongs to and that judges any.
    judging = groups.select("group").distinct()
    sources = groups.select("lang", "source", F.explode(F.array(*map(group, range(3)))).alias("group")).join(judging, "group")
    samples = salted.join(sources, ["lang", "source"]).select("group", "salt", *VECTOR)
    judged = _distances(salted.join(groups, ["lang", "source"]), robust_estimates(samples))
    passed = judged.withColumn("kept", F.col("distance") < MOST_DISTANCE).drop("group", "salt")
    failed = counted.filter("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    statistics = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance")
    return passed.unionByName(failed).select("row.*", statistics.alias("statistics"), "base_failed", "kept")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    key = F.xxhash64("doc_id", "text", "lang", "source").alias("key")
    rows = docs.select(F.struct("*").alias("document"), key)
    judged = judge_quality(docs.select(key, "text", "lang", "source"))
    kept = judged.filter("kept").select("key")
    return rows.join(kept, "key", "left_semi").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", "statistics.*", "base_failed", "kept")
