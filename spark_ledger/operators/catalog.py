"""Catalogue replies: payload recovery and flattening of stored open-data API responses.

Replies are processed as rows of a table, so any number of captured responses is handled in
parallel. Work inside one reply (sorting its resources, keeping the last resource per period)
is done with array functions on that row, so it needs no shuffle; only the cross-reply steps
(latest reply per URL, landing audit) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from spark_ledger.operators.star import dense_ids

# Periods in resource names: 20YY, optionally followed by _20YY (catalogue listing rule).
LISTING_PERIOD = r"20[0-9]{2}(_20[0-9]{2})?"
# Periods for the download manifest: 20YY, optionally followed by _20YY or -20YY.
MANIFEST_PERIOD = r"20[0-9]{2}([_-]20[0-9]{2})?"
# Length of the pieces of a file name that are matched with the beginning of a period.
PIECE = 4

RESOURCE = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("url", StringType()),
        StructField("format", StringType()),
    ]
)
PACKAGE_SHOW = StructType(
    [
        StructField("success", StringType()),
        StructField("result", StructType([StructField("name", StringType()), StructField("resources", ArrayType(RESOURCE))])),
    ]
)
PACKAGE_SEARCH = StructType(
    [
        StructField(
            "result",
            StructType(
                [
                    StructField("count", LongType()),
                    StructField(
                        "results",
                        ArrayType(
                            StructType(
                                [
                                    StructField("name", StringType()),
                                    StructField("title", StringType()),
                                    StructField("resources", ArrayType(StringType())),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        )
    ]
)


def is_json(text: Column) -> Column:
    """Whether the text is one JSON value. The parser alone ignores what follows a value, so the text
    is tried as a list's only item and as an object's only value."""
    item, value = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"x":'), text, F.lit("}"))
    return F.try_parse_json(item).isNotNull() & F.try_parse_json(value).isNotNull()


def json_payload(body: Column, content_type: Column) -> Column:
    """The reply's JSON text: the body when the type mentions json and it parses, else the text
    from the first '{' to the last '}' when that parses, else NULL."""
    typed = F.coalesce(F.lower(content_type).contains("json"), F.lit(False))
    braces = F.regexp_extract(body, r"(?s)\{.*\}", 0)
    return (
        F.when(typed & is_json(body), body)
        .when((braces != "") & is_json(braces), braces)
    )


def success_flag(payload: Column) -> Column:
    """The payload's top-level ``success`` when it is a JSON boolean, else NULL."""
    v = F.try_variant_get(F.try_parse_json(payload), "$.success", "variant")
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def with_payload(responses: DataFrame) -> DataFrame:
    p = responses.withColumn("payload", json_payload(F.col("body"), F.col("content_type")))
    return p.withColumn("success", success_flag(F.col("payload")))


def successful(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Replies (of one request kind) whose payload reports success true."""
    p = with_payload(responses)
    if kind:
        p = p.where(F.col("request_kind") == kind)
    return p.where(F.col("success"))


def packages(responses: DataFrame) -> DataFrame:
    """One row per package listed by a successful search reply."""
    parsed = successful(responses, "package_search").select(
        "response_id", F.from_json("payload", PACKAGE_SEARCH).alias("j")
    )
    items = parsed.select("response_id", F.col("j.result.count").alias("total"), F.posexplode("j.result.results").alias("pos", "p"))
    return items.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("p.name"), F.lit("")).alias("slug"),
        F.substring(F.coalesce(F.col("p.title"), F.lit("")), 1, 48).alias("title"),
        F.coalesce(F.size("p.resources"), F.lit(0)).cast("int").alias("n_resources"),
        F.col("total").cast("bigint"),
    )


def _resources(responses: DataFrame, key: str = "response_id") -> DataFrame:
    parsed = successful(responses, "package_show").select(
        key, F.from_json("payload", PACKAGE_SHOW).alias("j")
    )
    return parsed.select(key, F.coalesce(F.col("j.result.resources"), F.array()).alias("res"))


def resources_by_name(responses: DataFrame) -> DataFrame:
    """Each reply's resources ranked by full name descending (stable), with the listed period."""
    res = _resources(responses)
    indexed = F.transform("res", lambda r, i: F.struct(r.alias("r"), i.alias("i")))
    ordered = F.array_sort(
        indexed,
        lambda a, b: F.when(F.coalesce(a["r"]["name"], F.lit("")) > F.coalesce(b["r"]["name"], F.lit("")), -1)
        .when(F.coalesce(a["r"]["name"], F.lit("")) < F.coalesce(b["r"]["name"], F.lit("")), 1)
        .otherwise(a["i"] - b["i"]),
    )
    rows = res.select("response_id", F.posexplode(ordered).alias("pos", "e"))
    name = F.coalesce(F.col("e.r.name"), F.lit(""))
    period = F.regexp_extract(name, LISTING_PERIOD, 0)
    return rows.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("name_rank"),
        F.when(period == "", "N/A").otherwise(period).alias("period"),
        F.coalesce(F.col("e.r.id"), F.lit("")).alias("id"),
        F.coalesce(F.col("e.r.format"), F.lit("")).alias("format"),
        F.substring(name, 1, 45).alias("name"),
    )


def manifest_period(name: Column) -> Column:
    p = F.regexp_extract(name, MANIFEST_PERIOD, 0)
    return F.when(p == "", F.replace(name, F.lit(" "), F.lit("_"))).otherwise(p)


def manifest(responses: DataFrame, key: str = "response_id") -> DataFrame:
    """One resource per reply, named by ``key``, and period; the resource listed last wins."""
    res = _resources(responses, key)
    entries = F.transform(
        "res",
        lambda r: F.struct(
            manifest_period(F.coalesce(r["name"], F.lit(""))).alias("period"),
            r["id"].alias("id"),
            r["url"].alias("url"),
            F.coalesce(r["name"], F.lit("")).alias("name"),
            F.upper(F.coalesce(r["format"], F.lit(""))).alias("format"),
        ),
    )
    # Walking the list backwards, keep an entry only when no entry seen before it (listed after
    # it) has the same period.
    backwards = F.reverse(entries)
    last = F.filter(
        backwards,
        lambda e, i: (i == 0) | ~F.exists(F.slice(backwards, 1, i), lambda later: later["period"] == e["period"]),
    )
    return res.select(key, F.inline(last)).select(key, "period", "id", "url", "name", "format")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def landing_matches(periods: DataFrame, files: DataFrame) -> DataFrame:
    """(period, path, length) for every file whose name contains the period and ends in '.csv'.

    A name that contains a period contains each piece of it, so both sides are joined on one:
    each name gives its distinct pieces of up to ``PIECE`` characters, the empty one included, and
    each period the one of its pieces that the fewest names have. The whole period is then looked for
    in the names that are left.
    """
    named = files.select("path", "length", file_name(F.col("path")).alias("_name"))
    named = named.where(F.col("_name").endswith(".csv"))
    starts = F.sequence(F.lit(1), F.length("_name"))
    sizes = F.sequence(F.lit(0), F.lit(PIECE))
    pieces = F.flatten(F.transform(sizes, lambda n: F.transform(starts, lambda i: F.substring(F.col("_name"), i, n))))
    pieced = named.withColumn("_piece", F.explode(F.array_distinct(pieces)))
    last = F.greatest(F.length("period") - PIECE + 1, F.lit(1))
    own = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col("period"), i, PIECE))
    held = pieced.groupBy("_piece").agg(F.count("*").alias("_n"))
    asked = periods.select("period", F.explode(own).alias("_piece")).join(held, "_piece", "left")
    rarest = F.min_by("_piece", F.struct(F.coalesce("_n", F.lit(0)), "_piece"))
    wanted = asked.groupBy("period").agg(rarest.alias("_piece"))
    return pieced.join(wanted, "_piece").where(F.col("_name").contains(F.col("period"))).select("period", "path", "length")


def landing_audit(periods: DataFrame, files: DataFrame) -> DataFrame:
    """Per period: missing (no matching file) and size_mb (sum of matching lengths / 1e6)."""
    sizes = landing_matches(periods, files).groupBy("period").agg(F.sum("length").alias("_bytes"))
    out = periods.select("period").join(sizes, "period", "left")
    return out.select(
        "period",
        F.col("_bytes").isNull().alias("missing"),
        (F.col("_bytes") / F.lit(1_000_000.0)).alias("size_mb"),
    )


def period_rank(audit: DataFrame) -> DataFrame:
    """Rank periods descending, numbered by range partitions so that no task holds them all."""
    numbered, counts = dense_ids(audit, ["period"], "_id")
    return numbered.withColumn("period_rank", (F.lit(sum(counts.values()) + 1) - F.col("_id")).cast("int")).drop("_id")


def first_record_fields(responses: DataFrame) -> DataFrame:
    """Field names of the first record of each successful record-sample reply, in key order."""
    ok = successful(responses, "datastore_search")
    first = F.get_json_object("payload", "$.result.records[0]")
    keys = ok.select("response_id", F.json_object_keys(first).alias("keys"))
    return keys.select("response_id", F.posexplode("keys").alias("pos", "field")).select(
        "response_id", (F.col("pos") + 1).cast("int").alias("position"), "field"
    )


def latest_success_per_url(responses: DataFrame) -> DataFrame:
    """Per request URL, the successful reply fetched last (ties to the greater response id)."""
    ok = successful(responses)
    picked = ok.groupBy("request_url").agg(
        F.max_by(
            F.struct("response_id", "fetched_at", "request_kind"), F.struct("fetched_at", "response_id")
        ).alias("r")
    )
    return picked.select("request_url", "r.response_id", "r.fetched_at", "r.request_kind")


def download_queue(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Resources of each package's newest successful reply whose period has no CSV among ``files``."""
    shown = successful(responses, "package_show").drop("payload", "success")
    newest = F.max_by(F.struct(*shown.columns), F.struct("fetched_at", "response_id", "body"))
    wanted = manifest(shown.groupBy("request_url").agg(newest.alias("r")).select("r.*"), "request_url")
    missing = landing_audit(wanted.select("period").distinct(), files).where("missing").select("period")
    return wanted.join(missing, "period").select("request_url", "period", "id", "url", "format")
