"""CSV extracts: all-text scans, batch loads and a text-preserving writer.

Files are read with Spark's CSV source, so every file split is parsed in parallel and nothing
is typed: every column is a string and the header's names are kept. Quotes inside values are
doubled (``escape='"'``). Spark's reader turns an unquoted empty field and a quoted ``""`` into
NULL alike; passing a ``nullValue`` that never occurs keeps them apart (unquoted empty is NULL,
``""`` is the empty string). Values with line breaks would need ``multiLine``, which stops file
splitting; files that hold any are cut into records by ``csv_records`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.sources.csv_records import breaks_in_values, read_records
from spark_ledger.sources.versions import commit, committed, open_table

# Input of one load job.
BATCH_BYTES = 64 << 30

# Cell texts read as NULL by the all-text loader: the empty string and the usual not-available
# tokens of spreadsheet and dataframe tools (case matters).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A null marker that real text never holds, so that only unquoted empty fields become NULL.
UNUSED_NULL_MARKER = "\u0000\u0001"


def read_text_csv(spark: SparkSession, paths, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """All-text scan; invalid UTF-8 becomes U+FFFD, unquoted empty fields NULL, ``""`` empty.

    Line breaks within quoted values are kept. The files are searched for them first, which reads
    them once more; the header must be a single line.
    """
    options = {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": UNUSED_NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }
    plain = spark.read.options(**options).csv(paths, header=True, inferSchema=False, encoding=encoding)
    if not breaks_in_values(spark, paths):
        return plain
    record = F.col("record")
    text = F.make_valid_utf8(record) if encoding.upper() == "UTF-8" else F.decode(record.cast("binary"), encoding)
    filled = read_records(spark, paths).select(F.regexp_replace(text, "\\r\\z", "").alias("record")).filter("trim(record) <> ''")
    return filled.select(F.from_csv("record", plain.schema.toDDL(), {**options, "multiLine": "true"}).alias("row")).select("row.*")


def csv_scan_lossy(spark: SparkSession, paths) -> DataFrame:
    """Text scan that keeps not-available tokens as text and substitutes broken bytes."""
    return read_text_csv(spark, paths)


def csv_scan_text(spark: SparkSession, paths, na_tokens=NA_TOKENS) -> DataFrame:
    """Text scan where empty cells and the not-available tokens become NULL."""
    df = read_text_csv(spark, paths)
    tokens = list(na_tokens)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


# Candidate delimiters of a sniffed file, in the order that breaks ties.
SNIFF_DELIMITERS = (",", ";", "|", "\t")


def sniff_delimiter(header: str) -> str:
    """The candidate delimiter occurring most often in a header line (comma when none does)."""
    counts = [(header.count(d), -i, d) for i, d in enumerate(SNIFF_DELIMITERS)]
    best = max(counts)
    return best[2] if best[0] > 0 else SNIFF_DELIMITERS[0]


def csv_scan_sniffed(spark: SparkSession, paths) -> DataFrame:
    """All-text scan of delimiter-unknown CSV files with a header, each file read with the
    delimiter its header line uses; a leading byte-order mark is dropped by the CSV reader.

    Only each file's first line reaches the driver, to choose its delimiter; the files with the
    same delimiter are then read together in parallel and their rows stacked by column name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    by_delimiter: dict[str, list[str]] = {}
    for p in paths:
        first = spark.read.text(p).first()
        header = (first[0] if first else "").lstrip("\ufeff")
        by_delimiter.setdefault(sniff_delimiter(header), []).append(p)
    out = None
    for d, group in by_delimiter.items():
        df = read_text_csv(spark, group, sep=d)
        df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def csv_sink(df: DataFrame, path: str, max_records_per_file: int | None = None, mode: str = "overwrite",
             compression: str = "none") -> None:
    """Write CSV with a header and no index column, keeping outer spaces, quotes and NULL vs ''.

    A compressed file is later read by one task, so give it a limited number of records.
    """
    w = df.write.mode(mode).option("header", True).option("escape", '"').option("quote", '"')
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    w = w.option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.csv(path)


def load_batches(spark: SparkSession, files, table_path: str, reader=csv_scan_text, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Load files, or all files of folders, in batches of about ``batch_bytes`` into one table.

    The first batch replaces the table and later ones append. The table's log says which files it
    holds, by path, size and time, so a load that was stopped goes on after its last batch. A table
    that holds any other file is loaded anew. A missing file raises before anything is written.
    """
    files = list(files)
    if not files:
        raise FileNotFoundError("no input files to load")
    found = spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime").distinct().collect()
    names = {f"{f.path} {f.length} {f.modificationTime.isoformat()}": f for f in sorted(found)}
    loaded = {name for entry in committed(spark, table_path) for name in entry.sources}
    if not loaded <= names.keys():
        loaded = set()
    batches: dict[int, list[str]] = {}
    size = 0
    for name in (name for name in names if name not in loaded):
        batches.setdefault(size // batch_bytes, []).append(name)
        size += names[name].length
    for batch in batches.values():
        commit(reader(spark, [names[name].path for name in batch]), table_path, replaces=not loaded, sources=batch)
        loaded.update(batch)
    return open_table(spark, table_path)
