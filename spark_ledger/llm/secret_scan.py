"""Credentials left in texts: keyword search, patterns anchored at the hits, then checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spark_ledger.llm.common import read_table

#: Kinds of secrets in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

#: A value given to a name that stands for a secret.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
#: Tokens of 30 characters and a checksum of six.
CHECKED = {
    "github": re.compile("gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "npm": re.compile("npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
HEX = re.compile("[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20

#: Lower-case keywords and the kind of secret that may start there.
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "apikey": "assign",
    "api_key": "assign",
    "akia": "access",
    "ghp_": "github",
    "gho_": "github",
    "ghu_": "github",
    "ghs_": "github",
    "ghr_": "github",
    "npm_": "npm",
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def checksum(body: str) -> str:
    """The CRC-32 of a token's body in six digits of base 62."""
    left, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        left, digit = divmod(left, 62)
        digits = _DIGITS[digit] + digits
    return digits


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index in ``KINDS``, end) of each secret in code points, in order.

    Matches of one kind do not overlap: the leftmost counts, even if it is then too short to keep.
    """
    lower = text.lower()
    if len(lower) != len(text):
        lower = text.translate(_LOWER)
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    ends = dict.fromkeys(KINDS, 0)
    for start, kind in sorted((end - length + 1, kind) for end, (length, kind) in automaton.iter(lower)):
        if start < ends[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            valid = match and len(match[1]) >= LEAST_ASSIGNED
        elif kind == "access":
            match = ACCESS.match(text, start)
            valid = match and len(match[0]) >= LEAST_ACCESS
        else:
            match = CHECKED[kind].match(text, start)
            valid = match and checksum(match[1]) == match[2]
        if match:
            ends[kind] = match.end()
        if valid:
            found.append((start, KINDS.index(kind), match.end()))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        found = [
            [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text.as_py() or "", automaton)]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for each row of ``docs``.

    Offsets count code points, ends are exclusive. A null or empty text has no secrets.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, all spans, and a digest of the uncheckable ones."""
    spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    plain = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    count = "cast(size(filter(secrets, s -> s.kind = '{0}')) as long) as n_{0}"
    return scan_secrets(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(count.format(kind) for kind in KINDS),
        f"sha2({spans.format(plain)}, 256) as base_sha256",
        f"{spans.format('secrets')} as spans",
    )

