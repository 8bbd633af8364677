"""Schema operators: header cleaning, column order and discovery of yearly measures.

They work on column names only, known when the plan is built, and each yields one projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spark_ledger.functions.text import snake_case, tidy_dequote, tidy_lower

FOUR_DIGITS = re.compile(r"[0-9]{4}")
YEAR_SUFFIX = re.compile(r"^(.*)_([0-9]{4})$")


class HeaderCollision(ValueError):
    """Two source headers map to the same cleaned name."""


def snake_case_names(names) -> list[str]:
    out = [snake_case(n) for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise HeaderCollision(f"headers {seen[dst]!r} and {src!r} both become {dst!r}")
        seen[dst] = src
    return out


def snake_case_headers(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; fails when two headers collide."""
    return df.toDF(*snake_case_names(df.columns))


def tidy_headers(df: DataFrame, style: str) -> DataFrame:
    """Rename columns with a light style: ``lower`` or ``dequote``."""
    fn = {"lower": tidy_lower, "dequote": tidy_dequote}[style]
    return df.toDF(*[fn(c) for c in df.columns])


def ordered_names(names) -> list[str]:
    """Names with no four-digit run first, in order; the rest after, sorted by code point."""
    fixed = [n for n in names if not FOUR_DIGITS.search(n)]
    dated = sorted(n for n in names if FOUR_DIGITS.search(n))
    return fixed + dated


def order_columns(df: DataFrame) -> DataFrame:
    return df.select(*ordered_names(df.columns))


@dataclass(frozen=True)
class Measure:
    column: str
    metric: str
    year: int


def measure_columns(names, rule: str = "full") -> list[Measure]:
    """Columns ending in ``_YYYY``, split into metric and year.

    ``full``: the lower-case prefix and the suffix year. ``first_token``: the upper-cased text
    before the first ``_`` and the first four-digit run of the name. ``full_upper``: the
    upper-cased prefix and the suffix year.
    """
    out = []
    for n in names:
        m = YEAR_SUFFIX.match(n.lower())
        if not m:
            continue
        if rule == "full":
            out.append(Measure(n, m.group(1), int(m.group(2))))
        elif rule == "full_upper":
            out.append(Measure(n, m.group(1).upper(), int(m.group(2))))
        elif rule == "first_token":
            out.append(Measure(n, n.split("_", 1)[0].upper(), int(FOUR_DIGITS.search(n).group(0))))
        else:
            raise ValueError(f"unknown metric rule {rule!r}")
    return out
