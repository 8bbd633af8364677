"""Hashed row keys.

Three recipes exist and each is kept as the data requires:

- super key (gold): MD5 of the parts with no separator, NULL parts skipped;
- silver key: MD5 of the upper-cased concatenation, NULL parts as empty text;
- fact key: MD5 of key, year and metric, NULL when any part is NULL.

Parts have no separator, so ('1', '23') and ('12', '3') give the same hash by design; pass
``sep`` to separate them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(part) -> Column:
    return (part if isinstance(part, Column) else F.col(part)).cast("string")


def super_key(parts, sep: str = "") -> Column:
    return F.md5(F.concat_ws(sep, *[_text(p) for p in parts]))


def silver_key(parts, sep: str = "") -> Column:
    return F.md5(F.upper(F.concat_ws(sep, *[_text(p) for p in parts])))


def fact_key(key, year, metric) -> Column:
    return F.md5(F.concat(_text(key), _text(year), _text(metric)))
