"""Text cleaning for codes, labels and header names.

Codes and labels are cleaned with JVM-side string functions so that they stay inside
whole-stage code generation. Header names are cleaned in Python, because they are a handful of
strings known when the plan is built.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten acute vowels the publisher uses, and the plain vowels they fold to. Other accented
# letters (Ñ, Ü) are kept on purpose.
ACUTE_VOWELS = "ÁÉÍÓÚáéíóú"
PLAIN_VOWELS = "AEIOUaeiou"
LOWER_ACUTE_VOWELS = "áéíóú"
LOWER_PLAIN_VOWELS = "aeiou"


def clean_code(col: Column) -> Column:
    """Trim outer spaces (only U+0020) and upper-case. NULL stays NULL."""
    return F.upper(F.trim(col))


def clean_label(col: Column) -> Column:
    """Fold the ten acute vowels, trim outer spaces and upper-case. NULL stays NULL."""
    return F.upper(F.trim(F.translate(col, ACUTE_VOWELS, PLAIN_VOWELS)))


_NOT_SNAKE = re.compile(r"[^a-z0-9_]")
_UNDERSCORES = re.compile(r"_+")


def snake_case(name: str) -> str:
    """Lower-case, strip, fold acute vowels, map other characters to ``_``, collapse and trim ``_``."""
    s = name.lower().strip()
    s = s.translate(str.maketrans(LOWER_ACUTE_VOWELS, LOWER_PLAIN_VOWELS))
    s = _NOT_SNAKE.sub("_", s)
    s = _UNDERSCORES.sub("_", s)
    return s.strip("_")


def tidy_lower(name: str) -> str:
    """Light header style: lower-case, spaces to ``_``, then strip outer spaces."""
    return name.lower().replace(" ", "_").strip()


def tidy_dequote(name: str) -> str:
    """Light header style: remove double quotes, then strip outer spaces."""
    return name.replace('"', "").strip()
