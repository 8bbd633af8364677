"""Column roles of a wide ledger, discovered from its headers.

A wide extract has descriptor columns (ids, codes and their ``*_NOMBRE`` labels) followed by one
amount column per metric and year, named ``<METRIC>_<YYYY>``. ``LedgerSpec`` records which column
plays which role so that every operator can take the spec instead of hard-coded names, and so one
set of operators serves any header dialect.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Amount columns end in an underscore and a four-digit year.
YEAR_SUFFIX = re.compile(r"^(.*)_([0-9]{4})$")
LABEL_SUFFIX = "_NOMBRE"

# The seven metrics of the extract, in the order the publisher writes them within a year.
DEFAULT_METRICS = (
    "PIA",
    "PIM",
    "CERTIFICADO",
    "COMPROMETIDO_ANUAL",
    "COMPROMETIDO",
    "DEVENGADO",
    "GIRADO",
)

# Names of the seven measures in the long (one row per year) layout.
LONG_MEASURE_NAMES = {
    "PIA": "pia",
    "PIM": "pim",
    "CERTIFICADO": "certificado",
    "COMPROMETIDO_ANUAL": "comp_anual",
    "COMPROMETIDO": "comp",
    "DEVENGADO": "devengado",
    "GIRADO": "girado",
}

# Metrics whose all-year sum decides whether a row is active (the annual commitment is left out).
ACTIVE_ROW_METRICS = ("PIA", "PIM", "CERTIFICADO", "COMPROMETIDO", "DEVENGADO", "GIRADO")

# Metrics whose per-year sum decides whether a row-year is active in the staged build.
ACTIVE_YEAR_METRICS_FOUR = ("PIA", "PIM", "DEVENGADO", "GIRADO")


@dataclass(frozen=True)
class LedgerSpec:
    """Roles of the columns of a wide ledger whose headers are upper case."""

    columns: tuple[str, ...]
    key: str = "KEY_VALUE"
    unit: str = "SEC_EJEC"
    metrics: tuple[str, ...] = DEFAULT_METRICS
    years: tuple[int, ...] = field(default=())

    @classmethod
    def from_columns(cls, columns, key="KEY_VALUE", unit="SEC_EJEC", metrics=DEFAULT_METRICS):
        years = sorted(
            {int(m.group(2)) for c in columns if (m := YEAR_SUFFIX.match(c)) and m.group(1) in metrics}
        )
        return cls(tuple(columns), key, unit, tuple(metrics), tuple(years))

    @property
    def amounts(self) -> tuple[str, ...]:
        """Amount columns in table order."""
        return tuple(c for c in self.columns if self.is_amount(c))

    @property
    def measures(self) -> tuple[str, ...]:
        """Every column named ``<METRIC>_<YYYY>``, known metric or not, in table order."""
        return tuple(c for c in self.columns if YEAR_SUFFIX.match(c))

    def is_amount(self, column: str) -> bool:
        m = YEAR_SUFFIX.match(column)
        return bool(m) and m.group(1) in self.metrics

    def amount(self, metric: str, year: int) -> str:
        return f"{metric}_{year}"

    @property
    def descriptors(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if not self.is_amount(c))

    @property
    def labels(self) -> tuple[str, ...]:
        """The ``*_NOMBRE`` label columns, in table order."""
        return tuple(c for c in self.descriptors if c.endswith(LABEL_SUFFIX))

    @property
    def codes(self) -> tuple[str, ...]:
        """Code columns: descriptors that are neither ids nor labels, in table order."""
        return tuple(
            c
            for c in self.descriptors
            if not c.endswith(LABEL_SUFFIX) and c not in (self.key, self.unit)
        )
