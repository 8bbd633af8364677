"""Header dialects of the extract and their mapping onto one common column set.

Three dialects are published: upper-case headers with bare amounts (``PIA_2024``), lower-case
headers with renamed descriptors (``producto_proyecto``, ``pia_2024``), and the dictionary's
upper-case names with prefixed amounts (``MONTO_PIA_2024``). Harmonizing is a projection: each
input column is renamed to its common name, and common columns an input lacks become NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_ledger.functions.text import snake_case

# Descriptor names of the other dialects and the common (ledger) name they map to.
RENAMES = {
    "producto_proyecto": "act_proy",
    "producto_proyecto_nombre": "act_proy_nombre",
    "actividad_accion_obra": "componente",
    "actividad_accion_obra_nombre": "componente_nombre",
    "categoria_gasto": "categ_gasto",
    "categoria_gasto_nombre": "categ_gasto_nombre",
    "fuente_financiamiento": "fuente_financ_agregada",
    "fuente_financiamiento_nombre": "fuente_financ_agregada_nombre",
    "rubro": "fuente_financ",
    "rubro_nombre": "fuente_financ_nombre",
}
AMOUNT_PREFIX = re.compile(r"^monto_(.*_[0-9]{4})$")


def common_name(header: str) -> str:
    """The common column name of a header of any dialect."""
    name = snake_case(header)
    m = AMOUNT_PREFIX.match(name)
    if m:
        name = m.group(1)
    return RENAMES.get(name, name)


def harmonize(df: DataFrame, common_columns) -> DataFrame:
    """Project ``df`` onto ``common_columns`` (all text); absent columns are NULL.

    An input column without a common one raises, so none is lost.
    """
    mapped: dict[str, str] = {}
    for c in df.columns:
        target = common_name(c)
        if target in mapped:
            raise ValueError(f"headers {mapped[target]!r} and {c!r} both map to {target!r}")
        mapped[target] = c
    lost = sorted(set(mapped) - set(common_columns))
    if lost:
        raise ValueError(f"no common column for {lost}")
    return df.select(
        *[
            (F.col(f"`{mapped[c]}`").cast("string") if c in mapped else F.lit(None).cast("string")).alias(c)
            for c in common_columns
        ]
    )
