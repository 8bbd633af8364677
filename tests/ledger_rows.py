"""Builders of small ledger tables for tests; every value in them is made up for the test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import StringType, StructField, StructType

from spark_ledger.plans.ledger_sql import AMOUNTS, COLUMNS

SCHEMA = StructType([StructField(c, StringType()) for c in COLUMNS])

# Descriptor values of a made-up executing unit, keyed by column.
BASE = {
    "KEY_VALUE": "A0000000000000000000000000000001",
    "NIVEL_GOBIERNO": "E",
    "NIVEL_GOBIERNO_NOMBRE": "GOBIERNO NACIONAL",
    "SECTOR": "01",
    "SECTOR_NOMBRE": "SECTOR UNO",
    "PLIEGO": "001",
    "PLIEGO_NOMBRE": "PLIEGO UNO",
    "EJECUTORA": "001",
    "EJECUTORA_NOMBRE": "UNIDAD UNO",
    "SEC_EJEC": "000001",
    "DEPARTAMENTO_EJECUTORA": "01",
    "DEPARTAMENTO_EJECUTORA_NOMBRE": "DEPARTAMENTO UNO",
    "PROVINCIA_EJECUTORA": "01",
    "PROVINCIA_EJECUTORA_NOMBRE": "PROVINCIA UNO",
    "DISTRITO_EJECUTORA": "01",
    "DISTRITO_EJECUTORA_NOMBRE": "DISTRITO UNO",
    "COMPONENTE": "5000001",
    "COMPONENTE_NOMBRE": "ACTIVIDAD UNO",
    "META": "00001",
    "FUENTE_FINANC": "00",
    "FUENTE_FINANC_AGREGADA": "1",
    "GENERICA": "2.3",
    "ESPECIFICA_DET": "1",
}


def row(**values) -> dict:
    """A full ledger row: BASE descriptors, '0' amounts, then the given overrides."""
    out = {c: BASE.get(c) for c in COLUMNS}
    out.update({c: "0" for c in AMOUNTS})
    out.update(values)
    return out


def ledger_frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], SCHEMA)


def ledger_dir(spark, rows) -> str:
    """A data folder holding ``budget_ledger.parquet`` with the given rows."""
    folder = tempfile.mkdtemp(prefix="ledger-rows-")
    ledger_frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "budget_ledger.parquet"))
    return folder
