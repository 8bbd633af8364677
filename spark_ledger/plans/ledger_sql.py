"""Reference SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant computes one job's result over the raw tables registered as views under their
table names (``budget_ledger``, ...). They are independent restatements used by the tests to
check the Spark jobs, not code the jobs run. Fragments are generated from the extract's column
list so that every constant stays readable at the level of one rule.
"""

from __future__ import annotations

# The publisher's extract: descriptor columns in file order, then metric-year amounts.
DESCRIPTORS = (
    "KEY_VALUE", "NIVEL_GOBIERNO", "NIVEL_GOBIERNO_NOMBRE", "SECTOR", "SECTOR_NOMBRE", "PLIEGO",
    "PLIEGO_NOMBRE", "EJECUTORA", "EJECUTORA_NOMBRE", "SEC_EJEC", "DEPARTAMENTO_EJECUTORA",
    "DEPARTAMENTO_EJECUTORA_NOMBRE", "PROVINCIA_EJECUTORA", "PROVINCIA_EJECUTORA_NOMBRE",
    "DISTRITO_EJECUTORA", "DISTRITO_EJECUTORA_NOMBRE", "PROGRAMA_PPTO", "PROGRAMA_PPTO_NOMBRE",
    "TIPO_ACT_PROY", "TIPO_ACT_PROY_NOMBRE", "ACT_PROY", "ACT_PROY_NOMBRE", "COMPONENTE",
    "COMPONENTE_NOMBRE", "FUNCION", "FUNCION_NOMBRE", "DIVISION_FUNCIONAL", "DIVISION_FUNCIONAL_NOMBRE",
    "GRUPO_FUNCIONAL", "GRUPO_FUNCIONAL_NOMBRE", "META", "FINALIDAD", "META_NOMBRE", "DEPARTAMENTO_META",
    "DEPARTAMENTO_META_NOMBRE", "FUENTE_FINANC", "FUENTE_FINANC_NOMBRE", "FUENTE_FINANC_AGREGADA",
    "FUENTE_FINANC_AGREGADA_NOMBRE", "TIPO_RECURSO", "TIPO_RECURSO_NOMBRE", "CATEG_GASTO",
    "CATEG_GASTO_NOMBRE", "TIPO_TRANSACCION", "GENERICA", "GENERICA_NOMBRE", "SUBGENERICA",
    "SUBGENERICA_NOMBRE", "SUBGENERICA_DET", "SUBGENERICA_DET_NOMBRE", "ESPECIFICA", "ESPECIFICA_NOMBRE",
    "ESPECIFICA_DET", "ESPECIFICA_DET_NOMBRE",
)
METRICS = ("PIA", "PIM", "CERTIFICADO", "COMPROMETIDO_ANUAL", "COMPROMETIDO", "DEVENGADO", "GIRADO")
YEARS = (2022, 2023, 2024, 2025)
AMOUNTS = tuple(f"{m}_{y}" for y in YEARS for m in METRICS)
COLUMNS = DESCRIPTORS + AMOUNTS
LABELS = tuple(c for c in DESCRIPTORS if c.endswith("_NOMBRE"))
CODES = tuple(c for c in DESCRIPTORS if not c.endswith("_NOMBRE") and c not in ("KEY_VALUE", "SEC_EJEC"))
LONG_NAMES = {"PIA": "pia", "PIM": "pim", "CERTIFICADO": "certificado", "COMPROMETIDO_ANUAL": "comp_anual",
              "COMPROMETIDO": "comp", "DEVENGADO": "devengado", "GIRADO": "girado"}
ROW_METRICS = ("PIA", "PIM", "CERTIFICADO", "COMPROMETIDO", "DEVENGADO", "GIRADO")
YEAR_METRICS = ("PIA", "PIM", "DEVENGADO", "GIRADO")
DEC = "DECIMAL(18,2)"
TOTAL = "DECIMAL(38,2)"


def strict(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, ' *-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)? *') "
        f"THEN TRY_CAST(trim({c}, ' ') AS {DEC}) END)"
    )


def lenient(c: str) -> str:
    return (
        f"COALESCE(CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') "
        f"THEN TRY_CAST({c} AS {DEC}) END, 0::{DEC})"
    )


def blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def junk(c: str) -> str:
    return f"(NOT {blank(c)} AND {strict(c)} IS NULL)"


def zero(c: str) -> str:
    return f"(CASE WHEN {blank(c)} THEN 0::{DEC} ELSE {strict(c)} END)"


def code(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def label(c: str) -> str:
    return f"upper(trim(translate({c}, 'ÁÉÍÓÚáéíóú', 'AEIOUaeiou'), ' '))"


NO_JUNK = "NOT (" + " OR ".join(junk(c) for c in AMOUNTS) + ")"


def homogenized_select(clean_codes: bool = True) -> str:
    cols = []
    for c in DESCRIPTORS:
        if c in LABELS:
            cols.append(f"{label(c)} AS {c.lower()}")
        elif c in CODES and clean_codes:
            cols.append(f"{code(c)} AS {c.lower()}")
        else:
            cols.append(f"{c} AS {c.lower()}")
    cols += [f"{zero(c)} AS {c.lower()}" for c in AMOUNTS]
    return "SELECT " + ", ".join(cols) + f" FROM budget_ledger WHERE {NO_JUNK}"


ROW_TOTAL = " + ".join(f"{m.lower()}_{y}" for y in YEARS for m in ROW_METRICS)


def long_select(source: str, year_metrics=YEAR_METRICS, keep=tuple(c.lower() for c in DESCRIPTORS)) -> str:
    parts = []
    for y in YEARS:
        measures = ", ".join(f"{m.lower()}_{y} AS {LONG_NAMES[m]}" for m in METRICS)
        cond = " + ".join(f"{m.lower()}_{y}" for m in year_metrics)
        keep_cols = ", ".join(keep)
        parts.append(f"SELECT {keep_cols}{', ' if keep_cols else ''}{y}::INTEGER AS anio, {measures} FROM {source} WHERE {cond} > 0")
    return " UNION ALL ".join(parts)


SUPER_ID = "md5(concat_ws('', key_value, sec_ejec, meta, fuente_financ, especifica_det, anio::VARCHAR))"

STAGED_GOLD_CTES = (
    f"WITH homogenized AS ({homogenized_select()}), "
    f"filtered AS (SELECT * FROM homogenized WHERE {ROW_TOTAL} > 0), "
    f"gold AS (SELECT {SUPER_ID} AS super_id, * FROM ({long_select('filtered')})) "
)

YEARLY_BUDGET_SUMMARY_SQL = STAGED_GOLD_CTES + (
    f"SELECT anio, count(*)::BIGINT AS n_rows, sum(pia)::{TOTAL} AS pia, sum(pim)::{TOTAL} AS pim, "
    f"sum(devengado)::{TOTAL} AS devengado FROM gold GROUP BY anio"
)

EXECUTION_BY_UNIT_YEAR_SQL = STAGED_GOLD_CTES + (
    f"SELECT sec_ejec, anio, sum(pim)::{TOTAL} AS pim, sum(devengado)::{TOTAL} AS devengado, "
    f"CASE WHEN sum(pim) <> 0 THEN sum(devengado)::DOUBLE / sum(pim)::DOUBLE END AS execution_rate "
    f"FROM gold GROUP BY sec_ejec, anio"
)

SPENDING_BY_DEPARTMENT_YEAR_SQL = STAGED_GOLD_CTES + (
    f"SELECT departamento_ejecutora, anio, sum(pim)::{TOTAL} AS pim, sum(devengado)::{TOTAL} AS devengado, "
    f"sum(girado)::{TOTAL} AS girado FROM gold GROUP BY departamento_ejecutora, anio"
)

BUDGET_BY_FUNDING_SOURCE_SQL = STAGED_GOLD_CTES + (
    f"SELECT fuente_financ_agregada, anio, count(*)::BIGINT AS n_rows, sum(pia)::{TOTAL} AS pia, "
    f"sum(pim)::{TOTAL} AS pim, sum(devengado)::{TOTAL} AS devengado FROM gold GROUP BY fuente_financ_agregada, anio"
)

GOLD_VARIANT_DIFF_SQL = (
    f"WITH homogenized AS ({homogenized_select(clean_codes=False)}), "
    f"filtered AS (SELECT * FROM homogenized WHERE {ROW_TOTAL} > 0), "
    f"staged AS ({long_select('filtered')}), one_pass AS ({long_select('homogenized', METRICS)}) "
    f"SELECT 'staged' AS variant, anio, count(*)::BIGINT AS n_rows, sum(pia)::{TOTAL} AS total_pia, "
    f"sum(devengado)::{TOTAL} AS total_devengado FROM staged GROUP BY anio UNION ALL "
    f"SELECT 'one_pass', anio, count(*)::BIGINT, sum(pia)::{TOTAL}, sum(devengado)::{TOTAL} FROM one_pass GROUP BY anio"
)

FILTER_SAVINGS_SQL = (
    f"WITH homogenized AS ({homogenized_select()}) "
    f"SELECT count(*)::BIGINT AS total_original, count(*) FILTER (WHERE {ROW_TOTAL} > 0)::BIGINT AS total_filtrado, "
    f"(count(*) - count(*) FILTER (WHERE {ROW_TOTAL} > 0))::BIGINT AS filas_eliminadas FROM homogenized"
)

SUPER_KEY_VIOLATIONS_SQL = STAGED_GOLD_CTES + (
    "SELECT super_id, count(*)::BIGINT AS count FROM gold GROUP BY super_id HAVING count(*) > 1"
)

AMOUNT_JUNK_PROFILE_SQL = "SELECT count(*)::BIGINT AS total_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?'))::BIGINT "
    f"AS junk_{c.lower()}"
    for c in AMOUNTS
) + " FROM budget_ledger"

WIDE_TOTALS_SQL = "SELECT " + ", ".join(
    f"sum({strict(c)})::{TOTAL} AS total_{c.lower()}" for c in AMOUNTS
) + " FROM budget_ledger"

LONG_TOTALS_SQL = (
    f"WITH homogenized AS ({homogenized_select()}) SELECT "
    + ", ".join(f"sum({c.lower()})::{TOTAL} AS total_{c.lower()}" for c in AMOUNTS)
    + " FROM homogenized"
)

PAIR_TOTALS_SQL = (
    f"WITH homogenized AS ({homogenized_select()}) "
    + " UNION ALL ".join(
        f"SELECT '{m} {y}' AS validation, (SELECT sum({strict(f'{m}_{y}')}) FROM budget_ledger)::{TOTAL} AS valor_a, "
        f"(SELECT sum({m.lower()}_{y}) FROM homogenized)::{TOTAL} AS valor_b"
        for y in (2024, 2025)
        for m in ("PIA", "PIM", "DEVENGADO")
    )
)

AUDIT_CHECK_STACK_SQL = (
    STAGED_GOLD_CTES
    + ", n AS (SELECT (SELECT count(*) FROM budget_ledger) AS raw_rows, (SELECT count(*) FROM homogenized) AS h_rows, "
    + "(SELECT count(*) FROM filtered) AS f_rows, (SELECT count(*) FROM gold) AS g_rows, "
    + "(SELECT count(DISTINCT super_id) FROM gold) AS g_ids, "
    + "(SELECT count(*) FROM filtered WHERE " + " OR ".join(f"pia_{y} IS NULL" for y in YEARS) + ") AS f_null, "
    + "(SELECT sum(" + " + ".join(f"COALESCE(pia_{y}, 0)" for y in YEARS) + ") FROM filtered) AS f_pia, "
    + "(SELECT sum(pia) FROM gold) AS g_pia, "
    + ", ".join(f"(SELECT sum(pia_{y}) FROM filtered) AS f_{y}, (SELECT sum(pia) FROM gold WHERE anio = {y}) AS g_{y}" for y in YEARS)
    + ") "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS validation, ({a})::{TOTAL} AS valor_a, ({b})::{TOTAL} AS valor_b FROM n"
        for name, a, b in (
            ("1. Raw-Homogenized Integrity", "raw_rows", "h_rows"),
            ("2. Zero-Row Filtering (Clean)", "h_rows", "f_rows"),
            ("3. Total PIM Reconciliation (2022-2025)", "f_pia", "g_pia"),
            ("4. Super ID Uniqueness (Primary Key)", "g_rows", "g_ids"),
            ("5. Null Values in Filtered Table", "f_rows", "f_null"),
            *[(f"6. Annual Variance {y}", f"f_{y}", f"g_{y}") for y in YEARS],
        )
    )
)

_TOLERANT = "(valor_a < 0 OR (valor_a > 0 AND abs(valor_a - valor_b) * 100000 < valor_a))"

GOLD_AUDIT_REPORT_SQL = (
    f"WITH checks AS ({AUDIT_CHECK_STACK_SQL}) SELECT validation, valor_a, valor_b, "
    f"abs(valor_a - valor_b)::{TOTAL} AS abs_diff, "
    f"(CASE WHEN valor_a IS NULL OR valor_a = 0 THEN 0 ELSE round(abs(valor_a - valor_b) * 100 / valor_a, 6) END)::DECIMAL(38,6) AS error_percentage, "
    f"CASE WHEN validation IN ('1. Raw-Homogenized Integrity', '4. Super ID Uniqueness (Primary Key)') "
    f"THEN CASE WHEN valor_a = valor_b THEN 'OK' ELSE 'REVIEW' END "
    f"WHEN validation = '2. Zero-Row Filtering (Clean)' THEN 'INFO' "
    f"WHEN validation = '5. Null Values in Filtered Table' THEN CASE WHEN valor_b = 0 THEN 'OK' ELSE 'WARN' END "
    f"WHEN {_TOLERANT} THEN 'IMMATERIAL' ELSE 'REVIEW' END AS audit_status FROM checks"
)


def _check_sql(names) -> str:
    quoted = ", ".join(f"'{n}'" for n in names)
    return (
        f"WITH checks AS ({AUDIT_CHECK_STACK_SQL}) SELECT validation, valor_a, valor_b, "
        f"COALESCE(CASE WHEN validation IN ('1. Raw-Homogenized Integrity', '4. Super ID Uniqueness (Primary Key)') "
        f"THEN valor_a = valor_b WHEN validation = '2. Zero-Row Filtering (Clean)' THEN true "
        f"WHEN validation = '5. Null Values in Filtered Table' THEN valor_b = 0 ELSE {_TOLERANT} END, false) AS passed "
        f"FROM checks WHERE validation IN ({quoted})"
    )


CHECK_ROW_PARITY_SQL = _check_sql(["1. Raw-Homogenized Integrity"])
CHECK_ROWS_REMOVED_SQL = _check_sql(["2. Zero-Row Filtering (Clean)"])
CHECK_TOTAL_PIA_SQL = _check_sql(["3. Total PIM Reconciliation (2022-2025)"])
CHECK_SUPER_ID_UNIQUE_SQL = _check_sql(["4. Super ID Uniqueness (Primary Key)"])
CHECK_NULL_PIA_SQL = _check_sql(["5. Null Values in Filtered Table"])
CHECK_ANNUAL_VARIANCE_SQL = _check_sql([f"6. Annual Variance {y}" for y in YEARS])

DUPLICATE_KEY_COUNTS_SQL = (
    "SELECT KEY_VALUE AS key_value, count(*)::BIGINT AS repeticiones FROM budget_ledger "
    "GROUP BY KEY_VALUE HAVING count(*) > 1"
)

TOP_DUPLICATE_KEYS_SQL = (
    "SELECT (row_number() OVER (ORDER BY count(*) DESC, KEY_VALUE))::INTEGER AS rank, KEY_VALUE AS key_value, "
    "count(*)::BIGINT AS count FROM budget_ledger WHERE KEY_VALUE IS NOT NULL GROUP BY KEY_VALUE "
    "HAVING count(*) > 1 ORDER BY count(*) DESC, KEY_VALUE LIMIT 5"
)

_TOP5 = (
    "SELECT KEY_VALUE, count(*) AS n FROM budget_ledger WHERE KEY_VALUE IS NOT NULL GROUP BY KEY_VALUE "
    "HAVING count(*) > 1 ORDER BY n DESC, KEY_VALUE LIMIT 5"
)

GRANULARITY_CLASH_SQL = (
    f"WITH top AS ({_TOP5}) SELECT b.KEY_VALUE AS key_value, EJECUTORA_NOMBRE AS ejecutora_nombre, "
    "PROGRAMA_PPTO_NOMBRE AS programa_ppto_nombre, META AS meta, ESPECIFICA_DET_NOMBRE AS especifica_det_nombre, "
    "FUENTE_FINANC_NOMBRE AS fuente_financ_nombre, top.n::BIGINT AS repeticiones_id "
    "FROM budget_ledger b JOIN top ON b.KEY_VALUE = top.KEY_VALUE"
)

_FIELDS = "[" + ", ".join(c for c in COLUMNS if c != "KEY_VALUE") + "]"
_REPEATED = "SELECT KEY_VALUE FROM budget_ledger WHERE KEY_VALUE IS NOT NULL GROUP BY KEY_VALUE HAVING count(*) > 1"

DUPLICATE_KEY_ROWS_SQL = (
    f"SELECT KEY_VALUE, {_FIELDS} AS fields FROM budget_ledger WHERE KEY_VALUE IN ({_REPEATED})"
)

DUPLICATE_ROWS_PREVIEW_SQL = (
    f"SELECT KEY_VALUE, {_FIELDS} AS fields FROM budget_ledger WHERE KEY_VALUE IN ({_REPEATED}) ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in COLUMNS)
    + " LIMIT 10"
)

EXACT_REPEAT_LINES_SQL = (
    "SELECT KEY_VALUE AS key_value, SEC_EJEC AS sec_ejec, count(*)::BIGINT AS copies FROM budget_ledger GROUP BY "
    + ", ".join(COLUMNS)
    + " HAVING count(*) > 1"
)

_CONFLICTS = {
    "EJECUTORA_NOMBRE": ("SEC_EJEC",),
    "DISTRITO_EJECUTORA_NOMBRE": ("DEPARTAMENTO_EJECUTORA", "PROVINCIA_EJECUTORA", "DISTRITO_EJECUTORA"),
    "COMPONENTE_NOMBRE": ("COMPONENTE",),
    "FUENTE_FINANC_NOMBRE": ("FUENTE_FINANC",),
    "ESPECIFICA_DET_NOMBRE": ("GENERICA", "SUBGENERICA", "SUBGENERICA_DET", "ESPECIFICA", "ESPECIFICA_DET"),
}

CODE_LABEL_CONFLICTS_SQL = (
    "WITH t AS ("
    + " UNION ALL ".join(
        f"SELECT '{lab}' AS label_column, concat_ws('|', {', '.join(keys)}) AS code, {label(lab)} AS label "
        f"FROM budget_ledger WHERE {lab} IS NOT NULL AND " + " AND ".join(f"{k} IS NOT NULL" for k in keys)
        for lab, keys in _CONFLICTS.items()
    )
    + ") SELECT label_column, code, count(DISTINCT label)::INTEGER AS n_labels, list_sort(list(DISTINCT label)) AS labels "
    "FROM t GROUP BY label_column, code HAVING count(DISTINCT label) > 1"
)

DUPLICATE_ATTRIBUTE_SPREAD_SQL = (
    f"WITH homogenized AS ({homogenized_select()}), filtered AS (SELECT * FROM homogenized WHERE {ROW_TOTAL} > 0), "
    "d AS (SELECT * FROM filtered WHERE key_value IN (SELECT key_value FROM filtered WHERE key_value IS NOT NULL "
    "GROUP BY key_value HAVING count(*) > 1)) "
    "SELECT count(DISTINCT sec_ejec)::BIGINT AS ejecutoras_distintas, count(DISTINCT meta)::BIGINT AS metas_distintas, "
    "count(DISTINCT fuente_financ_nombre)::BIGINT AS fuentes_distintas, "
    "count(DISTINCT especifica_det_nombre)::BIGINT AS especificas_distintas, "
    "count(DISTINCT key_value)::BIGINT AS total_ids_unicos FROM d"
)

NORMALIZE_CODES_SQL = "SELECT KEY_VALUE AS key_value, " + ", ".join(
    f"{code(c)} AS {c.lower()}" for c in CODES
) + " FROM budget_ledger"

NORMALIZE_LABELS_SQL = "SELECT KEY_VALUE AS key_value, " + ", ".join(
    f"{label(c)} AS {c.lower()}" for c in LABELS
) + " FROM budget_ledger"

AMOUNTS_ZERO_CAST_SQL = "SELECT KEY_VALUE AS key_value, " + ", ".join(
    f"{zero(c)} AS {c.lower()}" for c in AMOUNTS
) + f" FROM budget_ledger WHERE {NO_JUNK}"

AMOUNTS_NULL_CAST_SQL = "SELECT KEY_VALUE AS key_value, " + ", ".join(
    f"{strict(c)} AS {c.lower()}" for c in AMOUNTS
) + f" FROM budget_ledger WHERE {NO_JUNK}"

AMOUNTS_LENIENT_CAST_SQL = "SELECT KEY_VALUE AS key_value, " + ", ".join(
    f"{lenient(c)} AS {c.lower()}" for c in AMOUNTS
) + " FROM budget_ledger"

_LONG_KEYS = ("key_value", "sec_ejec", "meta", "fuente_financ", "especifica_det")

ACTIVE_ROWS_SQL = (
    f"WITH homogenized AS ({homogenized_select()}) SELECT {', '.join(_LONG_KEYS)}, "
    + ", ".join(c.lower() for c in AMOUNTS)
    + f" FROM homogenized WHERE {ROW_TOTAL} > 0"
)

YEAR_UNPIVOT_SQL = (
    f"WITH homogenized AS ({homogenized_select()}) "
    + " UNION ALL ".join(
        f"SELECT {', '.join(_LONG_KEYS)}, {y}::INTEGER AS anio, "
        + ", ".join(f"{m.lower()}_{y} AS {LONG_NAMES[m]}" for m in METRICS)
        + " FROM homogenized"
        for y in YEARS
    )
)

ACTIVE_PERIODS_SQL = (
    f"WITH long AS ({YEAR_UNPIVOT_SQL}) "
    f"SELECT 'four' AS rule, {', '.join(_LONG_KEYS)}, anio FROM long WHERE pia + pim + devengado + girado > 0 "
    f"UNION ALL SELECT 'seven', {', '.join(_LONG_KEYS)}, anio FROM long "
    f"WHERE pia + pim + certificado + comp_anual + comp + devengado + girado > 0"
)

SUPER_KEY_SQL = (
    f"WITH homogenized AS ({homogenized_select()}) "
    + " UNION ALL ".join(
        f"SELECT key_value, {y}::INTEGER AS anio, md5(concat_ws('', key_value, sec_ejec, meta, fuente_financ, "
        f"especifica_det, '{y}')) AS super_id FROM homogenized"
        for y in YEARS
    )
)

SILVER_KEY_SQL = " UNION ALL ".join(
    f"SELECT KEY_VALUE AS key_value, {y}::INTEGER AS anio, md5(upper(concat_ws('', KEY_VALUE, SEC_EJEC, META, "
    f"FUENTE_FINANC_AGREGADA, ESPECIFICA_DET, '{y}'))) AS pk_md5 FROM budget_ledger"
    for y in YEARS
)


def _cells(value: str) -> str:
    return " UNION ALL ".join(
        f"SELECT KEY_VALUE AS key_value, '{c.lower()}' AS \"column\", '{m}' AS metric, {y}::INTEGER AS anio, "
        f"{value.format(c=c)} AS monto FROM budget_ledger"
        for y in YEARS
        for m in METRICS
        for c in [f"{m}_{y}"]
    )


_POSITIVE = f"SELECT * FROM ({_cells(strict('{c}'))}) WHERE monto > 0"

POSITIVE_CELLS_SQL = f'SELECT key_value, "column", monto FROM ({_POSITIVE})'

FACT_KEY_SQL = (
    f"SELECT key_value, anio, split_part(metric, '_', 1) AS tipo_monto, "
    f"md5(key_value || anio::VARCHAR || split_part(metric, '_', 1)) AS fact_key FROM ({_POSITIVE})"
)

FACT_CELLS_SQL = (
    f"SELECT key_value, 'first_token' AS rule, split_part(metric, '_', 1) AS tipo_monto, anio, monto FROM ({_POSITIVE}) "
    f"UNION ALL SELECT key_value, 'full', metric, anio, monto FROM ({_POSITIVE})"
)

METRIC_YEAR_MELT_SQL = f"SELECT key_value, lower(metric) AS tipo_metrica, anio, monto FROM ({_cells(lenient('{c}'))})"

PRIMARY_KEY_VIOLATIONS_SQL = (
    f"WITH k AS ({SILVER_KEY_SQL}) SELECT pk_md5, m.tipo_metrica, count(*)::BIGINT AS count FROM k, "
    f"(SELECT unnest([{', '.join(repr(m.lower()) for m in METRICS)}]) AS tipo_metrica) m "
    f"GROUP BY pk_md5, m.tipo_metrica HAVING count(*) > 1"
)

_DIM_KEYS = {
    "institution": ("SEC_EJEC", "EJECUTORA"),
    "geography": ("DEPARTAMENTO_EJECUTORA", "PROVINCIA_EJECUTORA", "DISTRITO_EJECUTORA"),
    "classifier": ("GENERICA", "ESPECIFICA_DET"),
    "programme": ("COMPONENTE",),
}

DIMENSION_CARDINALITIES_SQL = "SELECT " + ", ".join(
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM budget_ledger))::BIGINT AS {name}"
    for name, keys in zip(
        ("n_institucion", "n_geografia", "n_clasificador", "n_programa"), _DIM_KEYS.values()
    )
)

SURROGATE_IDS_SQL = (
    "SELECT SEC_EJEC AS sec_ejec, (row_number() OVER (ORDER BY SEC_EJEC))::INTEGER AS id "
    "FROM (SELECT DISTINCT SEC_EJEC FROM budget_ledger WHERE SEC_EJEC IS NOT NULL)"
)


def _dim_ids(name: str, keys) -> str:
    order = ", ".join(f"{k} ASC NULLS LAST" for k in keys)
    return (
        f"{name} AS (SELECT {', '.join(keys)}, (row_number() OVER (ORDER BY {order}))::INTEGER AS id "
        f"FROM (SELECT DISTINCT {', '.join(keys)} FROM budget_ledger))"
    )


STAR_LOOKUP_SQL = (
    "WITH "
    + ", ".join(_dim_ids(f"d_{n}", k) for n, k in _DIM_KEYS.items())
    + " SELECT b.KEY_VALUE AS key_value, d_institution.id AS id_institucion, d_geography.id AS id_geografia, "
    "d_classifier.id AS id_clasificador, d_programme.id AS id_programa FROM budget_ledger b "
    + " ".join(
        f"JOIN d_{n} ON " + " AND ".join(f"b.{k} = d_{n}.{k}" for k in keys) for n, keys in _DIM_KEYS.items()
    )
)

ORPHAN_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) FILTER (WHERE " + " OR ".join(f"{k} IS NULL" for k in keys)
    + ")::BIGINT AS orphans FROM budget_ledger"
    for name, keys in (("institution_sec_ejec", ("SEC_EJEC",)), *_DIM_KEYS.items())
)

_FIELDS_ROWS = f"SELECT KEY_VALUE, {_FIELDS} AS fields FROM budget_ledger"
CSV_EXPORT_SQL = _FIELDS_ROWS
REPLACE_TABLE_SQL = _FIELDS_ROWS
RAW_TEXT_INGEST_SQL = (
    "SELECT KEY_VALUE, ["
    + ", ".join(
        f"CASE WHEN {c} IS NULL OR {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
        f"'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE {c} END"
        for c in COLUMNS
        if c != "KEY_VALUE"
    )
    + "] AS fields FROM budget_ledger"
)
CSV_SCAN_LOSSY_SQL = (
    "SELECT KEY_VALUE, ["
    + ", ".join(
        (f"replace({c}, 'Ñ', chr(65533))" if c.endswith("_NOMBRE") else c) for c in COLUMNS if c != "KEY_VALUE"
    )
    + "] AS fields FROM budget_ledger"
)

_BRONZE_ORDER = tuple(c.lower() for c in DESCRIPTORS) + tuple(sorted(c.lower() for c in AMOUNTS))
BRONZE_LOAD_SQL = (
    "SELECT KEY_VALUE AS key_value, ["
    + ", ".join(c.upper() for c in _BRONZE_ORDER if c != "key_value")
    + "] AS fields FROM budget_ledger"
)
STREAM_BRONZE_APPEND_SQL = BRONZE_LOAD_SQL

_TYPED_ORDER = tuple(sorted(c.lower() for c in COLUMNS))
TYPED_TABLE_LOAD_SQL = (
    "SELECT KEY_VALUE AS key_value, ["
    + ", ".join(c.upper() for c in _TYPED_ORDER if c.upper() in DESCRIPTORS and c != "key_value")
    + "] AS descriptors, "
    + ", ".join(f"{strict(c.upper())} AS {c}" for c in _TYPED_ORDER if c.upper() in AMOUNTS)
    + f" FROM budget_ledger WHERE {NO_JUNK}"
)

PARTITIONED_LAYOUT_SQL = METRIC_YEAR_MELT_SQL

SILVER_MELT_BUILD_SQL = " UNION ALL ".join(
    "SELECT " + ", ".join(f"{c} AS {c.lower()}" for c in DESCRIPTORS)
    + f", '{m.lower()}' AS tipo_metrica, {y}::INTEGER AS anio, {lenient(f'{m}_{y}')} AS monto, "
    f"md5(upper(concat_ws('', KEY_VALUE, SEC_EJEC, META, FUENTE_FINANC_AGREGADA, ESPECIFICA_DET, '{y}'))) AS pk_md5 "
    "FROM budget_ledger"
    for y in YEARS
    for m in METRICS
)

INSERT_IF_ABSENT_SQL = (
    f"WITH c AS (SELECT key_value, md5(key_value || anio::VARCHAR || split_part(metric, '_', 1)) AS k "
    f"FROM ({_POSITIVE}) WHERE key_value IS NOT NULL), "
    "b1 AS (SELECT * FROM c WHERE regexp_matches(key_value, '^[0-7]')) "
    "SELECT 1 AS batch, (SELECT count(*) FROM b1)::BIGINT AS offered, (SELECT count(DISTINCT k) FROM b1)::BIGINT AS inserted "
    "UNION ALL SELECT 2, (SELECT count(*) FROM c)::BIGINT, "
    "(SELECT count(DISTINCT k) FROM c WHERE k NOT IN (SELECT k FROM b1))::BIGINT "
    "UNION ALL SELECT 3, (SELECT count(*) FROM c)::BIGINT, 0::BIGINT"
)

EXECUTION_BY_CLASSIFIER_YEAR_SQL = STAGED_GOLD_CTES + (
    f"SELECT generica, anio, sum(pim)::{TOTAL} AS pim, sum(devengado)::{TOTAL} AS devengado, "
    f"CASE WHEN sum(pim) <> 0 THEN sum(devengado)::DOUBLE / sum(pim)::DOUBLE END AS execution_rate "
    f"FROM gold GROUP BY generica, anio"
)

QUARANTINE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT KEY_VALUE AS key_value, SEC_EJEC AS sec_ejec, '{c.lower()}' AS \"column\", {c} AS text "
    f"FROM budget_ledger WHERE {junk(c)}"
    for c in AMOUNTS
)

EXECUTION_BY_REGION_UNIT_SQL = STAGED_GOLD_CTES + (
    f"SELECT *, (rank() OVER (PARTITION BY departamento_ejecutora ORDER BY execution_rate NULLS LAST))::INTEGER AS department_rank "
    f"FROM (SELECT departamento_ejecutora, sec_ejec, sum(pim)::{TOTAL} AS pim, sum(devengado)::{TOTAL} AS devengado, "
    f"CASE WHEN sum(pim) <> 0 THEN sum(devengado)::DOUBLE / sum(pim)::DOUBLE END AS execution_rate "
    f"FROM gold GROUP BY departamento_ejecutora, sec_ejec)"
)

DUPLICATE_OVERSTATEMENT_SQL = " UNION ALL ".join(
    f"SELECT '{m.lower()}' AS metric, {y} AS anio, a::{TOTAL} AS total_all, o::{TOTAL} AS total_once, (a - o)::{TOTAL} AS overstated "
    f"FROM (SELECT coalesce(sum({strict(f'{m}_{y}')}), 0) AS a FROM budget_ledger), "
    f"(SELECT coalesce(sum({strict(f'{m}_{y}')}), 0) AS o FROM (SELECT DISTINCT * FROM budget_ledger))"
    for y in YEARS
    for m in METRICS
)

CSV_TO_SILVER_SQL = f"SELECT key_value, sec_ejec, tipo_metrica, anio, monto, pk_md5 FROM ({SILVER_MELT_BUILD_SQL})"
