"""Cross-check SQL (DuckDB) building blocks for cross-checking jobs on small tables.

These strings restate the conversion and key rules in plain SQL, so tests can compare a
Spark plan with an independent engine's answer over the same Parquet tables.
"""

# Consumer key and household of a feed row ``f``.
CONSUMER_KEY_SQL = (
    "CASE WHEN trim(INPUT_ABILITEC_CONSUMER_LINK_16BYTE) <> '' "
    "THEN upper(trim(INPUT_ABILITEC_CONSUMER_LINK_16BYTE)) END"
)
HOUSEHOLD_SQL = (
    "CASE WHEN trim(INPUT_ABILITEC_ADDRESS_LINK_16BYTE) NOT IN ('', '0000000000000000') "
    "THEN upper(trim(INPUT_ABILITEC_ADDRESS_LINK_16BYTE)) END"
)
STATE_SQL = "CASE WHEN trim(INPUT_STATE_3038) <> '' THEN upper(trim(INPUT_STATE_3038)) END"

# Conversion of a raw text value ``raw`` whose declared type is ``target_type``, given as
# "is the converted value null" and "is the converted value 1"; integer targets accept an
# optional sign and digits only, decimals plain or exponent notation.
_INT = r"regexp_matches(trim(raw), '^[+-]?[0-9]+$')"
CONVERTED_IS_NULL_SQL = f"""(CASE target_type
    WHEN 'string' THEN raw IS NULL
    WHEN 'tinyint' THEN NOT coalesce({_INT}, false) OR try_cast(trim(raw) AS TINYINT) IS NULL
    WHEN 'smallint' THEN NOT coalesce({_INT}, false) OR try_cast(trim(raw) AS SMALLINT) IS NULL
    WHEN 'int' THEN NOT coalesce({_INT}, false) OR try_cast(trim(raw) AS INTEGER) IS NULL
    WHEN 'decimal(3,2)' THEN try_cast(trim(raw) AS DECIMAL(3,2)) IS NULL
    WHEN 'decimal(4,2)' THEN try_cast(trim(raw) AS DECIMAL(4,2)) IS NULL
    WHEN 'decimal(5,2)' THEN try_cast(trim(raw) AS DECIMAL(5,2)) IS NULL
END)"""
TINYINT_VALUE_SQL = f"(CASE WHEN {_INT} THEN try_cast(trim(raw) AS TINYINT) END)"


# The converted value of ``raw`` as text (decimals with their two places), for comparing
# converted values of different types in one column.
CONVERTED_TEXT_SQL = f"""(CASE target_type
    WHEN 'string' THEN raw
    WHEN 'tinyint' THEN CAST(CASE WHEN {_INT} THEN try_cast(trim(raw) AS TINYINT) END AS VARCHAR)
    WHEN 'smallint' THEN CAST(CASE WHEN {_INT} THEN try_cast(trim(raw) AS SMALLINT) END AS VARCHAR)
    WHEN 'int' THEN CAST(CASE WHEN {_INT} THEN try_cast(trim(raw) AS INTEGER) END AS VARCHAR)
    WHEN 'decimal(3,2)' THEN CAST(try_cast(trim(raw) AS DECIMAL(3,2)) AS VARCHAR)
    WHEN 'decimal(4,2)' THEN CAST(try_cast(trim(raw) AS DECIMAL(4,2)) AS VARCHAR)
    WHEN 'decimal(5,2)' THEN CAST(try_cast(trim(raw) AS DECIMAL(5,2)) AS VARCHAR)
END)"""
