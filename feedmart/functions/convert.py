"""Type conversion of raw feed text into the declared target types.

Every payload value of a product is the raw text converted to the type its dictionary
declares. The rules:

* surrounding white space is ignored;
* integer targets accept an optional sign and digits only; anything else, and anything
  outside the type's range, becomes null;
* decimal targets accept plain or exponent notation and round half away from zero to the
  declared scale; a value that does not fit the precision becomes null;
* other text becomes null; string targets copy the value unchanged.

Spark's ``try_cast`` implements exactly these rules independently of ANSI settings, so the
conversion stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The target types a product dictionary may declare.
TARGET_TYPES = (
    "string",
    "timestamp",
    "tinyint",
    "smallint",
    "int",
    "decimal(3,2)",
    "decimal(4,2)",
    "decimal(5,2)",
)


def convert(value: Column, target_type: str) -> Column:
    """Convert raw text to ``target_type``; null where the text does not fit."""
    target_type = target_type.strip().lower()
    if target_type == "string":
        return value.cast("string")
    return value.try_cast(target_type)


def is_lost(value: Column, target_type: str) -> Column:
    """True where a delivered (non-null) value converts to null; empty text counts."""
    return value.isNotNull() & convert(value, target_type).isNull()


def lost_flag(value: Column, target_type: str) -> Column:
    """1 where :func:`is_lost`, else 0; handy inside ``sum``."""
    return F.when(is_lost(value, target_type), F.lit(1)).otherwise(F.lit(0))


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def convert_sql(source: str, target_type: str) -> str:
    """SQL text of :func:`convert` over column ``source``.

    Jobs that measure hundreds of columns build their expressions as SQL text, which the
    JVM parses in one call per expression instead of many Python-to-JVM calls.
    """
    target_type = target_type.strip().lower()
    if target_type == "string":
        return f"CAST({quote(source)} AS STRING)"
    return f"try_cast({quote(source)} AS {target_type})"


def lost_sql(source: str, target_type: str) -> str:
    """SQL text of :func:`is_lost`."""
    return f"({quote(source)} IS NOT NULL AND {convert_sql(source, target_type)} IS NULL)"
