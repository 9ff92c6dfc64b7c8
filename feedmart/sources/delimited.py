"""Headerless delimited text: the wire format of the product zone.

Products are written as ``|``-delimited text without a header, so column order is what
readers rely on. Spark's CSV defaults apply otherwise: null is an empty field, empty text is
``""``, a field holding the delimiter, a quote or a line break is quoted with inner quotes
escaped as ``\\"``, leading and trailing spaces are dropped, decimals keep their scale and
timestamps are written to the millisecond with their zone offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_SEPARATOR = "|"


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = DEFAULT_SEPARATOR,
    mode: str = "overwrite",
    **options: str,
) -> None:
    """Write ``df`` as headerless delimited text, replacing ``path`` by default."""
    df.write.mode(mode).options(sep=sep, **options).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = DEFAULT_SEPARATOR,
    **options: str,
) -> DataFrame:
    """Read headerless delimited text back into typed columns.

    ``multiLine`` is on so that quoted fields spanning lines come back whole.
    """
    return (
        spark.read.schema(schema)
        .options(sep=sep, header="false", multiLine="true", mode="FAILFAST", **options)
        .csv(path)
    )


def to_delimited_lines(df: DataFrame, sep: str = DEFAULT_SEPARATOR, **options: str) -> DataFrame:
    """The text line that writing each row of ``df`` produces, as a ``line`` column.

    ``to_csv`` runs the same generator as the CSV writer, so the lines match the files
    byte for byte (without the line end).
    """
    opts = {"sep": sep, **options}
    cols = [F.col(f"`{name}`") for name in df.columns]
    return df.select(F.to_csv(F.struct(*cols), opts).alias("line"))
