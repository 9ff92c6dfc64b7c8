"""Shaping a product: header columns plus the converted, renamed payload, in one select.

One ``select`` builds a whole product, so Catalyst collapses it into a single projection
over a scan that reads only the columns the product maps. One row in gives one row out:
there is no filter, shuffle or Python evaluation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedmart.functions.convert import convert, is_lost
from feedmart.operators.dictionary import Field, Product

# Provenance constant written to CHNL_CD and CHNL_SRC_CD.
CHANNEL = "ACXIOM"
# The feed's two link columns.
CONSUMER_LINK = "INPUT_ABILITEC_CONSUMER_LINK_16BYTE"
ADDRESS_LINK = "INPUT_ABILITEC_ADDRESS_LINK_16BYTE"
# Header columns after the product key, in output order.
HEADER_COLUMNS = ("CRET_TS", "CHNL_CD", "CHNL_SRC_CD", "ADDR_LNK_KEY", "HSHLD_LNK_KEY", "CURR_RCD_IND")


def col(name: str) -> Column:
    """A column by name; backticks keep names with spaces or dots intact."""
    return F.col(f"`{name}`")


def load_time(value: datetime | None = None) -> datetime:
    """The load time of a run: ``value`` or now, as an aware UTC datetime.

    A naive ``value`` is read as local time, the convention PySpark uses for timestamps
    it returns from ``collect``.
    """
    if value is None:
        return datetime.now(timezone.utc)
    return value.astimezone(timezone.utc)


def load_ts_column(load_ts: datetime | Column | None) -> Column:
    """The load-time column. A fixed value keeps recomputed rows identical to written ones."""
    if isinstance(load_ts, Column):
        return load_ts
    if load_ts is None:
        return F.current_timestamp()
    return F.lit(load_time(load_ts)).cast("timestamp")


def header_columns(
    product: Product,
    load_ts: datetime | Column | None = None,
    key: Column | None = None,
    channel: str = CHANNEL,
    consumer_link: str = CONSUMER_LINK,
    address_link: str = ADDRESS_LINK,
    household_link: str | None = None,
) -> list[Column]:
    """The seven header columns: key, load time, channel tags, link keys, current flag."""
    key_col = key if key is not None else col(consumer_link).cast("string")
    return [
        key_col.alias(product.key_column),
        load_ts_column(load_ts).alias("CRET_TS"),
        F.lit(channel).alias("CHNL_CD"),
        F.lit(channel).alias("CHNL_SRC_CD"),
        col(address_link).cast("string").alias("ADDR_LNK_KEY"),
        col(household_link or address_link).cast("string").alias("HSHLD_LNK_KEY"),
        F.lit("Y").alias("CURR_RCD_IND"),
    ]


def product_schema(product: Product) -> StructType:
    """The typed schema of a product's rows: header columns, then the dictionary's fields."""
    header = [
        StructField(product.key_column, StringType()),
        StructField("CRET_TS", TimestampType()),
        *[StructField(c, StringType()) for c in HEADER_COLUMNS[1:]],
    ]
    return StructType(header + [StructField(f.target, _parse_type(f.type)) for f in product.fields])


def _parse_type(target_type: str):
    return {
        "string": StringType(),
        "timestamp": TimestampType(),
        "tinyint": ByteType(),
        "smallint": ShortType(),
        "int": IntegerType(),
    }.get(target_type) or DecimalType(*[int(x) for x in target_type[len("decimal("):-1].split(",")])


def payload_column(f: Field) -> Column:
    return convert(col(f.source), f.type).alias(f.target)


def payload_columns(product: Product) -> list[Column]:
    """Each field's source converted to its type and named as its target.

    A source that feeds two targets simply appears twice; nothing is keyed by source.
    """
    return [payload_column(f) for f in product.fields]


def build_product(
    df: DataFrame,
    product: Product,
    load_ts: datetime | Column | None = None,
    key: Column | None = None,
    extra: tuple[Column, ...] = (),
    **header_options,
) -> DataFrame:
    """The product rows of ``df``: one select of header, payload and ``extra`` columns."""
    return df.select(
        *header_columns(product, load_ts, key=key, **header_options),
        *payload_columns(product),
        *extra,
    )


def missing_sources(df: DataFrame, product: Product, links: tuple[str, ...] = (CONSUMER_LINK, ADDRESS_LINK)) -> list[str]:
    """Mapped source columns (and link columns) that ``df`` lacks, compared without case."""
    present = {c.lower() for c in df.columns}
    wanted = list(dict.fromkeys([*links, *product.sources]))
    return [c for c in wanted if c.lower() not in present]


def require_sources(df: DataFrame, product: Product, links: tuple[str, ...] = (CONSUMER_LINK, ADDRESS_LINK)) -> None:
    missing = missing_sources(df, product, links)
    if missing:
        shown = ", ".join(missing[:10]) + (" ..." if len(missing) > 10 else "")
        raise ValueError(
            f"The delivery lacks {len(missing)} column(s) that {product.table} maps: {shown}"
        )


def loss_counts(df: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """One row: per field, ``n<i>`` non-null inputs and ``l<i>`` values lost by conversion."""
    aggs = []
    for i, f in enumerate(fields):
        src = col(f.source)
        aggs.append(F.count(src).alias(f"n{i}"))
        aggs.append(F.count(F.when(is_lost(src, f.type), F.lit(1))).alias(f"l{i}"))
    return df.agg(*aggs)


def first_lossy_field(df: DataFrame, product: Product) -> tuple[Field, int] | None:
    """The first field whose conversion loses a delivered value, with its loss count."""
    fields = tuple(f for f in product.fields if f.type != "string")
    if not fields:
        return None
    row = loss_counts(df, fields).first()
    for i, f in enumerate(fields):
        if row[f"l{i}"]:
            return f, row[f"l{i}"]
    return None


# The header steps one at a time, for callers that shape their own tables. ``build_product``
# does all of them in its single select.


def with_load_timestamp(df: DataFrame, load_ts: datetime | Column | None = None) -> DataFrame:
    """Stamp every row with one load time, ``CRET_TS``."""
    return df.withColumn("CRET_TS", load_ts_column(load_ts))


def with_channel_tags(df: DataFrame, channel: str = CHANNEL) -> DataFrame:
    """Add the constant provenance columns ``CHNL_CD`` and ``CHNL_SRC_CD``."""
    return df.withColumns({"CHNL_CD": F.lit(channel), "CHNL_SRC_CD": F.lit(channel)})


def with_link_keys(df: DataFrame, address_link: str = ADDRESS_LINK, household_link: str | None = None) -> DataFrame:
    """Copy the address link to ``ADDR_LNK_KEY`` and the household link to ``HSHLD_LNK_KEY``.

    The feed has no separate household link, so by default both come from the address link.
    """
    return df.withColumns(
        {
            "ADDR_LNK_KEY": col(address_link).cast("string"),
            "HSHLD_LNK_KEY": col(household_link or address_link).cast("string"),
        }
    )


def with_current_flag(df: DataFrame) -> DataFrame:
    """Mark every row as the current record, ``CURR_RCD_IND = 'Y'``."""
    return df.withColumn("CURR_RCD_IND", F.lit("Y"))


def with_product_key(df: DataFrame, product: Product, consumer_link: str = CONSUMER_LINK) -> DataFrame:
    """Copy the consumer link to the product's key column, unchanged."""
    return df.withColumn(product.key_column, col(consumer_link).cast("string"))


def project_fields(df: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Keep the fields' source columns, converted, in field order, under their source names.

    A source listed twice appears twice; :func:`rename_by_position` then names each copy.
    """
    return df.select(*[convert(col(f.source), f.type) for f in fields])


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename all columns by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)
