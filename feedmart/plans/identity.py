"""Who is who across deliveries: repeated links, likely duplicate people, households,
moves and each consumer's delivery history.

A consumer key is the consumer link trimmed and upper-cased; a household is the address
link treated alike, minus the vendor's "unresolved" sentinel, which holds a large share of
rows and would otherwise form one giant household.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.convert import quote
from feedmart.functions.keys import consumer_key, household
from feedmart.operators.components import bipartite_components
from feedmart.functions.sql import CONSUMER_KEY_SQL as _K
from feedmart.functions.sql import HOUSEHOLD_SQL as _HH
from feedmart.operators.shape import ADDRESS_LINK, CONSUMER_LINK, col
from feedmart.operators.spelling import close_pairs
from feedmart.operators.state import Ledger
from feedmart.session import ensure_checkpoint_dir, job_folder
from feedmart.sources.pointer import POINTER_SQL_CTES as _CTES
from feedmart.sources.tables import DELIVERY_COLUMN, FeedTables

FIRST_NAME_COLUMN = "INPUT_FIRST_NAME_3131"
LAST_NAME_COLUMN = "INPUT_LAST_NAME_3131"
BIRTH_YEAR_COLUMN = "IBE8623_01"


def duplicate_consumer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers held by more than one row of the current delivery.

    ``distinct_rows`` tells exact copies (1) from conflicting records (> 1). Rows are compared by
    two 64-bit hashes of all their columns, so only a few bytes of each row leave its task.
    """
    rows = FeedTables(spark, tables_dir).current_rows()
    # Hashes skip nulls, so which columns are null is hashed too.
    values = ", ".join([*map(quote, rows.columns), *[f"{quote(name)} IS NULL" for name in rows.columns]])
    marked = rows.select(
        consumer_key(col(CONSUMER_LINK)).alias("consumer_key"),
        col(CONSUMER_LINK).alias("raw_link"),
        F.expr(f"xxhash64({values})").alias("one"),
        F.expr(f"xxhash64('copy', {values})").alias("other"),
    )
    different = marked.where("consumer_key IS NOT NULL").groupBy("consumer_key", "raw_link", "one", "other").agg(F.count(F.lit(1)).alias("n"))
    return (
        different.groupBy("consumer_key")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.countDistinct("raw_link").alias("raw_links"))
        .where("rows > 1")
    )


def possible_duplicate_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People delivered under several consumer links: same name, household and birth year."""
    rows = FeedTables(spark, tables_dir).listed_rows()

    def part(name: str):
        return F.when(F.trim(col(name)) != F.lit(""), F.upper(F.trim(col(name))))

    ident = rows.select(
        part(FIRST_NAME_COLUMN).alias("first_name"),
        part(LAST_NAME_COLUMN).alias("last_name"),
        household(col(ADDRESS_LINK)).alias("household"),
        F.when(F.trim(col(BIRTH_YEAR_COLUMN)) != F.lit(""), F.trim(col(BIRTH_YEAR_COLUMN))).alias("birth_year"),
        consumer_key(col(CONSUMER_LINK)).alias("key"),
    ).dropna()
    identity = ["first_name", "last_name", "household", "birth_year"]
    per_key = ident.groupBy(*identity, "key").agg(F.count(F.lit(1)).alias("n"))
    per_identity = per_key.groupBy(*identity).agg(
        F.count(F.lit(1)).alias("consumer_keys"), F.sum("n").cast("bigint").alias("rows")
    )
    return per_identity.where(F.col("consumer_keys") >= 2)


# Spellings of a person's name in one household differ by at most so many characters.
NAME_EDITS = 3


def _people(rows: DataFrame) -> DataFrame:
    """Consumer key, and household, birth year and full name where a row has them all."""

    def part(name: str):
        return F.when(F.trim(col(name)) != F.lit(""), F.upper(F.trim(col(name))))

    born = F.trim(col(BIRTH_YEAR_COLUMN))
    return rows.select(
        consumer_key(col(CONSUMER_LINK)).alias("consumer_key"),
        household(col(ADDRESS_LINK)).alias("household"),
        F.when(~born.isin("", "0000"), born).alias("birth_year"),
        F.concat(part(FIRST_NAME_COLUMN), F.lit(" "), part(LAST_NAME_COLUMN)).alias("name"),
    ).where(F.col("consumer_key").isNotNull())


def person_links(people: DataFrame, edits: int = NAME_EDITS) -> DataFrame:
    """Give the consumer keys of one person the smallest of them as ``person_id``.

    Keys belong together if they share a household and a birth year under names at most ``edits``
    characters apart, directly or through other keys. Rows without all of these match nothing.
    """
    ensure_checkpoint_dir(people.sparkSession)
    people = people.distinct().checkpoint()
    spelled = ["household", "birth_year", "name"]
    known = people.dropna(subset=spelled)
    identity = F.concat_ws("\n", *spelled)
    # One key stands for all that share a spelling, so that large groups of copies stay small.
    spellings = known.groupBy(*spelled).agg(F.min("consumer_key").alias("key")).withColumn("id", identity)
    spellings = spellings.withColumnRenamed("name", "text").checkpoint()
    pairs = close_pairs(spellings, ["household", "birth_year"], edits)
    pair = F.concat_ws("\n\n", "one", "other")
    links = [known.select(F.col("consumer_key").alias("member"), identity.alias("group"))]
    for side in ("one", "other"):
        keys = spellings.select(F.col("id").alias(side), F.col("key").alias("member"))
        links.append(pairs.join(keys, side).select("member", pair.alias("group")))
    labels = bipartite_components(people.select(F.col("consumer_key").alias("member")), links[0].union(links[1]).union(links[2]))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("links"))
    return labels.join(sizes, "component").select(
        F.col("member").alias("consumer_key"), F.col("component").alias("person_id"), "links"
    )


def resolve_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One id for each person across consumer links and listed deliveries, despite misspelled names."""
    return person_links(_people(FeedTables(spark, tables_dir).listed_rows()))


def household_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers grouped into clusters connected by shared households, all listed deliveries."""
    rows = FeedTables(spark, tables_dir).listed_rows().select(
        consumer_key(col(CONSUMER_LINK)).alias("member"),
        household(col(ADDRESS_LINK)).alias("group"),
    ).where(F.col("member").isNotNull())
    members = rows.select("member").distinct()
    edges = rows.where(F.col("group").isNotNull())
    labels = bipartite_components(members, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), "component").select(
        F.col("member").alias("consumer_key"), "component", "component_size"
    )


def address_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers whose household changed between consecutive listed deliveries holding them."""
    tables = FeedTables(spark, tables_dir)
    rows = tables.listed_rows().select(
        consumer_key(col(CONSUMER_LINK)).alias("consumer_key"),
        household(col(ADDRESS_LINK)).alias("household"),
        tables.listed_position().alias("position"),
    ).where(F.col("consumer_key").isNotNull())
    per_delivery = rows.groupBy("consumer_key", "position").agg(
        F.countDistinct("household").alias("n"), F.max("household").alias("household")
    ).where(F.col("n") == 1)
    w = Window.partitionBy("consumer_key").orderBy("position")
    paired = per_delivery.select(
        "consumer_key",
        F.lag("position").over(w).alias("from_position"),
        F.col("position").alias("to_position"),
        F.lag("household").over(w).alias("old_household"),
        F.col("household").alias("new_household"),
    )
    moved = paired.where(
        F.col("from_position").isNotNull() & (F.col("old_household") != F.col("new_household"))
    )
    return moved.select(
        "consumer_key",
        tables.listed_name(F.col("from_position")).alias("from_delivery"),
        tables.listed_name(F.col("to_position")).alias("to_delivery"),
        "old_household",
        "new_household",
    )


def consumer_delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer: first and last listed delivery holding it, how many, rows, link variants."""
    tables = FeedTables(spark, tables_dir)
    rows = tables.listed_rows().select(
        consumer_key(col(CONSUMER_LINK)).alias("consumer_key"),
        col(CONSUMER_LINK).alias("raw_link"),
        tables.listed_position().alias("position"),
    ).where(F.col("consumer_key").isNotNull())
    # Combine map-side to (key, delivery, raw link) first; the per-key sets stay tiny.
    fine = rows.groupBy("consumer_key", "position", "raw_link").agg(F.count(F.lit(1)).alias("n"))
    per_key = fine.groupBy("consumer_key").agg(
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.countDistinct("position").alias("deliveries"),
        F.sum("n").cast("bigint").alias("rows"),
        F.countDistinct("raw_link").alias("link_variants"),
    )
    return per_key.select(
        "consumer_key",
        tables.listed_name(F.col("first_position")).alias("first_delivery"),
        tables.listed_name(F.col("last_position")).alias("last_delivery"),
        "deliveries",
        "rows",
        "link_variants",
    )


def new_consumers_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed delivery: rows, consumers, and how many of them are new or returning."""
    tables = FeedTables(spark, tables_dir)
    positioned = tables.listed_rows().select(
        consumer_key(col(CONSUMER_LINK)).alias("key"), tables.listed_position().alias("position")
    )
    row_counts = positioned.groupBy("position").agg(F.count(F.lit(1)).alias("rows"))
    per_key = (
        positioned.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )
    appearances = per_key.select(
        F.explode("positions").alias("position"),
        F.array_min("positions").alias("first_position"),
    )
    consumer_counts = appearances.groupBy("position").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count(F.when(F.col("position") == F.col("first_position"), F.lit(1))).alias("new_consumers"),
    )
    listed = spark.range(1, len(tables.pointer.listed) + 1).select(F.col("id").cast("int").alias("position"))
    out = listed.join(row_counts, "position", "left").join(consumer_counts, "position", "left")
    return out.select(
        tables.listed_name(F.col("position")).alias("delivery_id"),
        "position",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("consumers", F.lit(0)).cast("bigint").alias("consumers"),
        F.coalesce("new_consumers", F.lit(0)).cast("bigint").alias("new_consumers"),
        (F.coalesce("consumers", F.lit(0)) - F.coalesce("new_consumers", F.lit(0)))
        .cast("bigint")
        .alias("returning_consumers"),
    )


# Size of a delivery's consumer summary, as a power of two: counts below it are exact, larger
# ones are off by about 0.8%.
SUMMARY_BITS = 14


def summarise_consumers(tables: FeedTables, root: str) -> DataFrame:
    """A mergeable summary of each listed delivery's consumers: ``delivery_id`` and ``consumers``.

    Summaries are kept under ``root`` once a delivery has rows, and only deliveries without one are
    read. Delivered rows don't change; a correction is a delivery of its own.
    """
    spark, listed = tables.spark, tables.pointer.listed
    ledger = Ledger(spark, f"{root}/ledger")
    kept = {entry["item"]: entry["detail"] for entry in ledger.entries()}
    new = [delivery for delivery in listed if delivery not in kept]
    if new:
        rows = tables.feed.where(F.col(DELIVERY_COLUMN).isin(new))
        keys = rows.select(DELIVERY_COLUMN, consumer_key(col(CONSUMER_LINK)).alias("key"))
        folder = f"{root}/summaries/{uuid.uuid4().hex}"
        keys.groupBy(DELIVERY_COLUMN).agg(F.theta_sketch_agg("key", SUMMARY_BITS).alias("consumers")).write.parquet(folder)
        for row in spark.read.parquet(folder).select(DELIVERY_COLUMN).collect():
            ledger.append(kind="summary", item=row[0], detail=folder)
            kept[row[0]] = folder
    folders = sorted({kept[delivery] for delivery in listed if delivery in kept})
    schema = f"{DELIVERY_COLUMN} string, consumers binary"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).where(F.col(DELIVERY_COLUMN).isin(list(listed)))


def delivery_overlap(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Consumers that each set of two or more listed deliveries has in common, and in all.

    Sets grow by one later delivery at a time. Both counts are estimates, exact for small sets.
    """
    tables = FeedTables(spark, tables_dir)
    summaries = summarise_consumers(tables, root or job_folder(spark, "delivery_overlap", tables_dir))
    listed = tables.pointer.listed
    places = spark.createDataFrame(list(enumerate(listed, 1)), f"last int, {DELIVERY_COLUMN} string")
    # A delivery without rows has no summary: it adds no consumer, and no set with it has common ones.
    single = places.join(summaries, DELIVERY_COLUMN, "left").select(
        "last", F.array(DELIVERY_COLUMN).alias("deliveries"), F.col("consumers").alias("any"), F.col("consumers").alias("all")
    )
    ensure_checkpoint_dir(spark)
    single = single.checkpoint()
    added = single.select(F.col("last").alias("next"), F.col("deliveries").alias("delivery"), F.col("all").alias("consumers"))
    grown, sets = single, []
    for _ in listed[1:]:
        later = F.explode(F.expr(f"if(last < {len(listed)}, sequence(last + 1, {len(listed)}), array())")).alias("next")
        grown = grown.select("*", later).join(added, "next").select(
            F.col("next").alias("last"),
            F.concat("deliveries", "delivery").alias("deliveries"),
            F.coalesce(F.theta_union("any", "consumers", SUMMARY_BITS), "any", "consumers").alias("any"),
            F.theta_intersection("all", "consumers").alias("all"),
        )
        sets.append(grown)
    if not sets:
        sets = [single.limit(0)]
    every = reduce(DataFrame.union, sets)
    return every.select(
        F.array_join("deliveries", ",").alias("deliveries"),
        F.size("deliveries").alias("size"),
        F.coalesce(F.theta_sketch_estimate("all"), F.lit(0)).alias("in_all"),
        F.coalesce(F.theta_sketch_estimate("any"), F.lit(0)).alias("in_any"),
    )


# Cross-check SQL (DuckDB, tables as views under their names) of the reports above.

DUPLICATE_CONSUMER_LINKS_SQL = f"""WITH {_CTES},
d AS (SELECT {_K} AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM cur) GROUP BY 1),
r AS (SELECT {_K} AS k, count(*) AS rows, count(DISTINCT INPUT_ABILITEC_CONSUMER_LINK_16BYTE) AS raw_links
      FROM cur GROUP BY 1)
SELECT r.k AS consumer_key, r.rows, d.distinct_rows, r.raw_links
FROM r JOIN d USING (k) WHERE r.k IS NOT NULL AND r.rows > 1"""

POSSIBLE_DUPLICATE_IDENTITIES_SQL = f"""WITH {_CTES},
i AS (
    SELECT nullif(upper(trim(INPUT_FIRST_NAME_3131)), '') AS first_name,
           nullif(upper(trim(INPUT_LAST_NAME_3131)), '') AS last_name,
           {_HH} AS household, nullif(trim(IBE8623_01), '') AS birth_year, {_K} AS k
    FROM consumer_feed WHERE delivery_id IN (SELECT delivery_id FROM listed)
)
SELECT first_name, last_name, household, birth_year, count(DISTINCT k) AS consumer_keys, count(*) AS rows
FROM i
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND household IS NOT NULL
  AND birth_year IS NOT NULL AND k IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT k) >= 2"""

CONSUMER_DELIVERY_HISTORY_SQL = f"""WITH {_CTES},
r AS (SELECT {_K} AS k, INPUT_ABILITEC_CONSUMER_LINK_16BYTE AS raw, l.position, l.delivery_id
      FROM consumer_feed JOIN listed l USING (delivery_id))
SELECT k AS consumer_key, arg_min(delivery_id, position) AS first_delivery,
       arg_max(delivery_id, position) AS last_delivery, count(DISTINCT position) AS deliveries,
       count(*) AS rows, count(DISTINCT raw) AS link_variants
FROM r WHERE k IS NOT NULL GROUP BY 1"""

NEW_CONSUMERS_PER_DELIVERY_SQL = f"""WITH {_CTES},
r AS (SELECT {_K} AS k, l.position FROM consumer_feed JOIN listed l USING (delivery_id)),
fp AS (SELECT k, min(position) AS fp FROM r WHERE k IS NOT NULL GROUP BY 1),
c AS (SELECT r.position, count(DISTINCT r.k) AS consumers,
             count(DISTINCT CASE WHEN fp.fp = r.position THEN r.k END) AS new_consumers
      FROM r JOIN fp USING (k) GROUP BY 1),
n AS (SELECT position, count(*) AS rows FROM r GROUP BY 1)
SELECT l.delivery_id, l.position, coalesce(n.rows, 0) AS rows, coalesce(c.consumers, 0) AS consumers,
       coalesce(c.new_consumers, 0) AS new_consumers,
       coalesce(c.consumers, 0) - coalesce(c.new_consumers, 0) AS returning_consumers
FROM listed l LEFT JOIN n USING (position) LEFT JOIN c USING (position)"""

ADDRESS_MOVES_SQL = f"""WITH {_CTES},
r AS (SELECT {_K} AS k, {_HH} AS hh, l.position FROM consumer_feed JOIN listed l USING (delivery_id)),
p AS (SELECT k, position, max(hh) AS hh FROM r WHERE k IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT hh) = 1),
s AS (SELECT k, lag(position) OVER w AS fp, position AS tp, lag(hh) OVER w AS old_hh, hh AS new_hh
      FROM p WINDOW w AS (PARTITION BY k ORDER BY position))
SELECT s.k AS consumer_key, a.delivery_id AS from_delivery, b.delivery_id AS to_delivery,
       old_hh AS old_household, new_hh AS new_household
FROM s JOIN listed a ON a.position = s.fp JOIN listed b ON b.position = s.tp
WHERE old_hh <> new_hh"""

DELIVERY_OVERLAP_SQL = f"""WITH RECURSIVE {_CTES},
k AS (SELECT DISTINCT {_K} AS k, position FROM consumer_feed JOIN listed USING (delivery_id)),
s(last, names, places) AS (
    SELECT position, delivery_id, [position] FROM listed
    UNION ALL
    SELECT l.position, s.names || ',' || l.delivery_id, list_append(s.places, l.position) FROM s JOIN listed l ON l.position > s.last
),
c AS (SELECT names, len(places) AS size, k, count(*) AS n FROM s JOIN k ON list_contains(s.places, k.position) AND k IS NOT NULL GROUP BY ALL)
SELECT s.names AS deliveries, CAST(len(s.places) AS INTEGER) AS size,
       count(*) FILTER (WHERE c.n = len(s.places)) AS in_all, count(c.k) AS in_any
FROM s LEFT JOIN c ON c.names = s.names WHERE len(s.places) > 1 GROUP BY ALL"""
