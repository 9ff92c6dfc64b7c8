"""Consumer state across deliveries: the current individual table, its type-2 history,
and what changed between the last two listed deliveries.

The current table and the history are kept as state in the shared work folder and merged
delivery by delivery in pointer order. A ledger records which deliveries are merged, so
re-applying a delivery changes nothing and a stopped run resumes with the first delivery
not yet merged. Pending deliveries are merged in one pass: per key, the row of the latest
pending delivery wins, which is what applying them one after another gives.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.convert import convert_sql
from feedmart.functions.keys import consumer_key, household
from feedmart.operators.copies import fingerprint
from feedmart.operators.dictionary import INDIVIDUAL, Product
from feedmart.functions.sql import CONSUMER_KEY_SQL as _K
from feedmart.functions.sql import CONVERTED_TEXT_SQL as _TEXT
from feedmart.operators.reshape import measure_columns
from feedmart.operators.shape import CONSUMER_LINK, build_product, col, load_time, payload_column
from feedmart.operators.state import Ledger
from feedmart.session import ensure_checkpoint_dir, job_folder
from feedmart.sources.pointer import POINTER_SQL_CTES as _CTES
from feedmart.sources.pointer import pointer_lines
from feedmart.sources.tables import DELIVERY_COLUMN, FeedTables

def consumer_key_column() -> Column:
    """The normalised consumer key of a feed row."""
    return consumer_key(col(CONSUMER_LINK))


def _merged(ledger: Ledger) -> tuple[list[str], str | None]:
    merged, snapshot = [], None
    for e in ledger.entries():
        if e["kind"] == "merge":
            merged.extend(e["item"].split("\n"))
            snapshot = e["detail"]
    return merged, snapshot


def keyed_product_rows(tables: FeedTables, product: Product, deliveries: list[str], load_ts) -> DataFrame:
    """Product rows of ``deliveries`` keyed by the consumer key, with delivery and position."""
    rows = tables.feed.where(F.col(DELIVERY_COLUMN).isin(deliveries))
    built = build_product(
        rows,
        product,
        load_ts=load_ts,
        key=consumer_key_column(),
        extra=(F.col(DELIVERY_COLUMN), tables.listed_position().alias("_position")),
    )
    return built.where(F.col(product.key_column).isNotNull())


def merge_current(
    tables: FeedTables,
    product: Product,
    state_root: str,
    load_ts: datetime | None = None,
    deliveries: list[str] | None = None,
) -> DataFrame:
    """Upsert pending listed deliveries into the one-row-per-key table; return the table."""
    spark = tables.spark
    ledger = Ledger(spark, f"{state_root}/ledger")
    merged, snapshot = _merged(ledger)
    listed = list(deliveries if deliveries is not None else tables.pointer.listed)
    pending = [d for d in listed if d not in merged]
    if pending:
        ts = load_time(load_ts)
        fresh = keyed_product_rows(tables, product, pending, ts)
        key = product.key_column
        payload = [c for c in fresh.columns if c not in (key, "_position")]
        # Latest pending delivery per key wins; max_by combines map-side.
        latest = fresh.groupBy(key).agg(
            F.max_by(F.struct(*[col(c) for c in payload]), F.col("_position")).alias("_row")
        ).select(key, "_row.*")
        if snapshot is not None:
            kept = spark.read.parquet(snapshot).join(latest.select(key), key, "left_anti")
            latest = kept.unionByName(latest)
        seq = len([e for e in ledger.entries()]) + 1
        snapshot = f"{state_root}/snapshots/{seq:06d}"
        latest.write.mode("overwrite").parquet(snapshot)
        # One row for the whole merge: after a stop, either all of it counts or none.
        ledger.append(kind="merge", item="\n".join(pending), detail=snapshot, load_ts=ts)
    if snapshot is None:
        raise ValueError("No listed delivery to merge.")
    return spark.read.parquet(snapshot)


def merge_individual_current(
    spark: SparkSession, tables_dir: str, state_root: str | None = None, load_ts: datetime | None = None
) -> DataFrame:
    """The individual product as one current row per consumer, merged in pointer order."""
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(INDIVIDUAL)
    state_root = state_root or job_folder(spark, "merge_individual_current", tables_dir)
    return merge_current(tables, product, state_root, load_ts)


# Address columns of the individual product that a household row carries.
HOUSEHOLD_ADDRESS_COLUMNS = (
    "ADDR_LN_1", "ADDR_LN_2", "ST_NM", "ST_DIRCTN_CD", "ADDR_COMPRS_TXT", "CITY_NM", "ST_CD",
    "POSTL_CD", "POSTL_EXT_CD", "DLVRY_PNT_NUM",
)


def household_current(
    spark: SparkSession, tables_dir: str, state_root: str | None = None
) -> DataFrame:
    """One current row per household, rolled up from the current individual table.

    Households are address links trimmed and upper-cased, the unresolved sentinel left
    out. members: distinct consumers currently at the household; delivery_id: the latest
    listed delivery among them; the address columns come from that delivery's member with
    the smallest consumer key. Every aggregate combines map-side, so a very large
    household costs no more shuffle than a small one.
    """
    tables = FeedTables(spark, tables_dir)
    current = merge_individual_current(spark, tables_dir, state_root=state_root)
    key = "ACXIOM_INDIV_DTL_KEY"
    rows = current.select(
        household(F.col("ADDR_LNK_KEY")).alias("household"),
        key,
        DELIVERY_COLUMN,
        tables.listed_position().alias("_position"),
        F.struct(*[F.col(c) for c in HOUSEHOLD_ADDRESS_COLUMNS]).alias("_address"),
    ).where(F.col("household").isNotNull())
    # Latest delivery first, then the smallest key: the minimum of (-position, key).
    rank = F.struct((-F.col("_position")).alias("p"), F.col(key).alias("k"))
    per_household = rows.groupBy("household").agg(
        F.count(F.lit(1)).alias("members"),
        F.min_by(F.struct(F.col(DELIVERY_COLUMN), F.col("_address")), rank).alias("_pick"),
    )
    return per_household.select(
        "household",
        "members",
        F.col("_pick").getField(DELIVERY_COLUMN).alias(DELIVERY_COLUMN),
        *[F.col("_pick._address").getField(c).alias(c) for c in HOUSEHOLD_ADDRESS_COLUMNS],
    )


def first_listed_at(tables: FeedTables) -> Column:
    """written_at of the first pointer version listing a delivery, as a column expression."""
    firsts = (
        pointer_lines(tables.pointer_log)
        .groupBy("delivery_id")
        .agg(F.min("written_at").alias("at"))
        .collect()
    )
    pairs = []
    for r in firsts:
        pairs += [F.lit(r["delivery_id"]), F.lit(r["at"]).cast("timestamp")]
    if not pairs:
        return F.lit(None).cast("timestamp")
    return F.try_element_at(F.create_map(*pairs), F.col(DELIVERY_COLUMN))


def profile_sets(rows: DataFrame, key: str, profile: Column) -> DataFrame:
    """Per (key, delivery): a signature of the set of distinct profiles, and one profile.

    Distinct profiles are found by grouping, which combines map-side, and the set is
    summarised by its size and two order-independent 64-bit hash folds, so a key with
    many rows never has its profiles collected into one task. Two sets are taken as equal
    when their signatures are. Hashes skip nulls, so the signature also covers which
    fields are null.
    """
    distinct = rows.select(key, DELIVERY_COLUMN, profile.alias("_p")).distinct()
    nulls = F.concat(*[F.col("_p")[f].isNull().cast("string") for f in distinct.schema["_p"].dataType.names])
    h1 = F.xxhash64(F.col("_p"), nulls)
    h2 = F.xxhash64(F.lit("second"), F.col("_p"), nulls)
    return distinct.groupBy(key, DELIVERY_COLUMN).agg(
        F.struct(
            F.count(F.lit(1)).alias("n"), F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2")
        ).alias("_sig"),
        F.min("_p").alias("_p"),
    )


def individual_scd2_history(
    spark: SparkSession, tables_dir: str, state_root: str | None = None
) -> DataFrame:
    """Type-2 history of each consumer's individual profile across listed deliveries.

    A version starts at a key's first delivery and wherever the set of distinct profiles
    the key has in a delivery differs from its set in the previous delivery holding it.
    Merging a delivery closes the key's open version when a new one starts.
    """
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(INDIVIDUAL)
    state_root = state_root or job_folder(spark, "individual_scd2_history", tables_dir)
    ledger = Ledger(spark, f"{state_root}/ledger")
    merged, snapshot = _merged(ledger)
    pending = [d for d in tables.pointer.listed if d not in merged]
    key = product.key_column
    if pending:
        rows = tables.feed.where(F.col(DELIVERY_COLUMN).isin(pending)).select(
            consumer_key_column().alias(key), F.col(DELIVERY_COLUMN), *[payload_column(f) for f in product.fields]
        ).where(F.col(key).isNotNull())
        profile = F.struct(*[col(f.target) for f in product.fields])
        sets = profile_sets(rows, key, profile)
        candidates = sets.select(
            key,
            DELIVERY_COLUMN,
            tables.listed_position().alias("_position"),
            first_listed_at(tables).alias("valid_from"),
            "_sig",
            "_p",
            F.lit(False).alias("_old"),
        )
        closed = None
        if snapshot is not None:
            history = spark.read.parquet(snapshot)
            closed = history.where(F.col("CURR_RCD_IND") == F.lit("N"))
            open_ = history.where(F.col("CURR_RCD_IND") == F.lit("Y")).select(
                key, DELIVERY_COLUMN, "_position", "valid_from", "_sig", "_p", F.lit(True).alias("_old")
            )
            candidates = open_.unionByName(candidates)
        w = Window.partitionBy(key).orderBy("_position")
        starts = candidates.withColumn("_prev", F.lag("_sig").over(w)).where(
            F.col("_old") | F.col("_prev").isNull() | (F.col("_sig") != F.col("_prev"))
        )
        versions = starts.select(
            key,
            DELIVERY_COLUMN,
            "_position",
            "valid_from",
            F.lead("valid_from").over(w).alias("valid_to"),
            F.when(F.lead("_position").over(w).isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("CURR_RCD_IND"),
            "_sig",
            "_p",
        )
        new_history = versions if closed is None else closed.unionByName(versions)
        seq = len(ledger.entries()) + 1
        snapshot = f"{state_root}/snapshots/{seq:06d}"
        new_history.write.mode("overwrite").parquet(snapshot)
        ledger.append(kind="merge", item="\n".join(pending), detail=snapshot)
    if snapshot is None:
        raise ValueError("No listed delivery to merge.")
    history = spark.read.parquet(snapshot)
    return history.select(
        key,
        DELIVERY_COLUMN,
        "valid_from",
        "valid_to",
        "CURR_RCD_IND",
        *[F.col("_p")[f.target].alias(f.target) for f in product.fields],
    )


def _compared_keys(rows: DataFrame, old: str, new: str, values: list[Column]) -> DataFrame:
    """Consumers with one distinct set of ``values`` in each of two deliveries.

    Columns: ``_key``, whether the two sets differ (``_differs``), and the id of one row of
    each (``_row_old``, ``_row_new``). Only keys, ids and fingerprints are shuffled, combined
    map-side.
    """
    marked = rows.select("_key", "_row", F.col(DELIVERY_COLUMN), *fingerprint(values))
    measures = []
    for side, delivery in (("old", old), ("new", new)):
        for name in ("_fp1", "_fp2", "_row"):
            value = F.when(F.col(DELIVERY_COLUMN) == F.lit(delivery), F.col(name))
            measures += [F.min(value).alias(f"{name}_{side}"), F.max(value).alias(f"{name}_{side}_max")]
    one_each = [F.col(f"{fp}_{side}") == F.col(f"{fp}_{side}_max") for fp in ("_fp1", "_fp2") for side in ("old", "new")]
    differs = (F.col("_fp1_old") != F.col("_fp1_new")) | (F.col("_fp2_old") != F.col("_fp2_new"))
    found = marked.groupBy("_key").agg(*measures).where(reduce(and_, one_each))
    return found.select("_key", differs.alias("_differs"), "_row_old", "_row_new")


def _keyed_rows(tables: FeedTables, deliveries: tuple[str, str]) -> DataFrame:
    """Raw rows of ``deliveries`` that have a consumer key, with ``_key`` and a row id, ``_row``."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = tables.feed.where(F.col(DELIVERY_COLUMN).isin(*deliveries))
    return rows.select("*", consumer_key_column().alias("_key"), place.alias("_row")).where(F.col("_key").isNotNull())


def _row_pairs(rows: DataFrame, keys: DataFrame, deliveries: tuple[str, str], columns: list[Column]) -> DataFrame:
    """``columns`` of the old and the new row of each of ``keys``, as structs ``_old`` and ``_new``.

    Rows are picked by key and id, so copies of a row, however many, never meet in one task.
    """
    sides = []
    for side, delivery in zip(("old", "new"), deliveries):
        picked = keys.select("_key", F.col(f"_row_{side}").alias("_row"))
        given = rows.where(F.col(DELIVERY_COLUMN) == F.lit(delivery)).select(
            "_key", "_row", F.struct(*columns).alias(f"_{side}")
        )
        sides.append(given.join(picked, ["_key", "_row"], "left_semi").drop("_row"))
    return sides[0].join(sides[1], "_key")


def individual_changes_between_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column by column, how individual profiles changed from the previous to the last delivery.

    Only the rows of consumers whose profile changed are brought together.
    """
    tables = FeedTables(spark, tables_dir)
    product = tables.dictionary.get(INDIVIDUAL)
    deliveries = tables.pointer.previous_and_last
    rows = _keyed_rows(tables, deliveries)
    profile = [payload_column(f) for f in product.fields]
    changed = _compared_keys(rows, *deliveries, profile).where("_differs")
    pair = _row_pairs(rows, changed, deliveries, profile)
    entries = [
        F.struct(
            F.lit(f.target).alias("target_column"),
            F.col("_old")[f.target].cast("string").alias("old_value"),
            F.col("_new")[f.target].cast("string").alias("new_value"),
            (~F.col("_old")[f.target].eqNullSafe(F.col("_new")[f.target])).alias("_changed"),
        )
        for f in product.fields
    ]
    long = pair.select(
        F.col("_key").alias("consumer_key"), F.inline(F.filter(F.array(*entries), lambda s: s["_changed"]))
    )
    return long.select("consumer_key", "target_column", "old_value", "new_value")


def attribute_churn_between_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product column: consumers compared between the last two deliveries, and changed.

    Consumers whose raw row stayed the same are only counted; the others' rows are compared
    column by column.
    """
    tables = FeedTables(spark, tables_dir)
    deliveries = tables.pointer.previous_and_last
    raw_columns = [c for c in tables.feed.columns if c != DELIVERY_COLUMN]
    rows = _keyed_rows(tables, deliveries)
    # Written once each: the keys are read for their count and twice for their rows, the pairs
    # by every aggregation pass.
    ensure_checkpoint_dir(spark)
    keys = _compared_keys(rows, *deliveries, [col(c) for c in raw_columns]).checkpoint()
    compared = keys.count()
    pair = _row_pairs(rows, keys.where("_differs"), deliveries, [col(c) for c in raw_columns])
    flat = pair.select(
        *[F.col("_old")[c].alias(f"o{i}") for i, c in enumerate(raw_columns)],
        *[F.col("_new")[c].alias(f"n{i}") for i, c in enumerate(raw_columns)],
    ).checkpoint()
    index = {c: i for i, c in enumerate(raw_columns)}
    items = []
    for p in tables.dictionary:
        for f in p.fields:
            o = convert_sql(f"o{index[f.source]}", f.type)
            n = convert_sql(f"n{index[f.source]}", f.type)
            items.append(([p.table, f.target], [f"count(CASE WHEN NOT ({o} <=> {n}) THEN 1 END)"]))
    long = measure_columns(flat, ["product_table", "target_column"], items, ["changed"])
    return long.select("product_table", "target_column", F.lit(compared).cast("bigint").alias("compared"), "changed")


# Cross-check SQL (DuckDB, tables as views under their names) of the diffs above.

_LAST_TWO_SQL = """_n AS (SELECT max(position) AS n FROM listed),
old_d AS (SELECT delivery_id FROM listed WHERE position = (SELECT n - 1 FROM _n)),
new_d AS (SELECT delivery_id FROM listed WHERE position = (SELECT n FROM _n))"""

ATTRIBUTE_CHURN_BETWEEN_DELIVERIES_SQL = f"""WITH {_CTES}, {_LAST_TWO_SQL},
d AS (SELECT DISTINCT * FROM consumer_feed
      WHERE delivery_id IN (SELECT delivery_id FROM old_d UNION ALL SELECT delivery_id FROM new_d)),
k AS (SELECT {_K} AS _k, * FROM d),
one AS (SELECT delivery_id, _k FROM k WHERE _k IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1),
both_keys AS (SELECT _k FROM one GROUP BY 1 HAVING count(*) = 2),
r AS (SELECT k.* FROM k JOIN one USING (delivery_id, _k) WHERE _k IN (SELECT _k FROM both_keys)),
u AS (FROM r UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (delivery_id, _k))))),
v AS (SELECT u._k, u.delivery_id, f.product_table, f.target_column, {_TEXT} AS value
      FROM u JOIN (SELECT DISTINCT * FROM product_fields) f USING (source_column)),
o AS (SELECT * FROM v WHERE delivery_id = (SELECT delivery_id FROM old_d)),
w AS (SELECT * FROM v WHERE delivery_id = (SELECT delivery_id FROM new_d))
SELECT o.product_table, o.target_column, count(*) AS compared,
       count(*) FILTER (WHERE o.value IS DISTINCT FROM w.value) AS changed
FROM o JOIN w USING (_k, product_table, target_column)
GROUP BY 1, 2"""

INDIVIDUAL_CHANGES_BETWEEN_DELIVERIES_SQL = f"""WITH {_CTES}, {_LAST_TWO_SQL},
r AS (SELECT {_K} AS _k, row_number() OVER () AS _row, * FROM consumer_feed
      WHERE delivery_id IN (SELECT delivery_id FROM old_d UNION ALL SELECT delivery_id FROM new_d)),
u AS (FROM r UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE (delivery_id, _k, _row))))),
v AS (SELECT u._k, u._row, u.delivery_id, f.position, f.target_column, {_TEXT} AS value
      FROM u JOIN (SELECT * FROM product_fields WHERE product_table = 'ACXIOM_INDIV_DTL') f USING (source_column)
      WHERE u._k IS NOT NULL),
p AS (SELECT _k, _row, delivery_id, list(value ORDER BY position) AS profile,
             list(target_column ORDER BY position) AS names
      FROM v GROUP BY 1, 2, 3),
one AS (SELECT _k, delivery_id, min(profile) AS profile, min(names) AS names FROM p
        GROUP BY 1, 2 HAVING count(DISTINCT profile) = 1),
o AS (SELECT * FROM one WHERE delivery_id = (SELECT delivery_id FROM old_d)),
w AS (SELECT * FROM one WHERE delivery_id = (SELECT delivery_id FROM new_d)),
x AS (SELECT o._k, unnest(o.names) AS target_column, unnest(o.profile) AS old_value, unnest(w.profile) AS new_value
      FROM o JOIN w USING (_k))
SELECT _k AS consumer_key, target_column, old_value, new_value FROM x
WHERE old_value IS DISTINCT FROM new_value"""
