"""Models and releases for analysts: purchase propensity, area segments, anonymous profiles.

All of them start from one row per consumer or household of the current delivery, reduced
map-side, so a consumer or an address with very many rows is no burden to one task.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.keys import consumer_key, household, normalise_state
from feedmart.operators.dictionary import INTERESTS, POPULATION, PURCHASES
from feedmart.operators.shape import ADDRESS_LINK, CONSUMER_LINK, col
from feedmart.plans.identity import BIRTH_YEAR_COLUMN
from feedmart.plans.indicators import STATE_COLUMN, indicator_fields, is_one, value
from feedmart.session import ensure_checkpoint_dir, job_folder
from feedmart.sources.tables import FeedTables

GENDER_COLUMN = "IBE8688"
SPORTS_PURCHASE = "CTGRY_SPRT_AND_LSRE_PRODT_PURCHS_IN_LAST_24_MTHS_IND"
# The penalty on the sum of squared weights.
WEIGHT_PENALTY = 0.005
SEGMENTS = 8
# Rounds after which segments are taken as they are, though households still change sides.
SEGMENT_ROUNDS = 200
# At least so many consumers share each released combination.
ANONYMOUS_GROUP = 5


def _consumers(tables: FeedTables, *measures: Column) -> DataFrame:
    """One row per consumer of the current delivery with ``measures`` over its rows."""
    key = consumer_key(col(CONSUMER_LINK)).alias("consumer_key")
    return tables.current_rows().where(key.isNotNull()).groupBy(key).agg(*measures)


def purchase_propensity(spark: SparkSession, tables_dir: str, target: str = SPORTS_PURCHASE) -> DataFrame:
    """How likely a consumer with an unknown purchase indicator has it, by the interests it holds."""
    ensure_checkpoint_dir(spark)
    tables = FeedTables(spark, tables_dir)
    interests = indicator_fields(tables, INTERESTS)
    bought = tables.dictionary.get(PURCHASES).field(target)
    # 1 for any row with 1, else 0 for any row with 0, else unknown.
    label = F.max(F.when(value(bought).isin(0, 1), value(bought))).cast("double").alias("label")
    held = [F.max(F.when(is_one(f), 1.0).otherwise(0.0)).alias(f"i{i}") for i, f in enumerate(interests)]
    consumers = _consumers(tables, label, *held).select(
        "consumer_key", "label", array_to_vector(F.array(*[f"i{i}" for i in range(len(held))])).alias("features")
    ).checkpoint()
    known, unknown = consumers.where("label IS NOT NULL"), consumers.where("label IS NULL").drop("label")
    seen = known.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:  # one label only, or none
        return unknown.select("consumer_key", F.lit(seen[0]).cast("double").alias("probability"))
    # Spark's penalty is half the parameter times the squared weights.
    model = LogisticRegression(regParam=2 * WEIGHT_PENALTY, standardization=False, maxIter=1_000, tol=1e-10).fit(known)
    return model.transform(unknown).select("consumer_key", vector_to_array("probability")[1].alias("probability"))


def area_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households in eight segments with similar area statistics, by k-means."""
    ensure_checkpoint_dir(spark)
    tables = FeedTables(spark, tables_dir)
    fields = tables.dictionary.get(POPULATION).fields_of_type("decimal(3,2)")
    names = [f"m{i}" for i in range(len(fields))]
    key = household(col(ADDRESS_LINK)).alias("household")
    means = [F.avg(value(f).cast("double")).alias(name) for name, f in zip(names, fields)]
    households = tables.current_rows().where(key.isNotNull()).groupBy(key).agg(*means).checkpoint()
    usual = households.agg(*map(F.avg, names)).first()
    filled = F.array(*[F.coalesce(name, F.lit(usual[i] or 0.0)) for i, name in enumerate(names)])
    points = households.select("household", array_to_vector(filled).alias("features")).checkpoint()
    if not points.limit(1).count():
        return spark.createDataFrame([], "household string, segment int, distance double")
    for seed in range(5):  # a start may leave a segment without households
        model = KMeans(k=SEGMENTS, maxIter=SEGMENT_ROUNDS, tol=0.0, seed=seed).fit(points)
        if all(model.summary.clusterSizes):
            break
    placed = model.transform(points).select("household", F.col("prediction").alias("segment"), vector_to_array("features").alias("point")).checkpoint()
    # The centre is the mean of the households that ended up in the segment.
    measures = [F.avg(F.get("point", F.lit(i))) for i in range(len(names))]
    centres = placed.groupBy("segment").agg(F.array(*measures).alias("centre"))
    squares = F.zip_with("point", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return placed.join(F.broadcast(centres), "segment").select("household", "segment", distance.alias("distance"))


def _only(values: Column) -> Column:
    """The one different value of a group's rows, null if there are none or several."""
    return F.when(F.min(values) == F.max(values), F.min(values))


def release_anonymous_profiles(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write consumer profiles without links, names or addresses to a new folder, and return them.

    A profile is released with state, birth decade and gender if enough consumers share them,
    else with fewer of them; those that still stand out are withheld.
    """
    ensure_checkpoint_dir(spark)
    tables = FeedTables(spark, tables_dir)
    interests = sorted(indicator_fields(tables, INTERESTS), key=lambda f: f.target.encode())
    year = col(BIRTH_YEAR_COLUMN).try_cast("smallint").cast("int")
    traits = {
        "state": normalise_state(col(STATE_COLUMN)),
        "birth_decade": F.when(year.between(1900, 2024), year - year % 10),
        "gender": normalise_state(col(GENDER_COLUMN)),
    }
    left = _consumers(
        tables, *[_only(trait).alias(name) for name, trait in traits.items()], *[F.max(is_one(f)).alias(f"i{i}") for i, f in enumerate(interests)]
    )
    held = F.array_compact(F.array(*[F.when(F.col(f"i{i}"), F.lit(f.target)) for i, f in enumerate(interests)]))
    left = left.select(*traits, held.alias("interests")).checkpoint()
    kinds = dict(left.dtypes)
    folder = output_path or f"{job_folder(spark, 'anonymous_profiles', tables_dir)}/{uuid.uuid4().hex}"
    released = []
    for level, kept in enumerate((["state", "birth_decade", "gender"], ["state", "gender"], ["gender"]), start=1):
        sizes = left.groupBy(*kept).agg(F.count(F.lit(1)).alias("sharing")).select(*[F.col(name).alias(f"of_{name}") for name in kept], "sharing")
        same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in kept]
        sized = left.join(sizes, same).select(*left.columns, (F.col("sharing") >= ANONYMOUS_GROUP).alias("enough")).checkpoint()
        shown = [F.col(name) if name in kept else F.lit(None).cast(kinds[name]).alias(name) for name in traits]
        released.append(sized.where("enough").select(F.lit(level).alias("level"), *shown, "interests"))
        left = sized.where("NOT enough").drop("enough")
    # Rows in random order, so that their place tells nothing about the delivery either.
    every = released[0].unionByName(released[1]).unionByName(released[2])
    every.repartition(F.rand(5)).write.parquet(folder)
    return spark.read.parquet(folder)
