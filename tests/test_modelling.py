"""Models, releases and snapshot checks, against the same results worked out in pandas and NumPy."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedmart.operators.dictionary import INDIVIDUAL, INTERESTS, POPULATION, PURCHASES
from feedmart.plans import modelling, publish, verification
from feedmart.sources.tables import FeedTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def current(spark, data_root, request):
    """The tables' folder, their handles, and the current delivery with a cleaned consumer key."""
    folder = f"{data_root}/{request.param}"
    tables = FeedTables(spark, folder)
    feed = pd.read_parquet(f"{folder}/consumer_feed.parquet")
    feed = feed[feed.delivery_id == tables.pointer.current].copy()
    feed["key"] = feed.INPUT_ABILITEC_CONSUMER_LINK_16BYTE.fillna("").str.strip(" ").str.upper()
    return folder, tables, feed


def whole(text: pd.Series) -> pd.Series:
    """Text as whole numbers, others missing."""
    clean = text.str.strip()
    return clean.where(clean.str.fullmatch(r"[+-]?\d+", na=False)).astype(float)


def flags(tables, feed) -> pd.DataFrame:
    """Which interests each consumer holds."""
    fields = tables.dictionary.get(INTERESTS).fields_of_type("tinyint")
    return pd.DataFrame({f.target: whole(feed[f.source]) == 1 for f in fields}).groupby(feed.key).max().drop(index="", errors="ignore")


def test_propensity_is_the_penalised_optimum(spark, current):
    folder, tables, feed = current
    held = flags(tables, feed).astype(float)
    bought = whole(feed[tables.dictionary.get(PURCHASES).field(modelling.SPORTS_PURCHASE).source])
    label = bought.where(bought.isin([0, 1])).groupby(feed.key).max().reindex(held.index)
    x, y = np.column_stack([held, np.ones(len(held))]), label.to_numpy()
    known, penalty = ~np.isnan(y), np.append(np.full(held.shape[1], 2 * modelling.WEIGHT_PENALTY), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x[known] @ weights))
        slope = x[known].T @ (p - y[known]) / known.sum() + penalty * weights
        curve = (x[known].T * (p * (1 - p))) @ x[known] / known.sum() + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    expected = dict(zip(held.index[~known], 1 / (1 + np.exp(-x[~known] @ weights))))
    found = {r.consumer_key: r.probability for r in modelling.purchase_propensity(spark, folder).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(abs(found[k] - p) < 0.01 * p for k, p in expected.items())


def test_households_are_nearest_to_their_own_centre(spark, current):
    folder, tables, feed = current
    home = feed.INPUT_ABILITEC_ADDRESS_LINK_16BYTE.fillna("").str.strip(" ").str.upper()
    measures = tables.dictionary.get(POPULATION).fields_of_type("decimal(3,2)")
    typed = tables.current_rows().select(*[F.expr(f"try_cast(`{f.source}` AS decimal(3,2))").cast("double").alias(f"m{i}") for i, f in enumerate(measures)], "INPUT_ABILITEC_ADDRESS_LINK_16BYTE").toPandas()
    key = typed.pop("INPUT_ABILITEC_ADDRESS_LINK_16BYTE").fillna("").str.strip(" ").str.upper()
    means = typed.groupby(key).mean().drop(index=["", "0" * 16], errors="ignore")
    points = means.fillna(means.mean()).fillna(0)
    found = modelling.area_segments(spark, folder).toPandas().set_index("household").loc[points.index]
    assert set(found.index) == set(home) - {"", "0" * 16} and sorted(found.segment.unique()) == list(range(8))
    centres = points.groupby(found.segment).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centres, axis=2)
    own = distances[np.arange(len(points)), found.segment]
    assert np.allclose(own, found.distance) and np.mean(own <= distances.min(axis=1) + 1e-9) >= 0.99


def test_released_profiles_are_shared(spark, current, scratch):
    folder, tables, feed = current
    year = whole(feed.IBE8623_01)
    traits = pd.DataFrame({
        "state": feed.INPUT_STATE_3038.str.strip(" ").str.upper().replace("", None),
        "decade": (year // 10 * 10).where(year.between(1900, 2024)),
        "gender": feed.IBE8688.str.strip(" ").str.upper().replace("", None),
    })
    only = traits.groupby(feed.key).agg(lambda v: v.dropna().iloc[0] if v.nunique() == 1 else None).drop(index="", errors="ignore")
    held = flags(tables, feed)
    rows = {k: tuple(None if pd.isna(v) else v for v in only.loc[k]) for k in only.index}
    expected, left = Counter(), set(rows)
    for level, places in enumerate(((0, 1, 2), (0, 2), (2,)), start=1):
        shown = {k: tuple(rows[k][i] if i in places else None for i in range(3)) for k in left}
        sharing = Counter(shown.values())
        for k in [k for k in left if sharing[shown[k]] >= 5]:
            expected[level, *shown[k], tuple(sorted(held.columns[held.loc[k]]))] += 1
            left.remove(k)
    found = modelling.release_anonymous_profiles(spark, folder, scratch)
    assert found.columns == ["level", "state", "birth_decade", "gender", "interests"] == spark.read.parquet(scratch).columns
    assert Counter((r.level, r.state, r.birth_decade, r.gender, tuple(r.interests)) for r in found.collect()) == expected


def test_changed_snapshots_are_noticed(spark, current, scratch):
    folder, tables, feed = current
    product = tables.dictionary.get(INDIVIDUAL)
    publish.publish_individual(spark, folder, product_root=scratch)
    path = publish.product_path(scratch, product)
    clean = verification.compare_snapshot(tables.current_rows(), verification.read_by_position(spark, path, product), product).toPandas()
    assert (clean["rows"] == len(feed)).all() and not clean.mismatches.any() and len(clean) == len(product.fields)

    # Made-up faults: one column of a snapshot emptied, and a snapshot with a column too many.
    read = verification.read_by_position(spark, path, product)
    place = 7 + [f.target for f in product.fields].index("CITY_NM")
    broken = verification.compare_snapshot(tables.current_rows(), read.withColumn(f"c{place}", F.lit(None).cast("string")), product).toPandas()
    cities = feed[product.field("CITY_NM").source].fillna("").str.strip(" ") != ""
    assert dict(zip(broken.target_column, broken.mismatches)) == {f.target: cities.sum() if f.target == "CITY_NM" else 0 for f in product.fields}
    read.withColumn("more", F.lit(1)).write.option("sep", "|").csv(f"{scratch}/wide")
    with pytest.raises(ValueError, match=INDIVIDUAL):
        verification.read_by_position(spark, f"{scratch}/wide", product)


def test_wide_products_are_compared_in_narrow_passes(spark, sf001, scratch):
    tables = FeedTables(spark, sf001)
    product = tables.dictionary.get("ACXIOM_POPTN_DTL")
    publish.publish_population(spark, sf001, product_root=scratch)
    published = verification.read_by_position(spark, publish.product_path(scratch, product), product)
    compared = verification.compare_snapshot(tables.current_rows(), published, product)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Batched: true") == 3  # 198 fields, at most 90 at a time
    found = compared.toPandas()
    assert list(found.target_column.sort_values()) == sorted(f.target for f in product.fields) and not found.mismatches.any()
