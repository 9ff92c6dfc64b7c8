"""Each report agrees with its cross-check SQL, run by DuckDB over the same tables."""

import pytest

from feedmart.plans import audience, history, identity, indicators, landing, profiles, quality, steps
from tests.compare import duck, duck_rows, spark_rows

CASES = [
    (audience.consumers_by_state, audience.CONSUMERS_BY_STATE_SQL),
    (audience.top_cities, audience.TOP_CITIES_SQL),
    (audience.birth_decade_distribution, audience.BIRTH_DECADE_DISTRIBUTION_SQL),
    (audience.household_size_distribution, audience.HOUSEHOLD_SIZE_DISTRIBUTION_SQL),
    (audience.hot_address_links, audience.HOT_ADDRESS_LINKS_SQL),
    (indicators.interest_penetration, indicators.INTEREST_PENETRATION_SQL),
    (indicators.purchase_penetration, indicators.PURCHASE_PENETRATION_SQL),
    (indicators.interest_long_format, indicators.INTEREST_LONG_FORMAT_SQL),
    (indicators.interest_pair_affinity, indicators.INTEREST_PAIR_AFFINITY_SQL),
    (indicators.interest_by_state, indicators.INTEREST_BY_STATE_SQL),
    (indicators.household_purchase_rollup, indicators.HOUSEHOLD_PURCHASE_ROLLUP_SQL),
    (indicators.household_interest_rollup, indicators.HOUSEHOLD_INTEREST_ROLLUP_SQL),
    (indicators.indicator_share_drift, indicators.INDICATOR_SHARE_DRIFT_SQL),
    (quality.dictionary_check, quality.DICTIONARY_CHECK_SQL),
    (quality.delivery_row_counts, quality.DELIVERY_ROW_COUNTS_SQL),
    (quality.delivery_schema_check, quality.DELIVERY_SCHEMA_CHECK_SQL),
    (quality.cast_loss_audit, quality.CAST_LOSS_AUDIT_SQL),
    (quality.cast_loss_by_delivery, quality.CAST_LOSS_BY_DELIVERY_SQL),
    (quality.pct_unit_check, quality.PCT_UNIT_CHECK_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.area_stat_consistency, quality.AREA_STAT_CONSISTENCY_SQL),
    (identity.duplicate_consumer_links, identity.DUPLICATE_CONSUMER_LINKS_SQL),
    (identity.possible_duplicate_identities, identity.POSSIBLE_DUPLICATE_IDENTITIES_SQL),
    (identity.consumer_delivery_history, identity.CONSUMER_DELIVERY_HISTORY_SQL),
    (identity.new_consumers_per_delivery, identity.NEW_CONSUMERS_PER_DELIVERY_SQL),
    (identity.address_moves, identity.ADDRESS_MOVES_SQL),
    (identity.delivery_overlap, identity.DELIVERY_OVERLAP_SQL),
    (profiles.frequent_values, profiles.FREQUENT_VALUES_SQL),
    (history.attribute_churn_between_deliveries, history.ATTRIBUTE_CHURN_BETWEEN_DELIVERIES_SQL),
    (history.individual_changes_between_deliveries, history.INDIVIDUAL_CHANGES_BETWEEN_DELIVERIES_SQL),
    (landing.landing_file_inventory, landing.LANDING_FILE_INVENTORY_SQL),
    (landing.delivery_completeness, landing.DELIVERY_COMPLETENESS_SQL),
    (landing.late_notifications, landing.LATE_NOTIFICATIONS_SQL),
    (landing.out_of_order_deliveries, landing.OUT_OF_ORDER_DELIVERIES_SQL),
    (landing.pointer_resolution_history, landing.POINTER_RESOLUTION_HISTORY_SQL),
    (landing.delivery_upload_sessions, landing.DELIVERY_UPLOAD_SESSIONS_SQL),
    (steps.scan_latest_batch, steps.SCAN_LATEST_BATCH_SQL),
    (steps.scan_parquet, steps.SCAN_PARQUET_SQL),
    (steps.add_channel_tags, steps.ADD_CHANNEL_TAGS_SQL),
    (steps.add_link_keys, steps.ADD_LINK_KEYS_SQL),
    (steps.add_current_flag, steps.ADD_CURRENT_FLAG_SQL),
    (steps.add_product_key, steps.ADD_PRODUCT_KEY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_cross_check_sql(spark, data_root, job, sql, folder):
    tables_dir = f"{data_root}/{folder}"
    df = job(spark, tables_dir)
    expected = duck_rows(duck(tables_dir), sql, df.columns)
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
