"""Each job equals its reference SQL (run in DuckDB) on the same tables."""

import pytest

from flowtables.plans import catalog, feed, groceries, history, keywords, lateness, messages, offers, peers, ticks
from oracle import assert_same

BATCH_JOBS = [
    (catalog.brand_segment_counts, catalog.BRAND_SEGMENT_COUNTS_SQL),
    (catalog.blocklist_keys, catalog.BLOCKLIST_KEYS_SQL),
    (catalog.blocklist_exclusion, catalog.BLOCKLIST_EXCLUSION_SQL),
    (catalog.blocklist_hits, catalog.BLOCKLIST_HITS_SQL),
    (catalog.brand_category_profile, catalog.BRAND_CATEGORY_PROFILE_SQL),
    (catalog.brand_price_summary, catalog.BRAND_PRICE_SUMMARY_SQL),
    (catalog.brand_product_counts, catalog.BRAND_PRODUCT_COUNTS_SQL),
    (catalog.brand_product_ids, catalog.BRAND_PRODUCT_IDS_SQL),
    (catalog.brand_segment_cogroup, catalog.BRAND_SEGMENT_COGROUP_SQL),
    (catalog.capped_review_total, catalog.CAPPED_REVIEW_TOTAL_SQL),
    (catalog.brand_name_variants, catalog.BRAND_NAME_VARIANTS_SQL),
    (catalog.category_rating_summary, catalog.CATEGORY_RATING_SUMMARY_SQL),
    (catalog.catalog_routes, catalog.CATALOG_ROUTES_SQL),
    (catalog.brand_discount_depth, catalog.BRAND_DISCOUNT_DEPTH_SQL),
    (feed.feed_rejects_by_reason, feed.FEED_REJECTS_BY_REASON_SQL),
    (feed.feed_data_lines, feed.FEED_DATA_LINES_SQL),
    (feed.feed_split_fields, feed.FEED_SPLIT_FIELDS_SQL),
    (feed.feed_field_validation, feed.FEED_FIELD_VALIDATION_SQL),
    (feed.feed_csv_records, feed.FEED_CSV_RECORDS_SQL),
    (feed.feed_file_summary, feed.FEED_FILE_SUMMARY_SQL),
    (feed.feed_new_products, feed.FEED_NEW_PRODUCTS_SQL),
    (feed.feed_price_changes, feed.FEED_PRICE_CHANGES_SQL),
    (feed.catalog_and_feed_union, feed.CATALOG_AND_FEED_UNION_SQL),
    (feed.feed_catalog_upsert, feed.FEED_CATALOG_UPSERT_SQL),
    (feed.feed_resend_detection, feed.FEED_RESEND_DETECTION_SQL),
    (feed.routed_feed_export, feed.ROUTED_FEED_EXPORT_SQL),
    (feed.brand_table_load, feed.BRAND_TABLE_LOAD_SQL),
    (lateness.window_drop_report, lateness.WINDOW_DROP_REPORT_SQL),
    (history.product_price_history, history.PRODUCT_PRICE_HISTORY_SQL),
    (history.catalog_version_changes, history.CATALOG_VERSION_CHANGES_SQL),
    (messages.message_stamp, messages.MESSAGE_STAMP_SQL),
    (messages.message_words, messages.MESSAGE_WORDS_SQL),
    (messages.message_windows, messages.MESSAGE_WINDOWS_SQL),
    (messages.batch_word_count, messages.BATCH_WORD_COUNT_SQL),
    (messages.sliding_word_counts, messages.SLIDING_WORD_COUNTS_SQL),
    (messages.top_words_per_hour, messages.TOP_WORDS_PER_HOUR_SQL),
    (messages.message_quality_summary, messages.MESSAGE_QUALITY_SUMMARY_SQL),
    (messages.late_arrival_report, messages.LATE_ARRIVAL_REPORT_SQL),
    (messages.redelivery_report, messages.REDELIVERY_REPORT_SQL),
    (messages.grocery_outlet_sales, messages.GROCERY_OUTLET_SALES_SQL),
    (messages.archive_line_parse, messages.ARCHIVE_LINE_PARSE_SQL),
    (ticks.tick_decode, ticks.TICK_DECODE_SQL),
    (ticks.tick_reject_summary, ticks.TICK_REJECT_SUMMARY_SQL),
    (ticks.tick_counts_per_window, ticks.TICK_COUNTS_PER_WINDOW_SQL),
    (ticks.rebased_price_index, ticks.REBASED_PRICE_INDEX_SQL),
    (ticks.tick_daily_volatility, ticks.TICK_DAILY_VOLATILITY_SQL),
    (ticks.tick_gap_report, ticks.TICK_GAP_REPORT_SQL),
    (ticks.tick_publish_lag, ticks.TICK_PUBLISH_LAG_SQL),
    (offers.vendor_offer_comparison, offers.VENDOR_OFFER_COMPARISON_SQL),
    (groceries.grocery_clean_records, groceries.GROCERY_CLEAN_RECORDS_SQL),
    (keywords.message_keywords, keywords.MESSAGE_KEYWORDS_SQL),
    (peers.symbol_peers, peers.SYMBOL_PEERS_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH_JOBS, ids=[j.__name__ for j, _ in BATCH_JOBS])
def test_batch_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", BATCH_JOBS, ids=[j.__name__ for j, _ in BATCH_JOBS])
def test_batch_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_jobs_render_utc_from_a_non_utc_session(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(messages.message_stamp(spark, sf001), messages.MESSAGE_STAMP_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
