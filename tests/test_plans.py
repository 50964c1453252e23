"""Physical-plan checks: pruned and filtered scans, broadcast of small key
lists, one shuffle for the flagship job, and no Python in the catalog path."""

from flowtables.plans import catalog, feed, messages, ticks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_once_with_pushdown_and_broadcast(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(catalog.brand_segment_counts(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("products.parquet") == 1
    assert "PushedFilters: [In(category_by_gender, [Men,Women])]" in plan
    assert "ReadSchema: struct<brand_name:string,category_by_gender:string>" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_catalog_and_feed_jobs_stay_in_the_jvm(spark, sf001):
    for job in (catalog.brand_category_profile, catalog.brand_price_summary, catalog.blocklist_hits,
                feed.feed_file_summary, feed.feed_resend_detection, messages.message_words,
                ticks.tick_decode, ticks.rebased_price_index):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_feed_lines_are_parsed_once(spark, sf001):
    accepted, _ = feed.feed_records(spark, sf001)
    plan = _plan(accepted)
    assert plan.count("regexp_extract_all") == 1


def test_tick_decode_parses_json_once(spark, sf001):
    plan = _plan(ticks.accepted_ticks(ticks.tick_frame(spark, sf001)))
    assert plan.count("from_json") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(catalog.brand_product_counts(spark, sf001))
    assert "ReadSchema: struct<brand_name:string>" in plan
