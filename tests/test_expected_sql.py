"""Every deterministic query against its DuckDB SQL stating the expected result, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck, spark_frame
from pricetide.plans import bulletins, feed, lab, market, prices, scoring, tracking

CASES = [
    (market.trade_bars, market.HOURLY_BARS_FROM_TRADES_SQL, ["symbol", "open_time"]),
    (market.trade_trend_features, market.TRADE_TREND_FEATURES_SQL, ["symbol", "open_time"]),
    (market.sma_indicators, market.SMA_SQL, ["symbol", "open_time"]),
    (market.rsi_indicator, market.RSI_SQL, ["symbol", "open_time"]),
    (market.next_hour_labels, market.NEXT_BAR_LABEL_SQL, ["symbol", "open_time"]),
    (market.build_trend_features, market.TREND_FEATURES_SQL, ["symbol", "open_time"]),
    (market.chronological_split, market.CHRONOLOGICAL_SPLIT_SQL, ["symbol", "open_time"]),
    (market.latest_bar_per_symbol, market.LATEST_BAR_SQL, ["symbol"]),
    (market.bar_gaps, market.BAR_GAPS_SQL, ["symbol", "gap_start"]),
    (market.kline_volume_profile, market.KLINE_VOLUME_PROFILE_SQL, ["symbol", "hour_of_day"]),
    (market.trade_delivery_lateness, market.TRADE_DELIVERY_LATENESS_SQL, ["symbol", "trade_day"]),
    (market.position_outcomes, market.POSITION_OUTCOMES_SQL, ["symbol", "open_time"]),
    (market.kline_download_revisions, market.KLINE_REVISIONS_SQL, ["symbol", "open_time"]),
    (market.scan_klines, market.SCAN_KLINES_SQL, ["symbol", "open_time", "fetched_at"]),
    (market.ingest_bars, market.BAR_SNAPSHOT_SQL, ["symbol", "open_time"]),
    (market.read_bar_snapshot, market.BAR_SNAPSHOT_SQL, ["symbol", "open_time"]),
    (market.features_json_handoff, market.TREND_FEATURES_SQL, ["symbol", "open_time"]),
    (bulletins.resolve_bulletin_headers, bulletins.RESOLVE_HEADERS_SQL, ["file_name", "col_idx"]),
    (bulletins.melt_bulletin_cells, bulletins.MELT_CELLS_SQL, ["file_name", "row_idx", "col_idx"]),
    (bulletins.pivot_bulletin_metrics, bulletins.PIVOT_METRICS_SQL, ["file_name", "product_name", "city_name"]),
    (bulletins.bulletin_report_dates, bulletins.REPORT_DATES_SQL, ["file_name"]),
    (bulletins.bulletin_product_names, bulletins.PRODUCT_NAMES_SQL, ["file_name", "product_name"]),
    (bulletins.parse_bulletins, bulletins.PARSE_BULLETINS_SQL, ["source_file", "product_name", "city_name"]),
    (bulletins.list_new_bulletin_files, bulletins.NEW_FILES_SQL, ["file_name"]),
    (bulletins.new_bulletin_rows, bulletins.NEW_ROWS_SQL, ["source_file", "product_name", "city_name"]),
    (bulletins.bulletin_row_rejects, bulletins.ROW_REJECTS_SQL, ["source_file", "product_name", "city_name"]),
    (bulletins.bulletin_load_summary, bulletins.LOAD_SUMMARY_SQL, ["file_name"]),
    (bulletins.bulletin_key_conflicts, bulletins.KEY_CONFLICTS_SQL, ["product_name", "city_name", "report_date"]),
    (bulletins.wholesale_key_check, bulletins.WHOLESALE_KEY_CHECK_SQL, ["product_name", "city_name", "report_date"]),
    (bulletins.ingest_bulletins, bulletins.INGEST_BULLETINS_SQL, ["file_name"]),
    (bulletins.bulletin_price_changes, bulletins.BULLETIN_PRICE_CHANGES_SQL, ["product_name", "city_name", "report_date"]),
    (bulletins.bulletin_city_price_spread, bulletins.BULLETIN_CITY_PRICE_SPREAD_SQL, ["product_name", "report_date"]),
    (feed.scan_price_feed, feed.SCAN_PRICE_FEED_SQL,
     ["batch_id", "product_code", "city_name", "capture_date", "product_name", "average_price", "reject_reason"]),
    (feed.feed_duplicate_keys, feed.FEED_DUPLICATE_KEYS_SQL, ["batch_id", "product_code", "city_name", "capture_date"]),
    (feed.feed_late_corrections, feed.FEED_LATE_CORRECTIONS_SQL,
     ["batch_id", "product_code", "city_name", "capture_date"]),
    (feed.feed_target_key_check, feed.FEED_TARGET_KEY_CHECK_SQL, ["product_code", "city_name", "capture_date"]),
    (feed.city_price_history, feed.CITY_PRICE_HISTORY_SQL, ["product_code", "city_name", "capture_date", "from_batch"]),
    (feed.feed_batch_report, feed.FEED_BATCH_REPORT_SQL, ["batch_id"]),
    (feed.feed_city_coverage, feed.FEED_CITY_COVERAGE_SQL, ["batch_id", "product_code"]),
    (feed.ensure_tables, feed.ENSURE_TABLES_SQL, ["table_name", "position"]),
    (prices.combined_city_prices, prices.COMBINED_CITY_PRICES_SQL, ["product", "city", "price_date"]),
    (prices.city_price_index, prices.CITY_PRICE_INDEX_SQL, ["city", "month"]),
    (prices.suspicious_prices, prices.SUSPICIOUS_PRICES_SQL, ["id"]),
    (lab.quality_gate, lab.QUALITY_GATE_SQL, ["lot_id", "rule_no"]),
    (lab.check_required_columns, lab.CHECK_REQUIRED_COLUMNS_SQL, ["column_name"]),
    (lab.check_nulls, lab.CHECK_NULLS_SQL, ["lot_id", "column_name"]),
    (lab.check_bounds, lab.CHECK_BOUNDS_SQL, ["lot_id"]),
    (tracking.latest_tagged_run, tracking.LATEST_TAGGED_RUN_SQL, ["run_id"]),
    (tracking.best_trial, tracking.BEST_TRIAL_SQL, ["study_run_id"]),
    (scoring.scan_score_requests, scoring.SCAN_REQUESTS_SQL, ["request_id", "pos"]),
    (scoring.validate_score_requests, scoring.VALIDATE_REQUESTS_SQL, ["request_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, scale, job, sql, key):
    folder = os.path.join(data_root, scale)
    assert_same(spark_frame(job(spark, folder)), duck(folder, sql), key, rtol=1e-7, atol=1e-7)
