"""Each query equals its DuckDB SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from barwise.plans import book, features, history, indicators, market, predictions, publish, records, scoring, serving, stats, validation
from row_compare import assert_same_rows, duck_rows

BARS = ("bar_history",)
ALL_BARS = ("bar_history", "coarse_bar_history")
RECS = ("kline_records",)
CASES = [
    (history.history_scan, history.HISTORY_SCAN_SQL, BARS),
    (history.file_catalog, history.FILE_CATALOG_SQL, BARS),
    (history.series_profile, history.SERIES_PROFILE_SQL, BARS),
    (history.parse_mixed_dates, history.PARSE_MIXED_DATES_SQL, BARS),
    (indicators.moving_average, indicators.MOVING_AVERAGE_SQL, BARS),
    (indicators.sma, indicators.SMA_SQL, BARS),
    (indicators.sma_standard, indicators.SMA_STANDARD_SQL, BARS),
    (indicators.rsi_simple, indicators.RSI_SIMPLE_SQL, BARS),
    (indicators.ema_windowed, indicators.EMA_WINDOWED_SQL, BARS),
    (indicators.bollinger_bands, indicators.BOLLINGER_BANDS_SQL, BARS),
    (indicators.volume_ma, indicators.VOLUME_MA_SQL, BARS),
    (indicators.vwma, indicators.VWMA_SQL, BARS),
    (indicators.volume_roc, indicators.VOLUME_ROC_SQL, BARS),
    (indicators.on_balance_volume, indicators.ON_BALANCE_VOLUME_SQL, BARS),
    (indicators.chaikin_money_flow, indicators.CHAIKIN_MONEY_FLOW_SQL, BARS),
    (indicators.volume_price_trend, indicators.VOLUME_PRICE_TREND_SQL, BARS),
    (indicators.indicator_bundle, indicators.INDICATOR_BUNDLE_SQL, BARS),
    (indicators.ema_recursive, indicators.EMA_RECURSIVE_SQL, BARS),
    (indicators.rsi_wilder, indicators.RSI_WILDER_SQL, BARS),
    (indicators.lag_features, indicators.LAG_FEATURES_SQL, BARS),
    (features.step_ahead_labels, features.STEP_AHEAD_LABELS_SQL, BARS),
    (features.direction_label, features.DIRECTION_LABEL_SQL, BARS),
    (features.sliding_sequences, features.SLIDING_SEQUENCES_SQL, BARS),
    (features.labelled_sequences, features.LABELLED_SEQUENCES_SQL, BARS),
    (features.split_chronological, features.SPLIT_CHRONOLOGICAL_SQL, BARS),
    (features.calendar_features, features.CALENDAR_FEATURES_SQL, BARS),
    (features.date_string_parts, features.DATE_STRING_PARTS_SQL, BARS),
    (features.series_slice, features.SERIES_SLICE_SQL, BARS),
    (features.series_coverage, features.SERIES_COVERAGE_SQL, BARS),
    (features.resample_bars, features.RESAMPLE_BARS_SQL, BARS),
    (features.prepare_history, features.PREPARE_HISTORY_SQL, BARS),
    (features.combine_intervals, features.COMBINE_INTERVALS_SQL, BARS),
    (features.asof_interval_join, features.ASOF_INTERVAL_JOIN_SQL, BARS),
    (features.minmax_scale, features.MINMAX_SCALE_SQL, BARS),
    (features.standard_scale, features.STANDARD_SCALE_SQL, BARS),
    (stats.yearly_means, stats.YEARLY_MEANS_SQL, ALL_BARS),
    (stats.quarter_end_means, stats.QUARTER_END_MEANS_SQL, ALL_BARS),
    (market.backfill_plan, market.BACKFILL_PLAN_SQL, ALL_BARS),
    (stats.class_balance, stats.CLASS_BALANCE_SQL, BARS),
    (stats.correlation_matrix, stats.CORRELATION_MATRIX_SQL, BARS),
    (stats.distribution, stats.DISTRIBUTION_SQL, BARS),
    (stats.box_stats, stats.BOX_STATS_SQL, BARS),
    (publish.route_key, publish.ROUTE_KEY_SQL, BARS),
    (publish.history_csv_export, publish.HISTORY_CSV_EXPORT_SQL, BARS),
    (publish.feature_table_build, publish.FEATURE_TABLE_BUILD_SQL, BARS),
    (records.decode_records, records.DECODE_RECORDS_SQL, RECS),
    (records.decode_envelope, records.DECODE_ENVELOPE_SQL, RECS),
    (records.decode_history_rows, records.DECODE_HISTORY_ROWS_SQL, RECS),
    (records.undecodable_records, records.UNDECODABLE_RECORDS_SQL, RECS),
    (records.route_topic, records.ROUTE_TOPIC_SQL, RECS),
    (records.route_partition, records.ROUTE_PARTITION_SQL, RECS),
    (serving.history_data, serving.HISTORY_DATA_SQL, RECS),
    (serving.data_since, serving.DATA_SINCE_SQL, RECS),
    (book.decode_order_book, book.DECODE_ORDER_BOOK_SQL, ("book_snapshots",)),
    (book.top_bid_levels, book.TOP_BID_LEVELS_SQL, ("book_snapshots",)),
    (book.aggregate_book_levels, book.AGGREGATE_BOOK_LEVELS_SQL, ("book_snapshots",)),
    (book.book_feature_table, book.BOOK_FEATURE_TABLE_SQL, ("book_snapshots",)),
    (validation.history_quarantine, validation.HISTORY_QUARANTINE_SQL, ALL_BARS),
    (scoring.prediction_error_by_progress, scoring.PREDICTION_ERROR_BY_PROGRESS_SQL, ("kline_records", "model_coefs")),
    (predictions.regression_metrics, predictions.REGRESSION_METRICS_SQL, ("prediction_log",)),
    (predictions.residual_series, predictions.RESIDUAL_SERIES_SQL, ("prediction_log",)),
    (predictions.roc_auc, predictions.ROC_AUC_SQL, ("prediction_log",)),
    (predictions.history_predictions, predictions.HISTORY_PREDICTIONS_SQL, ("prediction_log",)),
    (predictions.predictions_since, predictions.PREDICTIONS_SINCE_SQL, ("prediction_log",)),
    (predictions.multi_interval_ensemble, predictions.MULTI_INTERVAL_ENSEMBLE_SQL, ("prediction_log",)),
    (predictions.prediction_upsert, predictions.PREDICTION_UPSERT_SQL, ("prediction_log",)),
    (scoring.score_bars, scoring.SCORE_BARS_SQL, ("bar_history", "model_coefs")),
]


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, small, query, sql, tables):
    cols, rows = duck_rows(small, sql, tables)
    assert_same_rows(query(spark, small), cols, rows)


def test_odd_tables_match_duckdb_sql(spark, data_root):
    """Nulls, repeated rows and repeated keys give the same answers as the DuckDB SQL."""
    odd = f"{data_root}/odd"
    for query, sql, tables in [(indicators.indicator_bundle, indicators.INDICATOR_BUNDLE_SQL, BARS),
                               (records.decode_records, records.DECODE_RECORDS_SQL, RECS),
                               (records.undecodable_records, records.UNDECODABLE_RECORDS_SQL, RECS),
                               (book.decode_order_book, book.DECODE_ORDER_BOOK_SQL, ("book_snapshots",)),
                               (book.book_feature_table, book.BOOK_FEATURE_TABLE_SQL, ("book_snapshots",)),
                               (validation.history_quarantine, validation.HISTORY_QUARANTINE_SQL, ALL_BARS),
                               (predictions.prediction_upsert, predictions.PREDICTION_UPSERT_SQL, ("prediction_log",))]:
        cols, rows = duck_rows(odd, sql, tables)
        assert_same_rows(query(spark, odd), cols, rows)


def test_live_reconcile_matches_duckdb_sql(spark, small):
    cols, rows = duck_rows(small, scoring.RECONCILE_SQL, ("kline_records", "model_coefs"))
    got = scoring.reconcile_history(spark, small).drop("scored_at")
    assert_same_rows(got, cols, rows)
