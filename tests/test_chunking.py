"""Chunked series work equals the unchunked result whatever the chunk and bucket sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from barwise.plans import features, indicators, predictions
from barwise.plans.common import positioned_bars
from row_compare import assert_same_rows


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_positions_do_not_depend_on_bucket_size(spark, small):
    a = positioned_bars(spark, small, bucket_rows=3).select("symbol", "interval", "open_time", "i")
    b = positioned_bars(spark, small, bucket_rows=1 << 20).select("symbol", "interval", "open_time", "i")
    assert_same_rows(a, *_rows(b))


def test_window_indicators_do_not_depend_on_chunk_size(spark, small):
    for query in (indicators.indicator_bundle, indicators.volume_roc, indicators.on_balance_volume,
                  indicators.volume_price_trend, features.step_ahead_labels, features.sliding_sequences):
        expected = _rows(query(spark, small))
        assert_same_rows(query(spark, small, chunk_rows=7), *expected)


def test_recursive_indicators_settle_across_chunks(spark, small):
    expected = _rows(indicators.ema_recursive(spark, small))
    assert_same_rows(indicators.ema_recursive(spark, small, chunk_rows=5), *expected, tol=1e-9)
    expected = _rows(indicators.rsi_wilder(spark, small))
    assert_same_rows(indicators.rsi_wilder(spark, small, chunk_rows=5), *expected, tol=1e-9)


def test_roc_auc_does_not_depend_on_chunk_size(spark, small):
    expected = _rows(predictions.roc_auc(spark, small))
    assert_same_rows(predictions.roc_auc(spark, small, chunk_rows=2), *expected)
