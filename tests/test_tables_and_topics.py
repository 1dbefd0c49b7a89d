"""What the ledger, the lake, the stored tables and the published topics hold. Records written here are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from barwise.plans import lifecycle, publish
from barwise.session import run_dir
from barwise.sinks.files import write_records
from barwise.sources.predictions import load_current_predictions
from barwise.sources.records import read_records


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_tables_are_kept_unless_asked(spark, small):
    place, name = run_dir(spark, "test_catalog"), "kept_tables"
    count = load_current_predictions(spark, small).count()
    report = lambda **ask: {r["table_name"]: r["rows"] for r in lifecycle.table_lifecycle(spark, small, name, place, **ask).collect()}
    assert report() == report() == {"kline_updates": 0, "predictions": count}
    spark.sql(f"INSERT INTO {name}.predictions SELECT * FROM {name}.predictions LIMIT 1")
    assert report()["predictions"] == count + 1
    lifecycle.ensure_tables(spark, name, place, truncate=True)
    assert spark.table(f"{name}.predictions").count() == 0
    assert report()["predictions"] == count
    lifecycle.ensure_tables(spark, name, place, drop=True)
    assert spark.catalog.tableExists(f"{name}.predictions")


def test_envelopes_become_flat_updates(spark, tmp_path):
    kline = {"t": 1_700_000_000_000, "T": 1_700_000_059_999, "s": "AAA", "i": "1m", "f": 1, "L": 2, "o": "1.5", "c": "2.5", "h": "3", "l": "1",
             "v": "10", "n": 2, "x": True, "q": "20", "V": "4", "Q": "8", "B": "0"}
    envelope = {"stream": "aaa@kline_1m", "data": {"e": "kline", "E": 1_700_000_060_000, "s": "AAA", "k": kline}}
    values = [json.dumps(envelope), json.dumps({"symbol": "AAA"}), "{"]
    table = spark.createDataFrame([(None, bytearray(v.encode()), "raw_data", 0, k) for k, v in enumerate(values)],
                                  "key binary, value binary, topic string, partition int, offset long")
    table = table.withColumns({"timestamp": F.timestamp_seconds(F.lit(1_700_000_061)), "timestampType": F.lit(0)})
    write_records(table, f"{tmp_path}/kline_records.parquet")
    (found,) = publish.envelope_republish(spark, str(tmp_path)).collect()
    value = json.loads(found["value"])
    assert (value["symbol"], value["interval"], value["klineStartTime"], value["klineClosed"]) == ("AAA", "1m", kline["t"], True)
    assert (float(value["openPrice"]), float(value["closePrice"]), float(value["takerBuyQuoteAssetVolume"])) == (1.5, 2.5, 8)
