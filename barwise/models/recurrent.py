"""Stored recurrent networks: load the weights and predict for batches of windows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession, functions as F

from barwise.sources.tables import read_table

GATES = ("input", "forget", "cell", "output")


def load_recurrent_model(spark: SparkSession, data_dir: str, model_id: str = "close_lstm") -> Callable[[np.ndarray], np.ndarray]:
    """The stored LSTM layer and its dense output, as a function from (batch, length, features) to one value per window."""
    stored = read_table(spark, data_dir, "sequence_model").where(F.col("model_id") == model_id)
    rows = {(r["gate"], r["unit"]): r for r in stored.collect()}
    if not rows:
        raise ValueError(f"no model {model_id}")
    dense = rows["dense", 0]
    out_weights, out_bias = np.array(dense["state_weights"]), dense["bias"]
    units = len(out_weights)
    gates = [rows[gate, unit] for gate in GATES for unit in range(units)]
    input_weights, state_weights, bias = (np.array([r[c] for r in gates]).T for c in ("input_weights", "state_weights", "bias"))

    def sigmoid(x):
        return (1 + np.tanh(x / 2)) / 2

    def predict(windows: np.ndarray) -> np.ndarray:
        state = memory = np.zeros((len(windows), units))
        for step in np.moveaxis(windows, 1, 0):
            add, keep, new, show = np.split(step @ input_weights + state @ state_weights + bias, 4, axis=1)
            memory = sigmoid(keep) * memory + sigmoid(add) * np.tanh(new)
            state = sigmoid(show) * np.tanh(memory)
        return state @ out_weights + out_bias
    return predict
