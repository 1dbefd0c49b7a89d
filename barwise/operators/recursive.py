"""Recursive indicators over whole series: EMA seeded by a mean, and Wilder's RSI.

Both are exponential means y = (1 - a) y + a x that start from a plain mean of p values. Such a step is linear, so a
chunk of rows acts on the mean before it as one factor and one offset. These are summed per chunk, chained over the
small table of chunks, and each chunk is then computed from its exact start. No series is ever held in one task, and
results do not depend on the chunk size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from barwise.operators.series import CHUNK_ROWS, rolling
from barwise.schemas import SERIES
from barwise.session import ship_with_tasks


@dataclass(frozen=True)
class Recursion:
    """One recursive indicator of close: ``kind`` is 'ema' or 'rsi_wilder'."""
    kind: str
    p: int
    name: str

    @property
    def alpha(self) -> float:
        return 2.0 / (self.p + 1) if self.kind == "ema" else 1.0 / self.p

    @property
    def first(self) -> int:
        """Position of the first value; price changes start at the second row."""
        return 0 if self.kind == "ema" else 1

    @property
    def seed(self) -> int:
        """Position at which the mean of the first ``p`` values is complete."""
        return self.first + self.p - 1

    @property
    def inputs(self) -> list[str]:
        """The columns that are smoothed."""
        return ["close"] if self.kind == "ema" else ["_gain", "_loss"]


def _offset(s: Recursion, value: str, end: Column) -> Column:
    """What a chunk's rows add to the mean at position ``end``, the chunk's last or the seed."""
    i, keep = F.col("i"), F.lit(1.0 - s.alpha)
    early = F.when(i >= s.first, F.pow(keep, end - s.seed) / s.p).otherwise(0.0)
    return F.sum(F.col(value) * F.when(i <= s.seed, early).otherwise(s.alpha * F.pow(keep, end - i)))


def _chain(chunks: pd.DataFrame, specs: list[Recursion], size: int) -> pd.DataFrame:
    """The means with which each chunk of one series starts, from the chunks' offsets."""
    chunks = chunks.sort_values("_chunk")
    before = chunks["_chunk"].to_numpy() * size - 1
    for k, s in enumerate(specs):
        factor = (1.0 - s.alpha) ** (np.maximum(before + size, s.seed) - np.maximum(before, s.seed))
        for value in s.inputs:
            mean, starts = 0.0, []
            for f, offset in zip(factor, chunks[f"_{k}{value}"]):
                starts.append(mean)
                mean = f * mean + offset
            chunks[f"_{k}{value}"] = starts
    return chunks


def _smooth(i: np.ndarray, x: np.ndarray, start: float, s: Recursion) -> np.ndarray:
    """The exponential mean at each row of a chunk that begins with the mean ``start``; NaN before the seed."""
    early = i <= s.seed
    if early.any():
        start += x[early & (i >= s.first)].sum() / s.p
    out = np.full(len(x), np.nan)
    out[i == s.seed] = start
    out[~early] = pd.Series(np.append(start, x[~early])).ewm(alpha=s.alpha, adjust=False).mean().to_numpy()[1:]
    return out


def recursive_indicators(bars: DataFrame, specs: list[Recursion], keys: list[str] = SERIES,
                         chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add one double column per spec to bars carrying ``i`` and ``close``; NULL until its first mean is complete.

    An RSI is also NULL while there is neither a gain nor a loss.
    """
    size = max(chunk_rows, 1)
    x = bars
    if any(s.kind == "rsi_wilder" for s in specs):
        x = rolling(x, lambda w: {"_move": F.coalesce(F.col("close") - F.lag("close", 1).over(w), F.lit(0.0))},
                    before=1, keys=keys, chunk_rows=size)
        x = x.withColumns({"_gain": F.greatest("_move", F.lit(0.0)), "_loss": F.greatest(-F.col("_move"), F.lit(0.0))})
        x = x.drop("_move")
    x = x.withColumn("_chunk", F.floor(F.col("i") / size))
    last = (F.col("_chunk") + 1) * size - 1
    offsets = x.groupBy(*keys, "_chunk").agg(*[
        _offset(s, value, F.greatest(last, F.lit(s.seed))).alias(f"_{k}{value}")
        for k, s in enumerate(specs) for value in s.inputs])
    ship_with_tasks()
    starts = offsets.groupBy(*keys).applyInPandas(lambda chunks: _chain(chunks, specs, size), offsets.schema)
    names = bars.columns

    def compute(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i", kind="stable")
        i, out = rows["i"].to_numpy(), rows[names].copy()
        for k, s in enumerate(specs):
            means = [_smooth(i, rows[v].to_numpy("float64"), rows[f"_{k}{v}"].iloc[0], s) for v in s.inputs]
            if s.kind == "rsi_wilder":
                gain, loss = means
                total = np.where(gain + loss == 0, np.nan, gain + loss)
                means = [100.0 * gain / total]
            out[s.name] = means[0]
        return out

    schema = T.StructType(bars.schema.fields + [T.StructField(s.name, T.DoubleType()) for s in specs])
    out = x.join(starts, [*keys, "_chunk"]).groupBy(*keys, "_chunk").applyInPandas(compute, schema)
    # NaN marks "no value" inside pandas; expose it as NULL.
    return out.withColumns({s.name: F.when(~F.isnan(s.name), F.col(s.name)) for s in specs})
