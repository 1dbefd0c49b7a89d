"""Technical indicators over each series' bars, as row-frame windows.

Every function takes bars carrying the position ``i`` (see ``series.with_position``)
and adds its columns. Frames count rows, not time, and gaps are not filled. Windows
run on position chunks (``series.rolling``), so a long series spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec, functions as F

from barwise.operators.series import CHUNK_ROWS, rolling, running_sums
from barwise.schemas import SERIES



def _c(name: str) -> Column:
    return F.col(name)


def _frame(w: WindowSpec, p: int) -> WindowSpec:
    """The last ``p`` rows up to and including the current one."""
    return w.rowsBetween(-(p - 1), 0)


def moving_average(w: WindowSpec, p: int = 14, name: str = "ma") -> dict[str, Column]:
    """Mean close of up to ``p`` rows; partial frames count, so there is no warm-up."""
    return {name: F.avg(_c("close")).over(_frame(w, p))}


def sma(w: WindowSpec, p: int = 10, warmup: int | None = None, name: str = "sma") -> dict[str, Column]:
    """Mean close of the last ``p`` rows, NULL while ``i < warmup`` (default ``p``)."""
    start = p if warmup is None else warmup
    return {name: F.when(_c("i") >= start, F.avg(_c("close")).over(_frame(w, p)))}


def close_change(w: WindowSpec) -> dict[str, Column]:
    """``_d``: close minus the previous row's close (NULL on a series' first row)."""
    return {"_d": _c("close") - F.lag(_c("close"), 1).over(w)}


def rsi_simple(w: WindowSpec, p: int = 14, name: str = "rsi") -> list[dict[str, Column]]:
    """RSI from summed gains and losses of the last ``p - 1`` close changes.

    100 G / (G + L), but 0 when there are no losses; NULL while ``i < p``.
    """
    if p < 2:
        raise ValueError("rsi needs p >= 2")
    frame = w.rowsBetween(-(p - 2), 0)
    d = F.col("_d")
    gains = F.sum(F.greatest(d, F.lit(0.0))).over(frame)
    losses = F.sum(F.greatest(-d, F.lit(0.0))).over(frame)
    value = (F.when(_c("i") < p, F.lit(None).cast("double"))
             .when(losses == 0, F.lit(0.0))
             .otherwise(F.lit(100.0) * gains / (gains + losses)))
    return [close_change(w), {name: value}]


def ema_windowed(w: WindowSpec, p: int = 10, name: str = "ema") -> dict[str, Column]:
    """Exponential average restarted in each ``p``-row frame from its oldest close.

    a = 2 / (p + 1); NULL while ``i < p``.
    """
    a = 2.0 / (p + 1)
    xs = F.collect_list(_c("close")).over(_frame(w, p))
    folded = F.aggregate(F.slice(xs, 2, p - 1), F.element_at(xs, 1),
                         lambda e, x: F.lit(a) * x + F.lit(1.0 - a) * e) if p > 1 else F.element_at(xs, 1)
    return {name: F.when(_c("i") >= p, folded)}


def bollinger_bands(w: WindowSpec, p: int = 20, k: float = 2.0, mid: str | None = "bb_mid") -> dict[str, Column]:
    """Mean of the last ``p`` closes plus and minus ``k`` sample standard deviations."""
    m = F.avg(_c("close")).over(_frame(w, p))
    s = F.stddev_samp(_c("close")).over(_frame(w, p))
    ready = _c("i") >= p
    cols = {"bb_upper": F.when(ready, m + F.lit(k) * s), "bb_lower": F.when(ready, m - F.lit(k) * s)}
    if mid:
        cols = {mid: F.when(ready, m), **cols}
    return cols


def volume_ma(w: WindowSpec, p: int = 10, name: str = "vma") -> dict[str, Column]:
    """Mean volume of the last ``p`` rows; NULL while ``i < p``."""
    return {name: F.when(_c("i") >= p, F.avg(_c("volume")).over(_frame(w, p)))}


def vwma(w: WindowSpec, p: int = 10, name: str = "vwma") -> dict[str, Column]:
    """Sum(close x volume) / sum(volume) over ``p`` rows; NULL while ``i < p`` or volume is 0."""
    sv = F.sum(_c("volume")).over(_frame(w, p))
    scv = F.sum(_c("close") * _c("volume")).over(_frame(w, p))
    return {name: F.when((_c("i") >= p) & (sv != 0), scv / sv)}


def volume_roc(w: WindowSpec, p: int = 10, name: str = "vroc") -> dict[str, Column]:
    """Percent change of volume against ``p`` rows earlier; NULL in warm-up or from 0."""
    prev = F.lag(_c("volume"), p).over(w)
    return {name: F.when((_c("i") >= p) & (prev != 0), F.lit(100.0) * (_c("volume") - prev) / prev)}


def chaikin_money_flow(w: WindowSpec, p: int = 20, name: str = "cmf") -> dict[str, Column]:
    """Money-flow volume over ``p`` rows divided by their volume; NULL while ``i < p - 1``."""
    m = F.when(_c("high") == _c("low"), F.lit(0.0)).otherwise(((_c("close") - _c("low")) - (_c("high") - _c("close"))) / (_c("high") - _c("low")))
    smv = F.sum(m * _c("volume")).over(_frame(w, p))
    sv = F.sum(_c("volume")).over(_frame(w, p))
    return {name: F.when((_c("i") >= p - 1) & (sv != 0), smv / sv)}


def previous_close(w: WindowSpec) -> dict[str, Column]:
    """``_prev``: the previous row's close."""
    return {"_prev": F.lag(_c("close"), 1).over(w)}


def on_balance_volume(bars: DataFrame, name: str = "obv", keys: list[str] = SERIES,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Running total from the first volume, adding volume on a rise and subtracting on a fall."""
    x = rolling(bars, previous_close, before=1, keys=keys, chunk_rows=chunk_rows)
    step = F.when(_c("i") == 0, _c("volume")).otherwise(F.signum(_c("close") - F.col("_prev")) * _c("volume"))
    return running_sums(x, {name: step}, keys, chunk_rows).drop("_prev")


def volume_price_trend(bars: DataFrame, name: str = "vpt", keys: list[str] = SERIES,
                       chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Running sum of volume x relative close change, starting at 0."""
    x = rolling(bars, previous_close, before=1, keys=keys, chunk_rows=chunk_rows)
    prev = F.col("_prev")
    step = (F.when((_c("i") == 0) | (prev == 0), F.lit(0.0))
            .otherwise(_c("volume") * (_c("close") - prev) / prev))
    return running_sums(x, {name: step}, keys, chunk_rows).drop("_prev")


def notebook_bundle(w: WindowSpec, p: int = 10, k: float = 2.0) -> list[dict[str, Column]]:
    """All period-``p`` indicators of the history notebook, sharing one window."""
    rsi_steps = rsi_simple(w, p)
    return [rsi_steps[0], {
        **moving_average(w, p), **sma(w, p), **rsi_steps[1], **ema_windowed(w, p),
        **bollinger_bands(w, p, k, mid=None), **vwma(w, p)}]
