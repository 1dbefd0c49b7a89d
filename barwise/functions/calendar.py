"""Calendar parts of timestamps, the quarter-end-month flag and mixed date text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def calendar_parts(t: Column, prefix: str = "") -> dict[str, Column]:
    """Month, year, hour, minute and second of a timestamp (UTC session)."""
    return {f"{prefix}month": F.month(t).alias(f"{prefix}month"),
            f"{prefix}year": F.year(t).alias(f"{prefix}year"),
            f"{prefix}hour": F.hour(t).alias(f"{prefix}hour"),
            f"{prefix}minute": F.minute(t).alias(f"{prefix}minute"),
            f"{prefix}second": F.second(t).alias(f"{prefix}second")}


def quarter_end_flag(t: Column) -> Column:
    """1 for bars in March, June, September or December (the whole month), else 0."""
    return F.when(F.month(t) % 3 == 0, F.lit(1)).otherwise(F.lit(0))


def parse_mixed_date(text: Column) -> tuple[Column, Column]:
    """Parse 'YYYY-MM-DD HH:MM:SS' or a bare 'YYYY-MM-DD'; returns (time, is_bare_date)."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    full = F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))
    bare = F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))
    return F.coalesce(full, bare), full.isNull() & bare.isNotNull()
