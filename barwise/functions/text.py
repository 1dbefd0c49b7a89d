"""Column builders for text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def lower_simple(text: Column | str) -> Column:
    """Lower case, character by character: the length stays, and a capital sigma gives the same letter everywhere."""
    return F.lower(F.translate(text, "İΣ", "iσ"))
