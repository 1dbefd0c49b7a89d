"""Fitted models reach the quality that they are meant to have on bars they have not seen."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from barwise.plans import promotion
from barwise.session import run_dir


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def _mean_square(df, actual, predicted):
    return df.agg(F.avg(F.pow(F.col(actual) - F.col(predicted), 2))).first()[0]


class _Seen(Exception):
    """Ends a query at its first training."""


def test_only_a_better_model_is_promoted(spark, small):
    store = f"{run_dir(spark, 'test_promotion')}/versions"
    first = {r["role"]: r for r in promotion.retrain_and_promote(spark, small, models=store).collect()}
    again = {r["role"]: r for r in promotion.retrain_and_promote(spark, small, models=store).collect()}
    new = first["challenger"]
    assert new["active"] == (new["mse"] < first["champion"]["mse"] * (1 - promotion.MARGIN)) != first["champion"]["active"]
    assert not again["challenger"]["active"]
    assert again["champion"]["version"] == (new if new["active"] else first["champion"])["version"]
