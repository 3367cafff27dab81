"""Placeholder and zero filling of keys and measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.schema import DIMENSIONS, METRICS, PLACEHOLDER, ROLES


def fill_missing_keys(issues: DataFrame, columns: Iterable[str] = ROLES + DIMENSIONS) -> DataFrame:
    """Replace NULL with the placeholder '[]' in the roles and dimensions.

    Equality joins and groupings then treat a missing person or project as one value.
    Empty strings and all other columns are left as they are.
    """
    return issues.fillna(PLACEHOLDER, subset=list(columns))


def fill_missing_measures(df: DataFrame, columns: Iterable[str] = METRICS) -> DataFrame:
    """Replace NULL with 0.0 in the metric columns; other values, NaN included, are unchanged.

    ``coalesce`` rather than ``fillna``, which would also turn NaN into 0.
    """
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(0.0)) for name in columns})
