"""Keep the caller's columns apart from an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def set_aside(rows: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``rows`` with all columns but ``used`` under names that no operator has, and the columns
    that bring back the order and the names of before."""
    names = {c: c if c in used else f"_given{k}" for k, c in enumerate(rows.columns)}
    return rows.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]
