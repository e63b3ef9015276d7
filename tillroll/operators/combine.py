"""Helpers for attaching aggregates and ranking rows.

Company-wide figures (totals, overall rates, the latest order date) are
attached as scalar subqueries: Spark computes each once and inlines the
value, so no report needs a cross join or a driver-side ``collect``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scalar_of(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` as a column usable in any expression."""
    return df.select(expr).scalar()


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (NULL keys form their own group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``limit`` after ``orderBy`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps its own best ``k`` rows, so
    only ``k`` rows per task reach the final merge. The rank window then
    runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
