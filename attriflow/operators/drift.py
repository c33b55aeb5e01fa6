"""Drift between the distributions of consecutive periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stability_index(shares: Column, previous: Column) -> Column:
    """Population stability index of two arrays of shares: 0 for equal ones, the same when they
    change places."""
    terms = F.zip_with(shares, previous, lambda a, b: (a - b) * F.log(a / b))
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def compare_periods(binned: DataFrame, bins: int, order: str = "period", limit: float = 0.2) -> DataFrame:
    """Compare each period with the one before it.

    ``binned`` has ``source``, ``name``, ``period``, ``bin`` (0 to ``bins`` - 1) and ``order``, by
    which, then by text, the periods of a name follow each other. Half a row is added to each
    bin, so that empty ones have a share. Returns the rows of both periods, ``psi`` and
    whether it is above ``limit``; a name's first period has no row."""
    # The smallest of equal texts would need all rows sorted.
    first = [] if order == "period" else [F.min(order).alias("_order")]
    counts = binned.groupBy("source", "name", "period").agg(
        *first, F.count("*").alias("n"), F.array(*[F.count_if(F.col("bin") == i) for i in range(bins)]).alias("counts")
    )
    shares = F.transform("counts", lambda x: (x + 0.5) / (F.col("n") + 0.5 * bins))
    # One row per period is left here.
    before = Window.partitionBy("source", "name").orderBy(*["_order" for _ in first], "period")
    rows = counts.withColumn("shares", shares).select(
        "source", "name", "period", "n", "shares", *[F.lag(c).over(before).alias(f"previous_{c}") for c in ("period", "n", "shares")]
    )
    psi = stability_index(F.col("shares"), F.col("previous_shares"))
    rows = rows.where("previous_period is not null").withColumn("psi", psi)
    return rows.select("source", "name", "period", "previous_period", "n", "previous_n", "psi", (F.col("psi") > limit).alias("drifted"))
