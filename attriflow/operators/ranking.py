"""Exact running totals, ranks and quantiles that never put a whole group in one task.

A window ordered within a group runs in one task per group. With two classes, a handful
of scoring runs or a single global order, that is one task sorting a large share of the
data. :func:`running_totals` computes the same inclusive running sums with balanced work:

1. range-partition the rows on (group, order) into ``blocks`` balanced blocks (Spark
   samples the keys, so block sizes follow the data, not the value range), and
   checkpoint them so the block of every row is fixed;
2. total each (group, block): a table with at most ``blocks + groups`` rows;
3. turn those totals into per-block offsets with a window over that small table;
4. add the offset to a running sum taken within each (group, block).

Every step is a DataFrame operation; the only rows a single task sees are one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attriflow.session import materialize

BLOCK = "_block"
TASK_ROWS = 500_000


def _blocks(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return blocks
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` over so many tasks that each gets about :data:`TASK_ROWS` rows of
    ``rows`` at most, so that what a task sorts or groups does not grow with the table."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(tasks, *keys)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how="inner").drop(*[f"_r_{k}" for k in keys])


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Sequence[str],
    by: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add ``cum_<s>`` (inclusive running sum in ``order`` within ``by``) and ``total_<s>``.

    ``order`` should be unique within each group; rows that tie are summed in an
    unspecified order. Null group values form their own group.
    """
    by = list(by)
    n = _blocks(df, blocks)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in by], *order).withColumn(
        BLOCK, F.spark_partition_id()
    )
    ranged = materialize(ranged)

    block_totals = ranged.groupBy(*by, BLOCK).agg(*[F.sum(s).alias(f"_bt_{s}") for s in sums])
    group = [F.col(c) for c in by] or [F.lit(0)]
    before = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = block_totals.select(
        *by,
        BLOCK,
        *[F.coalesce(F.sum(f"_bt_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        *[F.sum(f"_bt_{s}").over(whole).alias(f"total_{s}") for s in sums],
    )

    within = Window.partitionBy(*by, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = _null_safe_join(ranged, offsets, [*by, BLOCK])
    return joined.select(
        *df.columns,
        *[(F.sum(s).over(within) + F.col(f"_off_{s}")).alias(f"cum_{s}") for s in sums],
        *[F.col(f"total_{s}") for s in sums],
    )


def dense_rank_rows(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within ``by`` (``order`` must be unique per group).
    There should be few groups.

    Rows are dealt out and written once, each with its place in its block. What has to be added
    to the places of a block is one small table, so whole rows are not moved again."""
    by = list(by)
    keys = [*[F.col(c).asc_nulls_last() for c in by], *order]
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(_blocks(df, None), *keys).sortWithinPartitions(*keys).withColumn("_place", place)
    # The upper bits of a place are the number of its block.
    ranged = materialize(ranged.withColumn(BLOCK, F.shiftright("_place", 33).cast("int")))
    before = Window.partitionBy(*([F.col(c) for c in by] or [F.lit(0)])).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*by, BLOCK).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    starts = materialize(starts.select(*by, BLOCK, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_add")))
    return _null_safe_join(ranged, F.broadcast(starts), [*by, BLOCK]).select(*df.columns, (F.col("_place") + F.col("_add")).alias(out))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles by linear interpolation: with sorted values x0..x(n-1), quantile p
    lies at position p(n-1) between its neighbours. Nulls are ignored.

    Values are first counted per distinct value (combined map-side), then ranked with
    :func:`running_totals`, so memory never holds a group's values at once. Returns one row
    per group with ``n`` and one column per probability (``names`` or ``q<p>``).
    """
    by = list(by)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(counts, order=[F.col(value).asc()], sums=["_n"], by=by)
    start = F.col("cum__n") - F.col("_n")
    end = F.col("cum__n") - 1
    aggs = [F.first("total__n").alias("n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("total__n") - 1).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo) & (lo <= end), F.col(value).cast("double"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((start <= hi) & (hi <= end), F.col(value).cast("double"))).alias(f"_hi_{name}"))
        aggs.append(F.first(pos - lo).alias(f"_fr_{name}"))
    per_group = cum.groupBy(*by).agg(*aggs)
    return per_group.select(
        *by,
        "n",
        *[
            (F.col(f"_lo_{m}") + (F.col(f"_hi_{m}") - F.col(f"_lo_{m}")) * F.col(f"_fr_{m}")).alias(m)
            for m in names
        ],
    )
