"""Calibration of scores by a monotone fit to known outcomes.

The best non-decreasing function pools neighbouring scores until the means of the pools rise.
Pools may be formed in any order, so the scores are cut into contiguous blocks, pooled there,
and only the pools of the blocks are pooled once more per group. With 0/1 labels, n rows
leave fewer than 2 n^(2/3) pools, since different rising means need ever more rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POOL = ["low", "high", "rows", "hits"]


def pool(parts: np.ndarray) -> np.ndarray:
    """Merge neighbours (``low``, ``high``, ``rows``, ``hits``, in order) until their means rise."""
    out: list[list[float]] = []
    for low, high, rows, hits in parts.tolist():
        while out and out[-1][3] * rows >= hits * out[-1][2]:
            low, _, more, also = out.pop()
            rows, hits = rows + more, hits + also
        out.append([low, high, rows, hits])
    return np.array(out).reshape(-1, 4)


def monotone_fit(scored: DataFrame, by: str, score: str = "proba", label: str = "label") -> DataFrame:
    """The non-decreasing function of ``score`` that is closest to the 0/1 ``label`` in squares, per
    value of ``by``: its pools with ``low`` and ``high`` score, ``rows`` and ``hits``. Their mean is
    the function's value. Rows without a score or label are left out."""
    known = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = known.groupBy(by, F.col(score).alias("low")).agg(F.count("*").cast("double").alias("rows"), F.sum(label).cast("double").alias("hits"))
    ranged = counts.repartitionByRange(by, "low").sortWithinPartitions(by, "low").select(by, "low", F.col("low").alias("high"), "rows", "hits")

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[object, np.ndarray] = {}
        for batch in batches:
            for group, rows in batch.groupby(by, sort=False):
                held[group] = pool(np.concatenate((held.get(group, np.zeros((0, 4))), rows[_POOL].to_numpy(float))))
        for group, pools in held.items():
            yield pd.DataFrame(pools, columns=_POOL).assign(**{by: group})[[by, *_POOL]]

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        pools = pool(rows.sort_values("low")[_POOL].to_numpy(float))
        return pd.DataFrame(pools, columns=_POOL).assign(**{by: rows[by].iloc[0]})[[by, *_POOL]]

    schema = f"{by} {counts.schema[by].dataType.simpleString()}, low double, high double, rows double, hits double"
    return ranged.mapInPandas(within, schema).groupBy(by).applyInPandas(across, schema)


def apply_fit(scored: DataFrame, fit: DataFrame, by: str, score: str = "proba", out: str = "calibrated", keep: Sequence[str] = ()) -> DataFrame:
    """``by``, ``keep``, ``score`` and the fitted value ``out`` of each row. Between pools the value
    is linear, outside of all it is that of the nearest. Groups without a fit get null.

    The pools go to every task; see above for how few they are."""
    steps = {group: rows.sort_values("low") for group, rows in fit.toPandas().groupby(by)}
    curves = {}
    for group, rows in steps.items():
        ends = rows[["low", "high"]].to_numpy().ravel()
        values = np.repeat((rows["hits"] / rows["rows"]).to_numpy(), 2)
        first = np.concatenate(([True], ends[1:] != ends[:-1]))
        curves[group] = ends[first], values[first]
    shared = scored.sparkSession.sparkContext.broadcast(curves)
    rows = scored.select(by, *keep, F.col(score).cast("double").alias(score))

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[out] = np.nan
            for group, at in batch.groupby(by).groups.items():
                if group in shared.value:
                    batch.loc[at, out] = np.interp(batch.loc[at, score].to_numpy(float), *shared.value[group])
            yield batch

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    found = rows.mapInPandas(value, f"{schema}, {out} double")
    return found.withColumn(out, F.when(~F.isnan(out), F.col(out)))
