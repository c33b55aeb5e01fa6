"""Cleaning, deduplication, derivation and joins.

All functions return lazy DataFrames; a chain of them collapses into a few projections
and one aggregate per deduplicated input when Catalyst plans it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from attriflow.functions import band, band_order, flag_equals, parse_int, parse_number, safe_ratio


def trim_strings(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Trim U+0020 spaces from every string column in one projection; other columns pass."""
    return df.select(
        *[
            F.trim(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in exclude
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def rename_if_present(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new) if old in df.columns and old != new else df


def normalize_key(df: DataFrame, key: str) -> DataFrame:
    """Rename the column that equals ``key`` ignoring case to exactly ``key``."""
    for c in df.columns:
        if c.lower() == key.lower() and c != key:
            return df.withColumnRenamed(c, key)
    return df


def cast_ints(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse the listed columns that exist to int; unreadable text becomes null ('3.7' is 3)."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_int(c) for c in present}) if present else df


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse the listed columns that exist to double; failures and NaN become null."""
    out = {}
    for c in cols:
        if c not in df.columns:
            continue
        v = F.col(c) if isinstance(df.schema[c].dataType, NumericType) else parse_number(c)
        v = v.cast("double")
        out[c] = F.when(~F.isnan(v), v)
    return df.withColumns(out) if out else df


def prefix_columns(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Add ``prefix`` to the listed columns that exist and do not already carry it."""
    mapping = {c: prefix + c for c in cols if c in df.columns and not c.startswith(prefix)}
    return df.withColumnsRenamed(mapping) if mapping else df


def dedup_by_key(df: DataFrame, key: str, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key value (null is one value); with ``order_by`` the greatest order wins.
    The order must be unique within a key (e.g. a file position or an id).

    Only a key's last row of each input partition is dealt out, so that a hot key never lands
    whole in one task. Rows are moved as they are and columns that no later step uses are not read.
    """
    if order_by is None:
        return df.dropDuplicates([key])
    order = [(F.col(c) if isinstance(c, str) else c).desc() for c in order_by]
    last = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_from_last", last).where("_from_last = 1").select(key, *[c for c in df.columns if c != key])


def encode_label(df: DataFrame, col: str, out: str, positive: str = "Yes", drop: bool = True) -> DataFrame:
    """``out`` is 1 for exactly ``positive``, 0 for other text, null for null.

    The text column is dropped by default so it cannot leak into features.
    """
    if col not in df.columns:
        return df
    df = df.withColumn(out, flag_equals(col, positive))
    return df.drop(col) if drop else df


def add_flag(df: DataFrame, col: str, value: str, out: str) -> DataFrame:
    return df.withColumn(out, flag_equals(col, value)) if col in df.columns else df


def annualize(df: DataFrame, col: str, out: str, factor: float = 12.0) -> DataFrame:
    return df.withColumn(out, F.col(col).cast("double") * F.lit(float(factor))) if col in df.columns else df


def add_ratio(df: DataFrame, num: str, den: str, out: str, eps: float = 1e-9) -> DataFrame:
    """``num / (den + eps)``: 0/0 gives 0, x/0 gives about x/eps, null if either is null."""
    if num not in df.columns or den not in df.columns:
        return df
    return df.withColumn(out, safe_ratio(num, den, eps))


def add_band(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    out: str,
    order_out: str | None = None,
) -> DataFrame:
    """Band label (and optionally its ordinal) of ``col``; null falls into the top band."""
    cols = {out: band(col, edges, labels)}
    if order_out:
        cols[order_out] = band_order(col, edges)
    return df.withColumns(cols)


def select_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[c for c in cols if c in df.columns])


def enrich(main: DataFrame, side: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Equi-join ``side`` onto ``main`` by ``key``: every main row stays (left join), the key
    appears once and first, null keys never match. Shared non-key names are rejected.

    No broadcast is forced: the side table grows with the main table, so the planner and
    adaptive execution choose between broadcast and sort-merge from measured sizes.
    """
    clash = (set(main.columns) & set(side.columns)) - {key}
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")
    return main.join(side, on=key, how=how)


def attach_attributes(predictions: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Left-join employee attributes onto predictions; predictions without a match keep nulls."""
    dim_key = dim_key or key
    if dim_key != key:
        dim = dim.withColumnRenamed(dim_key, key)
    return predictions.join(dim, on=key, how="left")


def ensure_row_id(df: DataFrame, key: str, out: str) -> DataFrame:
    """Use ``key`` as the row id, or number rows from 0 when the key column is absent.

    Numbering uses ``zipWithIndex``-style per-partition counts plus offsets, so it is
    dense, stable for a given input, and needs no single-partition window.
    """
    if key in df.columns:
        return df.withColumn(out, F.col(key))
    from attriflow.operators.ranking import running_totals

    numbered = running_totals(
        df.withColumn("_one", F.lit(1)).withColumn("_mono", F.monotonically_increasing_id()),
        order=[F.col("_mono")],
        sums=["_one"],
    )
    return numbered.withColumn(out, F.col("cum__one") - 1).drop("_one", "_mono", "cum__one", "total__one")


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep rows matching a predicate given as a Column or a SQL expression (pushed down
    to the scan when it only touches scanned columns)."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
