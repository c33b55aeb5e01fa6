"""Profiling and KPI operators: counts, rates, summary statistics, correlations, box plots.

Every operator is one or two aggregates over its input; wide statistics are computed for
all columns in a single pass (scan sharing) rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from attriflow.operators.ranking import exact_quantiles

NUMERIC_TYPES = (IntegerType, LongType, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """int, bigint and double columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df`` as scalar
    subqueries (no join)."""
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def long_form(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value",
              cast: str | None = "double") -> DataFrame:
    """One row per (input row, column): ``name`` holds the column name, ``value`` its value."""
    entries = [
        F.struct(F.lit(c).alias(name), (F.col(c).cast(cast) if cast else F.col(c)).alias(value)) for c in cols
    ]
    return df.select(F.inline(F.array(*entries)))


def overview(df: DataFrame, label: str) -> DataFrame:
    """Rows, positives and their ratio; null labels stay in the denominator; 0.0 when empty."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("attrition_positive"))
    return agg.select(
        "rows",
        "attrition_positive",
        F.coalesce(F.try_divide(F.col("attrition_positive").cast("double"), F.col("rows").cast("double")), F.lit(0.0)).alias(
            "attrition_rate"
        ),
    )


def rate_aggregates(label: str) -> list[Column]:
    """``n`` (all rows), ``positives`` and ``attrition_rate`` (mean of non-null labels)."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.avg(F.col(label).cast("double")).alias("attrition_rate"),
    ]


def rate_by(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """``n``, positives and mean label per segment; null is a segment of its own."""
    return df.groupBy(*cols).agg(*rate_aggregates(label))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (null included) and each value's share of all rows.

    The share uses a window over the aggregated rows only (one per label value)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))).alias("share"))


def null_ranking(df: DataFrame, k: int = 10) -> DataFrame:
    """Null count and fraction per column (blank text is not null here), the ``k`` worst,
    ties by column name; ranked from 1. One aggregate over the table."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    long = agg.select("_rows", F.inline(F.array(*entries)))
    long = long.select(
        "column",
        "nulls",
        F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")), F.lit(0.0)).alias("fraction"),
    )
    order = [F.col("nulls").desc(), F.col("column").asc()]
    top = long.orderBy(*order).limit(k)
    return top.select("column", "nulls", "fraction", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int").alias("rank"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample deviation (null below two values), min, exact interpolated
    quartiles and max per numeric column; nulls ignored.

    The table is turned into long form ``(column, value)``: moments are one grouped
    aggregate over it, and quartiles come from per-value counts ranked with balanced
    running totals, so no column's values are ever held in memory together."""
    cols = list(cols or numeric_columns(df))
    long = long_form(df, cols)
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column"], names=["q25", "q50", "q75"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(moments, "column", "left").join(quartiles.drop("n"), "column", "left")
    return out.select(
        "column", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", F.when(F.col("count") >= 2, F.col("_std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def approx_quantiles(df: DataFrame, cols: Sequence[str] | None = None, probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every numeric column in one pass (Greenwald-Khanna sketches,
    rank error about ``1/accuracy`` of n); each is an actual value of its column. ``n`` exact."""
    cols = list(cols or numeric_columns(df))
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("n"),
            *[F.col(f"q{i}")[j].alias(f"q{int(round(p * 100))}") for j, p in enumerate(probs)],
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*entries)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, long form ``(x, y, r)``, over rows where both are
    non-null; null with fewer than two such rows or a constant column. Each unordered pair
    is computed once (so r(x, y) = r(y, x) exactly); the diagonal is 1.0 unless null.

    Every row contributes one (pair, x, y) entry per unordered pair and a grouped
    aggregate keeps four co-moment statistics per pair: a few compact aggregates instead
    of one very wide one, combined map-side."""
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = [
        F.struct(
            F.lit(i).alias("i"), F.lit(j).alias("j"),
            F.col(cols[i]).cast("double").alias("vx"), F.col(cols[j]).cast("double").alias("vy"),
        )
        for i, j in pairs
    ]
    stats = df.select(F.inline(F.array(*entries))).groupBy("i", "j").agg(
        F.regr_count("vy", "vx").alias("n"),
        F.regr_sxx("vy", "vx").alias("sxx"),
        F.regr_syy("vy", "vx").alias("syy"),
        F.regr_sxy("vy", "vx").alias("sxy"),
    )
    grid = df.sparkSession.createDataFrame(pairs, "i int, j int")
    stats = grid.join(stats, ["i", "j"], "left")
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    names = F.array(*[F.lit(c) for c in cols])
    both = F.array(
        F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
        F.struct(F.col("j").alias("a"), F.col("i").alias("b")),
    )
    oriented = stats.select(r.alias("r"), F.explode(F.array_distinct(both)).alias("p"))
    return oriented.select(
        F.element_at(names, F.col("p.a") + 1).alias("x"), F.element_at(names, F.col("p.b") + 1).alias("y"), "r"
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Box-plot numbers per (column, group): exact quartiles, whiskers at the most extreme
    values within 1.5 IQR of the box, and the count of values beyond them. Rows with a null
    group or value are ignored."""
    long = df.where(F.col(by).isNotNull()).select(
        F.col(by), F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column", by], names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    joined = long.join(q, ["column", by])
    whiskers = joined.groupBy("column", by).agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"),
    )
    with_w = joined.join(whiskers, ["column", by])
    outliers = with_w.groupBy("column", by).agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))).alias("outliers")
    )
    return (
        q.join(whiskers, ["column", by])
        .join(outliers, ["column", by])
        .select("column", by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")
    )


def retention_curves(df: DataFrame, groupings: Sequence[tuple[str, str | None]], years: str, label: str) -> DataFrame:
    """The share still there after each year, per segment of each ``(name, column)`` grouping (no
    column: one segment, null). Rows that have not left count up to their present years and then
    drop out of those at risk. Rows without ``years`` or ``label`` are left out."""
    segments = [F.struct(F.lit(name).alias("grouping"), (F.col(c) if c else F.lit(None)).cast("string").alias("segment")) for name, c in groupings]
    known = df.where(F.col(years).isNotNull() & F.col(label).isNotNull())
    counts = known.select(F.col(years).alias("years"), F.col(label).alias("_label"), F.inline(F.array(*segments)))
    counts = counts.groupBy("grouping", "segment", "years").agg(F.count("*").alias("n"), F.count_if(F.col("_label") == 1).alias("left"))
    # From here on a segment has one row for each distinct number of years.
    segment = Window.partitionBy("grouping", "segment").orderBy("years")
    at_risk = F.sum("n").over(segment.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    retained = F.product(F.lit(1.0) - F.col("left") / F.col("at_risk")).over(segment.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("at_risk", at_risk).select("grouping", "segment", "years", "at_risk", "left", retained.alias("retained"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (give a full tie-break), numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge of k rows per
    partition; the numbering window then runs over at most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest keys (null last) and the table's row count on each."""
    first = df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    return with_scalars(first, df.agg(F.count(F.lit(1)).alias("total_rows")))


def rate_rollup(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Rates for every roll-up level of ``cols`` (all, all but the last, ..., none).

    ``level`` counts the grouped columns; ungrouped columns are null, and a null at a
    grouped level is a real segment (told apart with ``grouping_id``)."""
    cols = list(cols)
    agg = df.rollup(*cols).agg(*rate_aggregates(label), F.grouping_id().alias("_gid"))
    level = F.lit(len(cols)) - F.bit_count(F.col("_gid"))
    return agg.select(level.cast("int").alias("level"), *cols, "n", "positives", "attrition_rate")


def answer_rates(df: DataFrame, questions: Sequence[str], label: str) -> DataFrame:
    """Rates per (question, answer) of several answer columns, null answers included."""
    long = df.select(
        F.col(label),
        F.inline(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).cast("int").alias("answer")) for q in questions])),
    )
    return long.groupBy("question", "answer").agg(*rate_aggregates(label))


def rate_by_band(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], label: str) -> DataFrame:
    """Rates per band of ``col`` (closed below, null in the top band) with the band's
    natural ordinal; bands without rows do not appear."""
    from attriflow.functions import band, band_order

    banded = df.withColumns({"band": band(col, edges, labels), "band_order": band_order(col, edges)})
    return banded.groupBy("band", "band_order").agg(*rate_aggregates(label))
