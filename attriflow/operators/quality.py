"""Data-quality checks on raw inputs: keys, duplicates, missing values and target domains.

Checks come out as rows ``(input, check, column, value, failed)`` so they can be unioned,
stored and queried like any other table. Each input is scanned twice at most: once for
all per-column counts together and once for the duplicate-key aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from attriflow.operators.profile import with_scalars
from attriflow.session import materialize


class QualityGateError(Exception):
    """An input cannot be checked at all (unreadable, or without the key column)."""

    status = 2


def require_key(tables: Mapping[str, DataFrame], key: str) -> None:
    """Stop before any job if an input lacks the exact key column."""
    for name, df in tables.items():
        if key not in df.columns:
            raise QualityGateError(f"input {name!r} has no column {key!r}")


def is_missing(df: DataFrame, col: str) -> Column:
    """Null, or for text columns empty after trimming spaces."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, StringType):
        return c.isNull() | (F.trim(c) == F.lit(""))
    return c.isNull()


def duplicated_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of key values (null is one value) found on two or more rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.agg(F.count_if(F.col("_rows") > 1).alias("duplicate_keys"))


def check_rows(
    df: DataFrame,
    name: str,
    key: str,
    max_missing: float,
    domains: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """The checks of one input: null keys, duplicated key values, the missing fraction of
    every column (strictly above ``max_missing`` fails) and, as warnings, the number of
    distinct non-null values outside each allowed domain."""
    domains = {c: v for c, v in (domains or {}).items() if c in df.columns}
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(key).isNull()).alias("_null_keys")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    aggs += [
        F.count_distinct(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.col(c))).alias(f"_d{i}")
        for i, (c, allowed) in enumerate(domains.items())
    ]
    stats = with_scalars(df.agg(*aggs), duplicated_key_count(df, key))
    rows = F.col("_rows").cast("double")

    def entry(check: str, col: str | None, value: Column, failed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("input"),
            F.lit(check).alias("check"),
            F.lit(col).cast("string").alias("column"),
            value.cast("double").alias("value"),
            failed.alias("failed"),
        )

    entries = [
        entry("null_keys", key, F.col("_null_keys"), F.col("_null_keys") > 0),
        entry("duplicate_keys", key, F.col("duplicate_keys"), F.col("duplicate_keys") > 0),
    ]
    for i, c in enumerate(df.columns):
        frac = F.coalesce(F.try_divide(F.col(f"_m{i}").cast("double"), rows), F.lit(0.0))
        entries.append(entry("missing", c, frac, frac > F.lit(float(max_missing))))
    for i, c in enumerate(domains):
        entries.append(entry("domain", c, F.col(f"_d{i}"), F.lit(False)))
    return stats.select(F.inline(F.array(*entries)))


def gate_status(checks: DataFrame) -> DataFrame:
    """The closing row: ``failed`` (and value 1.0) when any check failed, else 0.0/false."""
    failed = F.coalesce(F.max(F.col("failed").cast("int")), F.lit(0)) == 1
    return checks.agg(failed.alias("failed")).select(
        F.lit("all").alias("input"),
        F.lit("status").alias("check"),
        F.lit(None).cast("string").alias("column"),
        F.when(F.col("failed"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
        F.col("failed"),
    )


def quality_gate(
    tables: Mapping[str, DataFrame],
    key: str,
    max_missing: float,
    domains: Mapping[str, Mapping[str, Sequence[str]]] | None = None,
) -> DataFrame:
    """All check rows of all inputs followed by the PASS/FAIL status row."""
    require_key(tables, key)
    checks = None
    for name, df in tables.items():
        rows = check_rows(df, name, key, max_missing, (domains or {}).get(name))
        checks = rows if checks is None else checks.unionByName(rows)
    checks = materialize(checks)
    return checks.unionByName(gate_status(checks))


def duplicate_key_detail(df: DataFrame, name: str, key: str) -> DataFrame:
    """Every key value (null is one value) on two or more rows, with its row count and the
    number of distinct versions among those rows (all columns compared, nulls equal)."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("rows") > 1).select(F.lit(name).alias("input"), key, "rows", "versions")


def version_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Keys (non-null) with two or more distinct rows, with the sorted names of the columns
    whose values differ across those rows (a null and a value differ)."""
    others = [c for c in df.columns if c != key]
    versions = df.where(F.col(key).isNotNull()).dropDuplicates(df.columns)
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        col = F.col(c)
        aggs.append(
            ((F.min(col) != F.max(col)) | ((F.count_if(col.isNull()) > 0) & (F.count(col) > 0))).alias(f"_d{i}")
        )
    per_key = versions.groupBy(key).agg(*aggs).where(F.col("versions") > 1)
    names = F.array(*[F.when(F.col(f"_d{i}"), F.lit(c)) for i, c in enumerate(others)])
    return per_key.select(key, "versions", F.array_sort(F.array_compact(names)).alias("differing_columns"))


def value_audit(df: DataFrame, col: str, allowed: Sequence[str], positive: str) -> DataFrame:
    """Every raw value of ``col`` (null included) with its row count, whether it is in the
    allowed domain exactly, and the label it becomes after trimming spaces."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    c = F.col(col)
    return counts.select(
        col,
        "rows",
        F.when(c.isNotNull(), c.isin(*allowed)).alias("in_domain"),
        (F.trim(c) == F.lit(positive)).cast("int").alias("label"),
    )


def coverage_gaps(main: DataFrame, side: DataFrame, key: str, side_id: str) -> DataFrame:
    """Keys of ``main`` with no ``side`` row ('no_survey', 0 rows) and keys of ``side`` that
    match no ``main`` row ('unknown_employee', distinct ``side_id`` count). Null keys are
    ignored on both sides; both are anti joins on the key."""
    main_keys = main.where(F.col(key).isNotNull()).select(key).distinct()
    side_keys = side.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct(side_id).alias("survey_rows"))
    missing = main_keys.join(side_keys, key, "left_anti").select(
        F.lit("no_survey").alias("kind"), key, F.lit(0).cast("bigint").alias("survey_rows")
    )
    unknown = side_keys.join(main_keys, key, "left_anti").select(F.lit("unknown_employee").alias("kind"), key, "survey_rows")
    return missing.unionByName(unknown)


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: rows that are null or blank text, and their fraction of all rows (0.0
    on an empty table). NaN is a value, not missing. One aggregate for all columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(df.columns)]
    long = df.agg(*aggs).select("_rows", F.inline(F.array(*entries)))
    return long.select(
        "column",
        "missing",
        F.coalesce(F.try_divide(F.col("missing").cast("double"), F.col("_rows").cast("double")), F.lit(0.0)).alias("fraction"),
    )


def columns_over_threshold(profile: DataFrame, max_fraction: float) -> DataFrame:
    """Columns of a :func:`missing_profile` whose fraction is strictly above the limit."""
    return profile.where(F.col("fraction") > F.lit(float(max_fraction)))


def domain_check(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """One row: whether ``col`` is present, whether all its non-null values are allowed,
    and the sorted distinct values that are not. An absent column gives present=false and
    valid=null. Distinct values are found with a grouped aggregate, not on the driver."""
    spark = df.sparkSession
    if col not in df.columns:
        return spark.createDataFrame([(False, None, [])], "present boolean, valid boolean, invalid_values array<string>")
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    bad = values.where(~F.col(col).isin(*allowed))
    summary = bad.agg(F.array_sort(F.collect_list(F.col(col).cast("string"))).alias("invalid_values"))
    return summary.select(
        F.lit(True).alias("present"), (F.size("invalid_values") == 0).alias("valid"), "invalid_values"
    )
