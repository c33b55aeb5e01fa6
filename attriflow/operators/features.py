"""Sampling and feature preparation: stratified splits and folds, class weights, and the
fitted preprocessor (mean imputation, uncentred scaling, one-hot encoding).

Splits and folds depend only on a seed and the key: rows are ordered within their class
by a 64-bit hash of (seed, key), and that order is cut at exact class quotas. Ranking
uses balanced running totals, so a class never lands whole in one task.

The preprocessor is fitted with aggregates (one pass for all numeric statistics, one for
all category values) and expressed as built-in MLlib stages, so a fitted pipeline saves
and loads with nothing but Spark on the classpath.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from attriflow.operators.ranking import dense_rank_rows

# While indexing, a value v is labelled '=' + v (MLlib attribute names must not be empty)
# and a missing value is labelled 'null'; these labels never appear in feature names.
VALUE_PREFIX = "="
NULL_CATEGORY = "null"
NULL_NAME = "(null)"


def seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (a handful of numbers, brought to the driver)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def class_quotas(counts: dict, fraction: float) -> dict:
    """Exactly ceil(fraction * n) rows shared out by class: floor of each class's share,
    then one more to the classes with the largest remainders."""
    n = sum(counts.values())
    if n == 0:
        return {}
    total = math.ceil(Fraction(str(fraction)) * n)
    base = {c: (total * k) // n for c, k in counts.items()}
    rest = total - sum(base.values())
    by_remainder = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    for c in by_remainder[:rest]:
        base[c] += 1
    return base


def _quota_expr(label: str, quotas: dict) -> Column:
    expr = None
    for c, q in quotas.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(q)) if expr is None else expr.when(F.col(label) == F.lit(c), F.lit(q))
    return expr if expr is not None else F.lit(0)


def stratified_split(df: DataFrame, label: str, key: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('test' or 'train'): within each class the rows with the smallest
    seeded hashes fill that class's test quota."""
    quotas = class_quotas(class_counts(df, label), test)
    ranked = dense_rank_rows(df.withColumn("_h", seeded_hash(key, seed)), order=[F.col("_h"), F.col(key)], by=[label], out="_r")
    split = F.when(F.col("_r") <= _quota_expr(label, quotas), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_r")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: rows dealt round-robin within their class in seeded-hash
    order, so per-class fold counts differ by at most one."""
    ranked = dense_rank_rows(df.withColumn("_h", seeded_hash(key, seed)), order=[F.col("_h"), F.col(key)], by=[label], out="_r")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % F.lit(k)).cast("int")).drop("_h", "_r")


def holdout_flag(df: DataFrame, key: str, fraction: float, seed: int, out: str = "_holdout") -> DataFrame:
    """Mark about ``fraction`` of rows, chosen by seeded hash (for early-stopping checks)."""
    bucket = F.pmod(seeded_hash(key, seed + 1), F.lit(1_000_000))
    return df.withColumn(out, bucket < F.lit(int(fraction * 1_000_000)))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """``(label, n_class, weight)`` with weight = n / (2 * n_class): both classes of a binary
    label count, also when the rows hold only one. The window runs over the per-class rows."""
    from pyspark.sql import Window

    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    w = Window.partitionBy(F.lit(0))
    return counts.select(
        label,
        "n_class",
        (F.sum("n_class").over(w).cast("double") / (2 * F.col("n_class"))).alias("weight"),
    )


def with_balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Add the balanced class weight of each row's label (a two-row table, broadcast)."""
    weights = balanced_weights(df, label).select(label, F.col("weight").alias(out))
    return df.join(F.broadcast(weights), label, "left")


def model_columns(df: DataFrame, exclude: Sequence[str], exclude_categorical: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns by type, in table order."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    categorical = [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude
        and f.name not in exclude_categorical
    ]
    return numeric, categorical


@dataclass
class Preprocessor:
    """Fitted statistics of the preprocessor and the pipeline that applies them."""

    numeric: list[str]
    categorical: list[str]
    impute: list[float | None]
    scale: list[float]
    vocabulary: list[list[str]]
    has_null: list[bool]
    pipeline: PipelineModel = field(repr=False)

    @property
    def numeric_outputs(self) -> list[str]:
        """Columns holding the imputed, scaled numeric features after the first stage."""
        return [f"__num_{i}" for i in range(len(self.numeric))]

    @property
    def index_outputs(self) -> list[str]:
        """Columns holding each categorical column's slot index (past the block: none)."""
        return [f"__idx_{i}" for i in range(len(self.categorical))]

    def feature_names(self) -> list[tuple[str, str, str | None]]:
        """``(feature, source_column, category)`` in vector order."""
        out = [(c, c, None) for c in self.numeric]
        for col, values, has_null in zip(self.categorical, self.vocabulary, self.has_null):
            out += [(f"{col}_{v}", col, v) for v in values]
            if has_null:
                out.append((f"{col}_{NULL_NAME}", col, None))
        return out


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v: float) -> str:
    return repr(float(v))


def one_hot_vocabulary(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``(position, feature, source_column, category)`` of every slot of the feature vector, in
    the order of :meth:`Preprocessor.feature_names`. Distinct values are numbered where they
    are; none pass through the driver."""
    schema = "position int, feature string, source_column string, category string"
    slots = train.sparkSession.createDataFrame([(i, c, c, None) for i, c in enumerate(numeric)], schema)
    if not categorical:
        return slots
    entries = [F.struct(F.lit(i).alias("_of"), F.lit(c).alias("source_column"), F.col(c).alias("category")) for i, c in enumerate(categorical)]
    values = train.select(F.inline(F.array(*entries))).distinct()
    ranked = dense_rank_rows(values, order=[F.col("_of").asc(), F.col("category").asc_nulls_last()], out="_r")
    return slots.unionByName(ranked.select(
        (F.col("_r") + (len(numeric) - 1)).cast("int").alias("position"),
        F.concat("source_column", F.lit("_"), F.coalesce("category", F.lit(NULL_NAME))).alias("feature"),
        "source_column",
        "category",
    ))


def fit_preprocessor(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                     features_col: str = "features") -> Preprocessor:
    """Fit imputation (mean of non-null values), scaling (population deviation after
    imputation, 1.0 for constant columns; not centred) and one-hot vocabularies (sorted
    training values, plus a slot for null when training rows have nulls; unseen values
    encode as all zeros)."""
    numeric, categorical = list(numeric), list(categorical)
    impute, scale = [], []
    if numeric:
        # Long form (column, value) and one grouped aggregate: compact and combined map-side.
        entries = [F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")) for i, c in enumerate(numeric)]
        stats = (
            train.select(F.inline(F.array(*entries)))
            .groupBy("i")
            .agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"), F.count("v").alias("k"), F.count(F.lit(1)).alias("n"))
            .collect()
        )
        by_col = {r["i"]: r for r in stats}
        for i in range(len(numeric)):
            r = by_col.get(i)
            mean, sd, k, n = (r["m"], r["s"], r["k"], r["n"]) if r else (None, None, 0, 0)
            impute.append(mean)
            s = sd * math.sqrt(k / n) if (sd is not None and n) else None
            scale.append(s if s else 1.0)

    vocabulary, has_null = [], []
    if categorical:
        entries = [F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in enumerate(categorical)]
        values = train.select(F.inline(F.array(*entries))).groupBy("i", "v").agg(F.count(F.lit(1)).alias("_c")).select("i", "v").collect()
        per_col = {i: [] for i in range(len(categorical))}
        nulls = {i: False for i in range(len(categorical))}
        for r in values:
            if r["v"] is None:
                nulls[r["i"]] = True
            else:
                per_col[r["i"]].append(r["v"])
        for i in range(len(categorical)):
            vocabulary.append(sorted(per_col[i]))
            has_null.append(nulls[i])
    return preprocessor(train, numeric, categorical, impute, scale, vocabulary, has_null, features_col)


def preprocessor(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], impute: Sequence[float | None], scale: Sequence[float],
                 vocabulary: Sequence[Sequence[str]], has_null: Sequence[bool], features_col: str = "features") -> Preprocessor:
    """The preprocessor with these statistics; of ``train`` only the columns are looked at."""
    num_out = [f"__num_{i}" for i in range(len(numeric))]
    cat_in = [f"__cat_{i}" for i in range(len(categorical))]
    idx_out = [f"__idx_{i}" for i in range(len(categorical))]
    ohe_out = [f"__ohe_{i}" for i in range(len(categorical))]
    exprs = [
        f"coalesce(CAST({_q(c)} AS DOUBLE), {_lit(impute[i] if impute[i] is not None else 0.0)}) / {_lit(scale[i])} AS {num_out[i]}"
        for i, c in enumerate(numeric)
    ]
    exprs += [
        f"CASE WHEN {_q(c)} IS NULL THEN '{NULL_CATEGORY}' ELSE concat('{VALUE_PREFIX}', {_q(c)}) END AS {cat_in[i]}"
        for i, c in enumerate(categorical)
    ]
    stages = [SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")]
    if categorical:
        labels = [[VALUE_PREFIX + x for x in v] + ([NULL_CATEGORY] if hn else []) for v, hn in zip(vocabulary, has_null)]
        # One indexer per column: the multi-column constructor pads label arrays of
        # different lengths with nulls.
        sample = stages[0].transform(train.limit(0))
        for lab, src, dst in zip(labels, cat_in, idx_out):
            indexer = StringIndexerModel.from_labels(lab, inputCol=src, outputCol=dst, handleInvalid="keep")
            stages.append(indexer)
            sample = indexer.transform(sample)
        stages.append(OneHotEncoder(inputCols=idx_out, outputCols=ohe_out, dropLast=True).fit(sample))
    stages.append(VectorAssembler(inputCols=num_out + ohe_out, outputCol=features_col))
    return Preprocessor(numeric, categorical, impute, scale, vocabulary, has_null, PipelineModel(stages))
