"""Column-level expressions: space trimming, lenient number parsing, flags and bands.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, nothing else. Spark's own
# string-to-double cast also accepts Java suffixes such as '4d', which are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def parse_number(c: str | Column) -> Column:
    """Trimmed text read as a double; null when it is not a plain decimal number."""
    t = trim_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Trimmed text read as a number and truncated toward zero ('3.7' is 3); null if unreadable."""
    return parse_number(c).try_cast("int")


def flag_equals(c: str | Column, value: str) -> Column:
    """1 when the value is exactly ``value``, 0 for other values, null for null."""
    return (_col(c) == F.lit(value)).cast("int")


def safe_ratio(num: str | Column, den: str | Column, eps: float = 0.0) -> Column:
    """``num / (den + eps)`` as double; null when either side is null or the divisor is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double") + F.lit(eps))


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band holding the value: bands are closed below and open above.

    ``labels`` has one more entry than ``edges``; values below the first edge get the first
    label and everything else, null included, falls through to the last label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs exactly one more label than edges")
    v = _col(c)
    expr = F.when(v < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(v < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_order(c: str | Column, edges: Sequence[float]) -> Column:
    """1-based ordinal of :func:`band`'s band, for natural ordering of band labels."""
    v = _col(c)
    expr = F.when(v < F.lit(edges[0]), F.lit(1))
    for i, edge in enumerate(edges[1:], start=2):
        expr = expr.when(v < F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1))
