"""CSV exports that arrive as whole files in a column, and their merge into a master table.

Spark's own CSV reader is lenient: it keeps what it can of a broken file. A delivery that broke
off in transfer must not change any employee, so files are read strictly here: a file with
broken quoting or an unusable header is set aside whole, a record with a wrong number of
fields or no key alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field, quoted or not, and what ends it: a comma, a line end or the end of the file.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|((?:[^",\r\n]|\r(?!\n))*))(,|\r?\n|\Z)')
_INTEGER = r"^ *-?[0-9]+ *\z"
# Columns that tell which record of which file a row comes from, in order of arrival.
ARRIVAL = ("delivered_at", "file_id", "position")


def parse_csv(content: str) -> list[list[str]] | None:
    """The records of a file, blank lines skipped; None if its quoting is broken."""
    records, fields, at = [], [], 0
    while at < len(content) or fields:
        match = _FIELD.match(content, at)
        if match is None:
            return None
        quoted, plain, end = match.groups()
        at = match.end()
        if end != "," and not fields and quoted is None and not plain:
            continue
        fields.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != ",":
            records.append(fields)
            fields = []
    return records


def _fault(records: list[list[str]] | None, key: str) -> str | None:
    """Why a whole file is rejected."""
    if records is None:
        return "broken quoting"
    header = records[0] if records else []
    if key not in header:
        return f"no {key} in the header"
    return "repeated name in the header" if len(set(header)) < len(header) else None


def read_records(files: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """The records of all ``files`` (``file_id``, ``delivered_at``, ``content``): where they come
    from, their ``fields`` in the order of ``columns``, and ``reason``, which is null for
    accepted ones. A rejected file is one row without a position; its text is in the first field.
    Empty fields are null."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                content = batch.column("content")[i].as_py() or ""
                records = parse_csv(content)
                reason = _fault(records, key)
                if reason:
                    places, rows, reasons = [None], [[content]], [reason]
                else:
                    header, *records = records
                    at = [header.index(name) if name in header else None for name in columns]
                    places = list(range(1, len(records) + 1))
                    reasons = [None if len(x) == len(header) else f"{len(x)} fields instead of {len(header)}" for x in records]
                    rows = [x if bad else [None if k is None else x[k] or None for k in at] for x, bad in zip(records, reasons)]
                own = batch.slice(i, 1).take(pa.array([0] * len(rows), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [own.column("delivered_at"), own.column("file_id"), pa.array(places, pa.int32()), pa.array(rows, pa.list_(pa.string())), pa.array(reasons, pa.string())],
                    [*ARRIVAL, "fields", "reason"],
                )

    schema = "delivered_at timestamp, file_id bigint, position int, fields array<string>, reason string"
    records = files.select("file_id", "delivered_at", "content").mapInArrow(split, schema)
    number = F.col("fields")[list(columns).index(key)]
    no_key = F.col("reason").isNull() & ~F.coalesce(number.rlike(_INTEGER) & F.trim(number).try_cast("bigint").isNotNull(), F.lit(False))
    return records.withColumn("reason", F.when(no_key, f"{key} is no integer").otherwise(F.col("reason")))


def _typed(field: Column, kind: str) -> Column:
    """Whole numbers within the range of their type, null otherwise; text as it is."""
    return field if kind == "string" else F.when(field.rlike(_INTEGER), F.trim(field).try_cast(kind))


def accepted_rows(records: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """The accepted ones of :func:`read_records` as typed rows, with where they come from."""
    fields = [_typed(F.col("fields")[i], kind).alias(name) for i, (name, kind) in enumerate(layout)]
    return records.where("reason is null").select(*fields, *ARRIVAL)


def merge_rows(master: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``master`` with each employee's last row by arrival, whole. Both have the same columns,
    :data:`ARRIVAL` among them; rows that were never delivered have none and yield to any
    that was. Merging rows that are in the master already changes nothing. Rows without a
    key are left out."""
    both = master.unionByName(rows).where(F.col(key).isNotNull())
    columns = [c for c in both.columns if c != key]
    # Combined before the shuffle, so an employee with very many records is no burden.
    last = F.max_by(F.struct(*columns), F.struct(F.col("delivered_at").isNotNull().alias("delivered"), *ARRIVAL))
    return both.groupBy(key).agg(last.alias("last")).select(key, "last.*").select(*both.columns)
