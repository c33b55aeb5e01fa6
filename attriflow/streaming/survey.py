"""Streaming jobs over survey submissions as they land.

Submissions arrive as Parquet files in arrival (``received_at``) order. Every job reads
them with Spark's file stream source, keeps its progress and state in a checkpoint
folder, and writes through ``foreachBatch`` with the micro-batch id as a partition that
is overwritten, so a batch replayed after a failure replaces its own output instead of
adding to it. A stopped job restarts from its checkpoint without loss or double counting.

Repeated deliveries of a submission are identical rows. They are removed by ``response_id``
without a watermark, because files can be read in any order and a watermark would drop
whatever lies behind the newest row. The ids seen so far are state that grows with the
submissions; it is kept on disk (RocksDB) and spread over the executors.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.functions import parse_int, trim_spaces

BATCH = "batch_id"
FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as it is, or for a single file a
    glob that matches exactly that file."""
    base = path.rstrip("/")
    if os.path.splitext(base)[1] and not any(ch in base for ch in "*?["):
        head, tail = base[:-1], base[-1]
        return f"{head}[{tail}]"
    return base


def submissions(spark: SparkSession, source: str, schema, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The deduplicated stream of submissions from ``source`` (folder, glob or file).
    A landing folder may hold one subfolder per upload; files are found recursively."""
    raw = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(stream_path(source))
    )
    return raw.dropDuplicates(["response_id"])


def _run(stream: DataFrame, mode: str, writer, checkpoint: str) -> None:
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKS_DB)
    try:
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception:
        return spark.createDataFrame([], schema + f", {BATCH} int")


# Current answers: one row per employee, latest submission wins.

ANSWER_COLUMNS = [f"survey_{a}" for a in P.SURVEY_ANSWERS]
CURRENT_SCHEMA = (
    "EmployeeNumber bigint, response_id bigint, wave string, submitted_at timestamp, "
    + ", ".join(f"{c} int" for c in ANSWER_COLUMNS)
    + ", submissions bigint"
)


def latest_per_employee(subs: DataFrame, key: str = P.KEY) -> DataFrame:
    """Stateful aggregate per key: the winning submission (latest ``submitted_at``, then
    highest ``response_id``) with parsed answers, and the number of submissions. Late
    arrivals update their key's state whenever they come."""
    parsed = subs.where(F.col(key).isNotNull()).select(
        key, "response_id", "wave", "submitted_at", *[parse_int(a).alias(f"survey_{a}") for a in P.SURVEY_ANSWERS]
    )
    won = parsed.groupBy(key).agg(
        F.max_by(
            F.struct("response_id", "wave", "submitted_at", *ANSWER_COLUMNS), F.struct("submitted_at", "response_id")
        ).alias("w"),
        F.count(F.lit(1)).alias("submissions"),
    )
    return won.select(key, "w.response_id", "w.wave", "w.submitted_at", *[F.col(f"w.{c}") for c in ANSWER_COLUMNS], "submissions")


def ingest_current_answers(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Run the ingestion until the available files are processed. Each micro-batch's
    updated employees go to the table's change log under that batch's id."""
    stream = latest_per_employee(submissions(spark, source, schema, max_files_per_trigger))
    _run(stream, "update", lambda df, bid: _write_batch(df, bid, f"{table}/changes"), checkpoint)


def current_answers(spark: SparkSession, table: str, key: str = P.KEY) -> DataFrame:
    """The current-answers table: per employee, its row from the latest batch that
    updated it (the change log compacted on read)."""
    changes = _read_batches(spark, f"{table}/changes", CURRENT_SCHEMA)
    cols = [c for c in changes.columns if c not in (key, BATCH)]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}") for c in cols])


# Validation into a clean table and a quarantine.

VALIDATION_SCHEMA = "response_id bigint, EmployeeNumber bigint, status string, reason string, received_at timestamp"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def rejection_reason(answers: list[str], key: str = P.KEY) -> Column:
    """The first failing check: null key, a missing or blank answer, an answer that is not
    an integer, an integer outside 1 to 5. Null when the submission is valid."""
    trimmed = [trim_spaces(a) for a in answers]
    missing = F.lit(False)
    not_int = F.lit(False)
    out_of_range = F.lit(False)
    for t in trimmed:
        missing = missing | t.isNull() | (t == F.lit(""))
        not_int = not_int | ~t.rlike(INTEGER_PATTERN)
        v = t.try_cast("bigint")
        out_of_range = out_of_range | v.isNull() | (v < 1) | (v > 5)
    return (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(missing, F.lit("missing_answer"))
        .when(not_int, F.lit("not_integer"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def validated(subs: DataFrame, key: str = P.KEY) -> DataFrame:
    reason = rejection_reason(list(P.SURVEY_ANSWERS), key)
    return subs.select(
        "response_id",
        key,
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
        "received_at",
    )


def ingest_validated(spark: SparkSession, source: str, schema, clean: str, quarantine: str, checkpoint: str,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Append valid submissions to ``clean`` and rejected ones, with their reason, to
    ``quarantine``; each micro-batch writes its own partition of both tables."""

    def write(df: DataFrame, bid: int) -> None:
        rows = df.persist()
        _write_batch(rows.where(F.col("status") == "valid"), bid, clean)
        _write_batch(rows.where(F.col("status") != "valid"), bid, quarantine)
        rows.unpersist()

    _run(validated(submissions(spark, source, schema, max_files_per_trigger)), "append", write, checkpoint)


def validation_results(spark: SparkSession, clean: str, quarantine: str) -> DataFrame:
    cols = ["response_id", P.KEY, "status", "reason", "received_at"]
    return (
        _read_batches(spark, clean, VALIDATION_SCHEMA).select(*cols)
        .unionByName(_read_batches(spark, quarantine, VALIDATION_SCHEMA).select(*cols))
    )


# Daily submission counts with a lateness window.

DAILY_SCHEMA = "day date, accepted bigint, dropped_late bigint, respondents bigint"
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_counts(subs: DataFrame, lateness_days: int = 7, key: str = P.KEY) -> DataFrame:
    """Per day of answering (UTC): submissions received at most ``lateness_days`` after
    the end of the day are accepted, the rest are dropped as late; respondents counts
    distinct keys among accepted submissions.

    Respondents are counted from a second branch that keeps the first accepted
    submission of each (day, key): that de-duplication state is spread over the state
    store by key, so no day's respondents are ever held in one place. The aggregate keeps
    three counters per day."""
    day = utc_day("submitted_at")
    deadline = (F.unix_date(day).cast("bigint") + F.lit(1 + lateness_days)) * F.lit(MICROS_PER_DAY)
    rows = subs.select(
        day.alias("day"),
        (F.unix_micros(F.col("received_at")) <= deadline).alias("_ok"),
        F.col(key),
        F.col("received_at"),
    )
    tagged = rows.select("day", "received_at", F.when(F.col("_ok"), "accepted").otherwise("late").alias("_kind"))
    firsts = (
        rows.where(F.col("_ok") & F.col(key).isNotNull())
        .dropDuplicates(["day", key])
        .select("day", "received_at", F.lit("respondent").alias("_kind"))
    )
    return tagged.unionByName(firsts).groupBy("day").agg(
        F.count_if(F.col("_kind") == "accepted").alias("accepted"),
        F.count_if(F.col("_kind") == "late").alias("dropped_late"),
        F.count_if(F.col("_kind") == "respondent").alias("respondents"),
        F.max("received_at").alias("_last_received"),
    )


def ingest_daily_counts(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                        lateness_days: int = 7, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Maintain the per-day counts. After each micro-batch, days whose lateness window
    has passed (relative to the latest arrival seen) are written to ``<table>/closed``
    (rewritten if a late, dropped submission changes them), and the full current counts
    to ``<table>/current``."""

    def write(df: DataFrame, bid: int) -> None:
        days = df.persist()
        progress = days.agg(F.max("_last_received")).first()[0]
        out = days.drop("_last_received")
        if progress is not None:
            window_end = F.unix_micros(F.lit(progress))
            deadline = (F.unix_date(F.col("day")).cast("bigint") + F.lit(1 + lateness_days)) * F.lit(MICROS_PER_DAY)
            closed = out.where(deadline < window_end)
            (closed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
             .parquet(f"{table}/closed"))
        out.coalesce(1).write.mode("overwrite").parquet(f"{table}/current")
        days.unpersist()

    subs = submissions(spark, source, schema, max_files_per_trigger)
    _run(daily_counts(subs, lateness_days), "complete", write, checkpoint)


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{table}/current")
    except Exception:
        return spark.createDataFrame([], DAILY_SCHEMA)
