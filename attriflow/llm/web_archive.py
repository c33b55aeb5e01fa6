"""Writing pages as WARC archives and reading them back.

Pages are sorted by id and cut into shards of about equal payload; one task writes one
shard and starts a new file whenever the compressed size reaches a limit. Shards, file
names, headers and digests depend on the pages alone, so the same pages always give the
same files. A file is written under a temporary name and renamed when complete, and only
files named in the manifest belong to the archive: what a lost task leaves behind is never
read, and a task that runs again replaces its files with equal ones.

Executors open the archive's folder through Arrow's file systems (shared disks, HDFS, S3,
Google Cloud Storage).
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow.operators.ranking import running_totals
from attriflow.session import materialize, new_workspace

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Repeated payloads are few as a rule; up to this many are sent to every task.
SENT_DIGESTS = 100_000
MANIFEST = "file string, records long, bytes long, first_page long, last_page long"


def _record_id(page: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"


def warc_record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or f"urn:page:{page}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Page-ID": page,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": refers_to}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", 6, mtime=0)


def _write_files(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        temporary, out, rows, shard = f"{base}/_writing-{uuid.uuid4().hex}", None, [], None

        def close() -> None:
            out.close()
            store.move(temporary, f"{base}/{rows[-1]['file']}")

        for batch in batches:
            for row in batch.to_pylist():
                payload = (row["payload"] or "").encode("utf-8", "replace")
                record = warc_record(row["page"], row["url"], payload, row["digest"], row["refers_to"], date)
                if out is not None and rows[-1]["bytes"] + len(record) > file_bytes:
                    close()
                    out = None
                if out is None:
                    shard = row["shard"]
                    rows.append({"file": f"pages-{shard:06d}-{len(rows):05d}.warc.gz", "records": 0, "bytes": 0, "first_page": row["page"]})
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(temporary, compression=None)
                out.write(record)
                rows[-1] |= {"records": rows[-1]["records"] + 1, "bytes": rows[-1]["bytes"] + len(record), "last_page": row["page"]}
        if out is not None:
            close()
            yield pa.RecordBatch.from_pylist(rows)

    return write


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 1000,
    shard_bytes: int = 32 << 20,
    file_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record for each row of ``pages`` into ``folder``, a new folder.

    Of the pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id is a response and the others are revisits that refer to it; all others are
    responses. Ids are whole numbers; rows without an id are left out. A null payload counts as
    empty, a null URL is replaced by one made from the id. Repeated rows get a record each.
    ``date`` is the capture time written to every record.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    )
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    facts = materialize(rows.select("page", "digest", "size"), "pages")
    latest = facts.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page").alias("latest"), F.count("*").alias("pages"))
    latest = materialize(latest.where("pages > 1").select("digest", "latest"), "repeats")

    # The first page of each shard: one number for every ``shard_bytes`` of payload.
    placed = running_totals(facts.select("page", (F.col("size") + 1).alias("size")), [F.col("page")], ["size"])
    shard = F.floor((F.col("cum_size") - 1) / shard_bytes)
    firsts = np.array(sorted(r["first"] for r in placed.groupBy(shard.alias("shard")).agg(F.min("page").alias("first")).collect()), np.int64)

    @F.pandas_udf("int")
    def shard_of(page):
        return page.map(lambda x: int(np.searchsorted(firsts, x, "right")) - 1)

    few = latest.count() <= SENT_DIGESTS
    rows = rows.join(F.broadcast(latest) if few else latest, "digest", "left")
    refers_to = F.when((F.col("size") >= revisit_bytes) & (F.col("latest") != F.col("page")), F.col("latest"))
    rows = rows.select("page", "url", "payload", "digest", refers_to.alias("refers_to")).withColumn("shard", shard_of("page"))
    rows = rows.repartitionById(max(1, len(firsts)), "shard").sortWithinPartitions("page")
    rows.mapInArrow(_write_files(folder, file_bytes, date), MANIFEST).write.parquet(f"{folder}/manifest")


def _records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    while stream.readline():
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest: ``page_id``, ``url``, ``payload`` (null
    for revisits), ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A
    payload that does not match its digest raises an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for fields, block in _records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: payload of {fields['WARC-Record-ID']} does not match its digest")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    refers_to = fields.get("Refers-To-Page-ID")
                    rows.append(
                        {
                            "page_id": int(fields["Page-ID"]),
                            "url": fields["WARC-Target-URI"],
                            "payload": None if revisit else payload.decode(),
                            "payload_bytes": length,
                            "payload_digest": digest,
                            "record_type": fields["WARC-Type"],
                            "refers_to": int(refers_to) if refers_to else None,
                        }
                    )
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema({"page_id": number, "url": text, "payload": text, "payload_bytes": number, "payload_digest": text, "record_type": text, "refers_to": number})
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # Reading is spread by file, whatever the manifest's own files are.
    files = files.repartition(max(1, files.count()), "file")
    return files.mapInArrow(
        read, "page_id long, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and list what the archives hold."""
    folder = new_workspace(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
