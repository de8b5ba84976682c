"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, indexed by record id.

An archive is a folder containing `bundles/*.warc.zst` and the Parquet table `index`, which stores
each record's bundle, frame and offset within the frame. Tasks write bundles directly, using file
names unique to each attempt, and return their index rows. Only bundles in the committed index
belong to the archive, so a failed or retried task leaves at worst an orphaned file.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.chunks import MEGABYTE, chunks
from tickloom.llm.seekable import SeekableReader, SeekableWriter
from tickloom.session import materialize
from tickloom.sources.files import Folder

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# The standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:blank"
_MAX_RECORDS_PER_BUNDLE = 100_000
_FRAMES_PER_READ = 16


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = MEGABYTE // 2,
    bundle_bytes: int = 1024 * MEGABYTE,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` into a new archive.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages with the same
    payload of at least `min_revisit_bytes`, the smallest id is written as a response and the rest
    as revisits. Rows that share that id, or have a null id, are all responses. A null URL becomes
    `about:blank`, and invalid URL characters are percent-encoded. Other columns are ignored.
    `captured_at` defaults to now.

    The folder must be accessible to both Spark and `pyarrow.fs`, and must not contain an index yet.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundles = _get_bundles_uri(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for chunk in chunks(batches, "payload") for row in chunk.to_pylist()
        )
        for first_row in rows:
            yield _write_bundle(
                chain([first_row], rows), bundles, date, frame_bytes, bundle_bytes
            )

    index = _mark_duplicate_pages(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's index of record locations."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_warc(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Parse all records of an archive, or only those whose `record_id` is in `record_ids`.

    Only the frames containing them are read, and large bundles are split across tasks. Response
    payloads are validated against their digests. A revisit has no payload, and its `refers_to`
    holds a response's record id.
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    # Index rows are far smaller than their records, so base the parallelism on record size.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // (128 * MEGABYTE)
    )
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", expr(f"frame DIV {_FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(
            partial(_read_records, _get_bundles_uri(spark, folder)),
            from_arrow_schema(RECORD_SCHEMA),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and digest, plus the original page id for revisits."""
    sizes = records.withColumn("payload_bytes", octet_length("payload").cast("long"))
    sizes = materialize(sizes.drop("payload", "url"), "records")
    is_revisit = col("record_type") == "revisit"
    responses = sizes.where(~is_revisit)
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes"
    )
    revisits = (
        sizes.where(is_revisit)
        .selectExpr(
            "page_id", "payload_digest", "record_type", "refers_to AS record_id"
        )
        .join(originals.distinct(), "record_id", "left")
    )
    resolved = responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        revisits
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _get_bundles_uri(spark: SparkSession, folder: str) -> str:
    return Folder(spark, folder).uri("bundles")


def _mark_duplicate_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column identifying the page that each revisit duplicates.

    Duplicates are detected from payload hashes alone. The result is joined back on both id and
    hash, so that a payload shared by a large fraction of the pages doesn't skew the join.
    """
    rows = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit(_NO_URL)).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    meets_min_size = octet_length("payload") >= min_revisit_bytes
    hashes = materialize(
        rows.where(meets_min_size).drop("payload").dropna(), "payload-hashes"
    )
    originals = hashes.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    revisits = (
        hashes.join(materialize(originals.where("pages > 1"), "originals"), "content")
        .where("page_id > original.page_id")
        .select("page_id", "content", "original")
        .distinct()
    )
    return rows.join(revisits, ["page_id", "content"], "left")


def _write_bundle(
    pages: Iterable[dict], bundles: str, date: str, frame_bytes: int, bundle_bytes: int
) -> pa.RecordBatch:
    """Write pages until the bundle is full, and return their index rows."""
    filesystem, folder = fs.FileSystem.from_uri(bundles)
    filesystem.create_dir(folder)
    filename = f"{uuid.uuid4().hex}.warc.zst"
    entries = []
    with filesystem.open_output_stream(
        f"{folder}/{filename}", compression=None
    ) as sink:
        writer = SeekableWriter(sink, frame_bytes)
        writer.add(_build_warcinfo_record(filename, date))
        for page in pages:
            record_id = _make_record_id(page, page["content"])
            record = _build_page_record(page, record_id, date)
            entries.append(
                (record_id, page["page_id"], filename, *writer.add(record), len(record))
            )
            if sink.tell() >= bundle_bytes or len(entries) == _MAX_RECORDS_PER_BUNDLE:
                break
        writer.finish()
    return pa.record_batch(list(map(list, zip(*entries))), schema=INDEX_SCHEMA)


def _make_record_id(page: dict, content_hash: bytes) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['url']} {page['page_id']} {content_hash.hex()}"
    ).urn


def _compute_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_header_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tickloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, record_id: str, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{_make_record_id(original, page['content'])}>",
        "WARC-Refers-To-Target-URI": _encode_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields, http_headers)


def _read_records(
    bundles: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(bundles)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for filename, bundle_entries in groupby(entries, key=lambda entry: entry["bundle"]):
        with filesystem.open_input_file(f"{folder}/{filename}") as source:
            reader = SeekableReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, key=lambda entry: entry["frame"]
            ):
                frame = reader.frame(frame_index)
                spans = ((entry["offset"], entry["length"]) for entry in frame_entries)
                records = [
                    _parse_record(frame[start : start + length])
                    for start, length in spans
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("the index does not point at a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _compute_digest(payload) != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }
