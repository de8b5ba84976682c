"""Test WARC bundle round trips, file format and random access using synthetic pages."""

import base64
import hashlib
import io
import re
import shutil

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    with_extra_columns,
    create_corpus_df,
    generate_words,
    join_words,
)
from tests.support import collect_sorted_tuples
from tickloom.llm.seekable import SeekableReader, SeekableWriter
from tickloom.llm.warc import read_index, read_warc, resolve_revisits, write_warc

PAGES = [
    *(
        (n, f"http://example.org/{n}", join_words(generate_words(n, 90)))
        for n in range(10, 60)
    ),
    (5, "http://example.org/a b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n"),
    (2, None, "é\r\n\r\nWARC/1.1\r\n"),
    (3, "http://example.org/", None),
    *[(4, "http://example.org/", "")] * 2,
    *[(6, "http://example.org/long", "x" * 300_000)] * 2,
    (None, None, ""),
]
ORIGINALS = {5: 2, 4: 3}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_extra_columns(
        create_corpus_df(spark, "pages", PAGES), "payload", "original"
    )
    write_warc(pages_df, str(archive_dir), frame_bytes=4000, bundle_bytes=9000)
    return archive_dir


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, folder):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = ORIGINALS.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    actual = collect_sorted_tuples(resolve_revisits(read_warc(spark, str(folder))))
    assert actual == sorted(expected, key=lambda row: row[0] or 0)


def test_bundles_are_standard_zstd_files_with_well_formed_records(folder):
    record_types = []
    bundle_paths = list((folder / "bundles").iterdir())
    for path in bundle_paths:
        with path.open("rb") as source:
            reader = zstandard.ZstdDecompressor().stream_reader(
                source, read_across_frames=True
            )
            data = reader.read()
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            data = rest[length + 4 :]
    assert record_types.count(b"warcinfo") == len(bundle_paths) > 1 and len(
        record_types
    ) == len(bundle_paths) + len(PAGES)


def test_record_lookup_does_not_read_other_frames(spark, folder, tmp_path):
    shutil.copytree(folder, copy_dir := tmp_path / "copy")
    index_df = (
        read_index(spark, str(copy_dir))
        .filter("page_id >= 10 AND frame > 0")
        .sort("page_id")
    )
    for path in (copy_dir / "bundles").iterdir():
        path.write_bytes(bytes(50) + path.read_bytes()[50:])
    records_df = read_warc(spark, str(copy_dir), index_df.limit(1))
    ((page_id, url, payload),) = collect_sorted_tuples(
        records_df, "page_id", "url", "payload"
    )
    assert (page_id, url, payload.decode()) in PAGES


def test_ignores_orphaned_bundle_and_rejects_archive_overwrite(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    pages_df = create_corpus_df(spark, "pages", rows)
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    (tmp_path / "bundles" / "half-written.warc.zst").write_bytes(b"\x28\xb5")
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages_df, str(tmp_path))
    record_types = collect_sorted_tuples(
        read_warc(spark, str(tmp_path)), "page_id", "record_type"
    )
    assert record_types == [
        (1, "response"),
        (2, "response"),
        (3, "response"),
        (4, "revisit"),
    ]


def test_seek_table_locates_each_record():
    sink = io.BytesIO()
    records = [b"a" * 6, b"b" * 4, b"c", b"d" * 30, b"e"]
    writer = SeekableWriter(sink, frame_bytes=10)
    assert list(map(writer.add, records)) == [(0, 0), (0, 6), (1, 0), (2, 0), (3, 0)]
    writer.finish()

    assert sink.getvalue()[-9:] == bytes.fromhex("04000000 00 b1ea928f")
    reader = SeekableReader(pa.BufferReader(sink.getvalue()))
    assert [reader.frame(index) for index in range(len(reader))] == [
        b"aaaaaabbbb",
        *records[2:],
    ]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(sink.getvalue()[:-1]))
