"""Read and write Zstandard's seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _SIZES, _FOOTER = "<II", "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Buffers records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._sink.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(struct.pack(_SIZES, len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Provides random access to frames, reading only the seek table up front."""

    def __init__(self, source: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER)
        footer_start = max(source.size() - footer_size, 0)
        footer = source.read_at(footer_size, footer_start).ljust(footer_size)
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_format = _SIZES + "I" * bool(flags & _CHECKSUM_FLAG)
        table_size = num_frames * struct.calcsize(entry_format)
        entries = struct.iter_unpack(
            entry_format, source.read_at(table_size, footer_start - table_size)
        )
        self._source = source
        self._starts = list(accumulate((entry[0] for entry in entries), initial=0))
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at `index`."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
