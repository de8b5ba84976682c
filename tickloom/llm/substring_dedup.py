"""Removing passages that an earlier document has too, with a count-min sketch as prefilter.

A sketch that tells repeated windows from single ones must grow with the corpus, so it is never
collected or broadcast. It is cut into shards by hash, each of which fits one task.

1. Each chunk of a partition sends its sketch in sparse form: a 32-bit code per window, from which
   the window's counters follow. A shard adds up all of them and tells the documents which of
   their windows it estimates to be repeated. It can overestimate, but never underestimate.
2. Only those windows are grouped exactly, by 96-bit fingerprint, to find their first document.
3. Every later document loses the words that such windows cover.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tickloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    stable_argsort,
)
from tickloom.llm.chunks import (
    MEGABYTE,
    chunks,
    rename_columns_by_position,
    make_unique_column_name,
    with_computed_columns,
)
from tickloom.llm.parcels import (
    SHARD_BLOCK_SCHEMA,
    pack_shard_blocks,
    map_shards,
    assign_shards,
    unpack_shard_column,
)
from tickloom.llm.words import Words, hash_ngrams, split_words
from tickloom.session import materialize

_FINGERPRINT_DTYPE = np.dtype([("hash", "<u8"), ("check", "<u4")])
_CHUNK_BYTES = 4 * MEGABYTE


class CountMinSketch:
    """A count-min sketch of 32-bit codes, with counters that stop at 255."""

    def __init__(self, width: int, depth: int = 3):
        self.counters = np.zeros((depth, width), np.uint8)

    def add(self, codes: np.ndarray) -> None:
        """Merge sparse sketches: count each code once per mention."""
        for row, counters in enumerate(self.counters):
            sums = counters.astype(np.uint32)
            np.add.at(sums, self._cells(codes, row), np.uint32(1))
            np.minimum(sums, 255, out=counters, casting="unsafe")

    def estimate(self, codes: np.ndarray) -> np.ndarray:
        """At least each code's true count, or 255."""
        rows = enumerate(self.counters)
        return np.minimum.reduce(
            [counters[self._cells(codes, row)] for row, counters in rows]
        )

    def _cells(self, codes: np.ndarray, row: int) -> np.ndarray:
        bits = mix64(codes + np.uint64(row << 32)) >> 32
        return (bits * self.counters.shape[1] >> 32).view(np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 12 * MEGABYTE,
    sketch_width: float = 4,
) -> DataFrame:
    """Cut from `text` each word in a run of `window` words that a smaller `doc_id` has too.

    Words are separated by ASCII white space and compared unchanged. Runs are judged on the input,
    so the first document keeps its passage, and repeats within one document stay. A cut takes the
    white space after it along; all other spacing is kept. Adds `n_words` and `n_removed`, in
    place of any columns of these names, and keeps all rows. A null text stays null. Rows that
    share an id don't count against each other, and rows without an id take no part.

    There is one shard per `shard_bytes` of text, with `sketch_width` counters per window in each
    row of its sketch. Neither changes the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select("doc_id", "text").dropna()
    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(
        math.ceil(size / shard_bytes), docs.sparkSession.sparkContext.defaultParallelism
    )
    keys = make_unique_column_name(docs, "keys")

    def ask(parcels: DataFrame, answer: Callable[[pa.Table], tuple]) -> DataFrame:
        def reply(shard: pa.Table) -> pa.Table:
            named, doc_ids = answer(shard)
            return pa.table(
                pack_shard_blocks(assign_shards(mix64(doc_ids), shards), named, doc_ids)
            )

        replies = map_shards(parcels, shards, reply, SHARD_BLOCK_SCHEMA)
        return replies.groupBy("shard").applyInArrow(
            _group_keys_by_document, "doc_id long, keys binary"
        )

    def beside_docs(replies: DataFrame) -> DataFrame:
        # Both uses of this join pass on every column, so that they share one shuffle of `docs`.
        return docs.join(replies.toDF("doc_id", keys), "doc_id", "left")

    sketches = _build_sparse_sketches(texts, window, shards)
    suspects = ask(sketches, lambda shard: _estimate_repeats(shard, sketch_width))
    suspects = beside_docs(materialize(suspects, "suspect-windows"))
    condemned = beside_docs(
        ask(_compute_fingerprints(suspects, window, shards), _find_later_occurrences)
    )

    def cut(chunk: pa.Array, replies: pa.BinaryArray) -> list:
        all_words = split_words(chunk)
        words = all_words.only_in(replies.is_valid().to_numpy(zero_copy_only=False))
        firsts, rows, hashes = _hash_windows(words, window)
        firsts = firsts[_match_reply_keys(replies, rows, hashes)]
        firsts, ends = words.merged(firsts, firsts + window)
        removed = np.bincount(words.rows_of(firsts), ends - firsts, len(chunk))
        return [
            words.cut(chunk, firsts, ends),
            all_words.counts,
            removed.astype(np.int64),
        ]

    added = "text string, n_words long, n_removed long"
    return with_computed_columns(
        condemned, added, cut, reads=["text", keys], drops=[keys]
    )


def _hash_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word, the row and the 64-bit hash of every window."""
    firsts, offsets = words.windows(window)
    return (
        firsts,
        offsets_to_row_indices(offsets),
        mix64(hash_ngrams(words.hashes(), window)[firsts]),
    )


def _build_sparse_sketches(texts: DataFrame, window: int, shards: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes=_CHUNK_BYTES):
            chunk = chunk.sort_by("doc_id")
            _, rows, hashes = _hash_windows(split_words(chunk["text"]), window)
            doc_ids = chunk["doc_id"].cast(pa.int64()).to_numpy()[rows]
            yield _pack_windows(doc_ids, hashes, hashes.astype(np.uint32), shards)

    return texts.mapInArrow(sketch, SHARD_BLOCK_SCHEMA)


def _compute_fingerprints(suspects: DataFrame, window: int, shards: int) -> DataFrame:
    """Parcels of the windows that the sketch's replies, in the last column, name."""
    names = [name.lower() for name in suspects.columns]
    needed = [names.index("doc_id"), names.index("text"), len(names) - 1]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, needed[1], _CHUNK_BYTES):
            chunk = chunk.select(needed).rename_columns(["doc_id", "text", "codes"])
            chunk = chunk.drop_null().sort_by("doc_id")
            words = split_words(chunk["text"])
            firsts, rows, hashes = _hash_windows(words, window)
            chosen = np.flatnonzero(
                _match_reply_keys(chunk["codes"], rows, hashes.astype(np.uint32))
            )
            second = hash_ngrams(words.hashes(seed=1), window)[firsts[chosen]]
            keys = np.column_stack(
                [hashes[chosen], hashes[chosen] >> 32, second]
            ).astype(np.uint32)
            doc_ids = chunk["doc_id"].cast(pa.int64()).to_numpy()[rows[chosen]]
            yield _pack_windows(doc_ids, hashes[chosen], keys, shards)

    return rename_columns_by_position(suspects).mapInArrow(
        fingerprint, SHARD_BLOCK_SCHEMA
    )


def _pack_windows(
    doc_ids: np.ndarray, hashes: np.ndarray, keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    """A chunk's windows, given in the order of their documents, packed into one row per shard.

    A window's home shard hears only of its first document in the chunk. If the chunk has it in
    several, that alone settles the later ones, so they go with the first to a shard salted by
    the chunk. A passage that is everywhere thus spreads over all shards.
    """
    # Windows that this coarse order leaves apart are merely sent home more than once.
    order = stable_argsort(hashes >> 26)
    runs = run_offsets(hashes[order], *np.atleast_2d(keys[order].T))
    first = order[runs[:-1]]
    last = order[runs[1:] - 1]
    home = np.zeros(len(order), bool)
    salted = home.copy()
    home[first] = True
    salted[order[np.repeat(doc_ids[first] != doc_ids[last], np.diff(runs))]] = True

    sent = np.concatenate([np.flatnonzero(home), np.flatnonzero(salted)])
    route = np.concatenate([hashes[home], mix64(hashes[salted] ^ mix64(doc_ids[:1]))])
    return pack_shard_blocks(assign_shards(route, shards), keys[sent], doc_ids[sent])


def _estimate_repeats(
    shard: pa.Table, sketch_width: float
) -> tuple[np.ndarray, np.ndarray]:
    codes = unpack_shard_column(shard["keys"], np.uint32)
    sketch = CountMinSketch(math.ceil(sketch_width * len(codes)))
    sketch.add(codes)
    repeated = sketch.estimate(codes) > 1
    return codes[repeated], unpack_shard_column(shard["values"], np.int64)[repeated]


def _find_later_occurrences(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = unpack_shard_column(shard["keys"], _FINGERPRINT_DTYPE)
    order = np.lexsort((keys["check"], keys["hash"]))
    keys = keys[order]
    doc_ids = unpack_shard_column(shard["values"], np.int64)[order]
    runs = run_offsets(keys["hash"], keys["check"])
    later = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs))
    return keys["hash"][later], doc_ids[later]


def _group_keys_by_document(shard: pa.Table) -> pa.Table:
    """The keys that all shards name for each document, in one cell."""
    doc_ids = unpack_shard_column(shard["values"], np.int64)
    keys = unpack_shard_column(shard["keys"], np.uint32).reshape(len(doc_ids), -1)
    order = np.argsort(doc_ids, kind="stable")
    doc_ids = doc_ids[order]
    offsets = run_offsets(doc_ids)
    return pa.table(
        {"doc_id": doc_ids[offsets[:-1]], "keys": to_binary_array(offsets, keys[order])}
    )


def _match_reply_keys(
    replies: pa.BinaryArray, rows: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Whether each key is among those in the reply to its row."""
    data, offsets = flatten_bytes(replies.fill_null(b""))
    row_salts = mix64(np.arange(len(replies)))
    named = data.view(keys.dtype) ^ np.repeat(
        row_salts, np.diff(offsets) // keys.itemsize
    )
    return pc.is_in(keys ^ row_salts[rows], pa.array(named)).to_numpy(
        zero_copy_only=False
    )
