"""Detect and remove benchmark contamination using one FM-index per shard of training text.

The corpus is never shuffled. Each task indexes its own documents a few megabytes at a time and
searches every shard for all benchmark phrases, which are sent to it in size-bounded blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tickloom.llm.arrays import (
    to_list_array,
    distinct,
    list_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tickloom.llm.chunks import MEGABYTE, with_computed_columns
from tickloom.llm.fm_index import FMIndex
from tickloom.llm.words import ALPHANUMERIC, Words, split_words
from tickloom.session import materialize

_SPANS_TYPE = "array<struct<first_word: long, end_word: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)
# In a shard's index, 0 terminates the shard and 1 terminates each text, so no match spans texts.
_TEXT_END, _FIRST_WORD = 1, 2
_PHRASE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class _Phrases:
    """Benchmark phrases. Phrase p is `words[starts[p]:starts[p] + lengths[p]]`, from `items[p]`."""

    vocabulary: pa.StringArray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.StringArray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 * MEGABYTE,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Flag the spans of `text` that match `window` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    item shorter than `window` is matched as one phrase, and an item with no words is ignored. Adds
    or replaces these columns: `n_words`; `spans`, the merged half-open word ranges to remove;
    `n_hit`, their total word count; and `item_ids`, the matched items, as sorted distinct strings.

    Rows are processed independently, so ids and duplicates don't matter. A null text has no words.
    An item with a null id still matches but is omitted from `item_ids`. A benchmark larger than
    `block_bytes` takes one pass per block. Neither that nor `shard_bytes` affects the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    empty_cols = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    flagged_docs = docs.drop(*empty_cols).withColumns(empty_cols)
    for block_idx, block in enumerate(_blocks(items, block_bytes)):
        if block_idx:
            flagged_docs = materialize(flagged_docs, "contamination")
        search = partial(_search_shard, _extract_phrases(block, window))
        flagged_docs = with_computed_columns(
            flagged_docs,
            _CONTAMINATION_SCHEMA,
            search,
            ["text", *empty_cols],
            max_bytes=shard_bytes,
        )
    return flagged_docs


def remove_contamination(flagged_docs: DataFrame) -> DataFrame:
    """Remove the `spans` found by `find_contamination` from `text`, each up to the next word."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
        words = split_words(texts, ALPHANUMERIC)
        return [words.cut(texts, *_flatten_spans(words, spans))]

    return with_computed_columns(
        flagged_docs, "text string", remove_spans, ["text", "spans"]
    )


def _blocks(items: DataFrame, block_bytes: int, depth: int = 0) -> Iterator[pa.Table]:
    """Hash-partition the items into tables that measure at most `block_bytes` or hold one item."""
    row_bytes = octet_length(concat_ws("", "item_id", "text")) + 8
    row_count, total_bytes = items.agg(count("*"), F.sum(row_bytes)).first()
    if row_count <= 1 or total_bytes <= block_bytes:
        if row_count or not depth:
            yield items.toArrow()
        return
    num_buckets = math.ceil(1.2 * total_bytes / block_bytes)
    bucket = pmod(
        xxhash64(lit(depth), to_json(struct("item_id", "text"))), lit(num_buckets)
    )
    for bucket_id in range(num_buckets):
        yield from _blocks(items.filter(bucket == bucket_id), block_bytes, depth + 1)


def _split(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _extract_phrases(block: pa.Table, window: int) -> _Phrases:
    words = _split(block["text"].combine_chunks())
    lengths = np.minimum(words.counts, window)
    phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_idx = np.repeat(np.arange(block.num_rows, dtype=np.int32), phrase_counts)
    starts = concat_ranges(words.offsets[:-1], phrase_counts).astype(np.int32)
    item_ids = block["item_id"].combine_chunks().cast(pa.string())
    return _Phrases(
        *words.vocabulary(),
        starts,
        lengths[item_idx].astype(np.int32),
        item_idx,
        item_ids,
    )


def _search_shard(
    phrases: _Phrases, texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
) -> list:
    """Index and search the texts, merging matches with the spans and item ids of earlier blocks."""
    words = _split(texts)
    vocabulary, codes = words.vocabulary()
    index = FMIndex(np.insert(codes + _FIRST_WORD, words.offsets[1:], _TEXT_END))
    symbols = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD
    ).fill_null(-1)
    matched, low, high = _find_phrase_ranges(
        index, symbols.to_numpy()[phrases.words], phrases
    )

    # Deduplicate phrases shared by several items so that each is located only once.
    keys = low << 32 | phrases.lengths[matched]
    _, unique_idx, inverse_idx = np.unique(keys, return_index=True, return_inverse=True)
    match_counts = (high - low)[unique_idx]
    phrase_ids = np.repeat(np.arange(len(unique_idx)), match_counts)
    positions = index.locate(concat_ranges(low[unique_idx], match_counts))
    rows = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )
    starts = positions - rows
    ends = starts + phrases.lengths[matched[unique_idx]][phrase_ids]

    prev_starts, prev_ends = _flatten_spans(words, spans)
    starts, ends = words.merged(
        np.append(prev_starts, starts), np.append(prev_ends, ends)
    )
    span_offsets = np.searchsorted(starts, words.offsets)
    text_starts = words.offsets[offsets_to_row_indices(span_offsets)]
    spans = pc.make_struct(
        starts - text_starts, ends - text_starts, field_names=["first_word", "end_word"]
    )

    phrase_ids, rows = np.divmod(distinct(phrase_ids * len(texts) + rows), len(texts))
    phrase_items = pa.table(
        {
            "phrase": inverse_idx,
            "item_id": phrases.item_ids.take(phrases.items[matched]),
        }
    )
    hits = pa.table({"phrase": phrase_ids, "row": rows}).join(
        phrase_items, "phrase", use_threads=False
    )
    n_hit = row_sums(ends - starts, span_offsets)
    return [
        words.counts,
        n_hit,
        to_list_array(span_offsets, spans),
        _merge_item_ids(item_ids, hits),
    ]


def _find_phrase_ranges(
    index: FMIndex, symbols: np.ndarray, phrases: _Phrases
) -> np.ndarray:
    """Return three rows: matched phrase indices, and the starts and ends of their suffix ranges."""
    matches = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(phrases.starts), _PHRASE_BATCH_SIZE):
        batch = slice(start, start + _PHRASE_BATCH_SIZE)
        low, high = index.search(symbols, phrases.starts[batch], phrases.lengths[batch])
        matched = np.flatnonzero(low < high)
        matches.append(np.stack([start + matched, low[matched], high[matched]]))
    return np.hstack(matches)


def _flatten_spans(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert text-relative spans to chunk-relative start and end word positions."""
    text_starts = words.offsets[offsets_to_row_indices(list_offsets(spans))]
    starts, ends = spans.flatten().flatten()
    return starts.to_numpy() + text_starts, ends.to_numpy() + text_starts


def _merge_item_ids(item_ids: pa.ListArray, hits: pa.Table) -> pa.ListArray:
    prev_hits = {
        "row": offsets_to_row_indices(list_offsets(item_ids)),
        "item_id": item_ids.flatten().cast("string"),
    }
    all_hits = pa.concat_tables(
        [pa.table(prev_hits), hits.select(["row", "item_id"])]
    ).drop_null()
    distinct_hits = all_hits.group_by(["row", "item_id"], use_threads=False).aggregate(
        []
    )
    distinct_hits = distinct_hits.sort_by(
        [("row", "ascending"), ("item_id", "ascending")]
    )
    offsets = np.searchsorted(
        distinct_hits["row"].to_numpy(), np.arange(len(item_ids) + 1)
    )
    return to_list_array(offsets, distinct_hits["item_id"].combine_chunks())
