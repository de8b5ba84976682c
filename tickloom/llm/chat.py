"""Formatting conversations as training windows that fit a token budget.

Window boundaries come from prefix sums of per-turn token counts: each window takes the history that
fits, then as many new turns as fit. Turns are shuffled once, and a task buffers one window at a
time. Long conversations are first split into segments by row count, and each segment gets a copy of
the system turn and the preceding turns, so even a single huge conversation runs across many tasks.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    explode_outer,
    expr,
    floor,
    lead,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.bpe import Vocabulary
from tickloom.llm.chunks import MEGABYTE, chunks
from tickloom.session import materialize

# A turn is formatted as TURN, role, TEXT, text, END. Each marker counts as one token.
TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
_MARKER_TOKENS = 3
# Matches a backslash, or the first character of <|...|>, <s>, </s>, [INST] or [/INST].
_CONTROL_PATTERN = r"\\|<(?=\||/?s>)|\[(?=/?INST\])"
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, (TURN, TEXT, END))), re.DOTALL)
# Turns are bucketed by turn number into blocks, and counted per block.
_BLOCKS_PER_SEGMENT = 16
# The kinds of turn within a segment, in sort order.
_SYSTEM_COPY, _HISTORY_COPY, _OWN = range(3)
_BATCH_ROWS = 4096
_WINDOW_SCHEMA = (
    "position long, text string, n_tokens long, n_repeated_turns long, n_new_turns long,"
    " loss_spans array<struct<start: int, end: int>>, over_budget boolean, is_last boolean"
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_windows long"
)


class _Turn(NamedTuple):
    """An escaped turn in one segment. `block_start` is the number of turns before its block."""

    conv_id: object
    segment: int
    kind: int
    block_start: int
    more_blocks: bool
    role: str
    text: str
    tokens: int


def escape(text: Column) -> Column:
    """Insert a backslash after each control string's first character and double existing ones."""
    return regexp_replace(text, _CONTROL_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one unescaped (role, text) pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    budget: int = 2048,
    history: int = 512,
    segment_turns: int = 16_384,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as windows of at most `budget` tokens.

    Every turn is new in exactly one window. Before its new turns, a window repeats the
    conversation's leading system turn, if any, and the preceding whole turns that fit in `history`
    tokens. It ends when the next turn doesn't fit, or at the end of a segment of about
    `segment_turns` turns. Turns are never truncated: one that doesn't fit together with the system
    turn gets its own window, flagged `over_budget`.

    The output columns are `conv_id`; `position`, the number of turns before the first new one;
    `text`; `n_tokens`; `n_repeated_turns`; `n_new_turns`; `loss_spans`, the half-open code point
    ranges of the new assistant turns' text; `over_budget`; and `is_last`, true for the final window
    of a conversation.

    Turns are ordered by turn number, nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    history_turns = history // _MARKER_TOKENS
    if segment_turns <= history_turns:
        raise ValueError(
            f"a segment needs more than the {history_turns} turns of a history"
        )
    schema = StructType(
        [turns.select("conv_id").schema[0], *StructType.fromDDL(_WINDOW_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = groupby(
            _count_turn_tokens(batches, vocabulary), attrgetter("conv_id", "segment")
        )
        windows = (
            window
            for _, group in segments
            for window in _build_windows(group, budget, history)
        )
        return _to_record_batches(windows, arrow_schema)

    segmented = _assign_segments(turns, segment_turns, history_turns).repartition(
        "conv_id", "segment"
    )
    sort_keys = ["conv_id", "segment", "kind", asc_nulls_last("turn"), "role", "text"]
    return segmented.sortWithinPartitions(*sort_keys).mapInArrow(
        format_partition, schema
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute per-conversation digests to check for data loss.

    `turns_sha256` hashes role, newline, text and newline for each of the `n_turns` turns.
    `loss_sha256` and `loss_chars` cover the unescaped text in the loss spans. Windows may arrive in
    any order. A conversation whose windows are all contiguous and ordered within one chunk is
    hashed before the shuffle. The rest are shuffled, and since SHA-256 can't be parallelized, each
    streams through a single task in constant memory.
    """
    digest_schema = StructType.fromDDL(_DIGEST_SCHEMA)
    partial_schema = StructType()
    for field in windows.schema:
        partial_schema.add(field.name, field.dataType)
    partial_schema.add("digests", digest_schema)
    schema = StructType([windows.schema["conv_id"], *digest_schema])
    arrow_partial = to_arrow_schema(partial_schema)
    arrow_schema = to_arrow_schema(schema)

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in chunks(batches, max_bytes=4 * MEGABYTE):
            for conv_id, group in groupby(chunk.to_pylist(), itemgetter("conv_id")):
                rows = list(group)
                yield from (
                    [{"conv_id": conv_id, "digests": _compute_digest(rows)}]
                    if _whole(rows)
                    else rows
                )

    def digest_reduce_side(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for chunk in chunks(batches) for row in chunk.to_pylist())
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first = next(group)
            yield {
                "conv_id": conv_id,
                **(first["digests"] or _compute_digest(chain([first], group))),
            }

    return (
        windows.mapInArrow(
            lambda batches: _to_record_batches(digest_map_side(batches), arrow_partial),
            partial_schema,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            lambda batches: _to_record_batches(
                digest_reduce_side(batches), arrow_schema
            ),
            schema,
        )
    )


def _whole(windows: list[dict]) -> bool:
    """Return whether `windows` contains every window of a conversation, in order."""
    positions = accumulate(
        (window["n_new_turns"] for window in windows[:-1]), initial=0
    )
    return windows[-1]["is_last"] and [window["position"] for window in windows] == [
        *positions
    ]


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in parse_window(window["text"])[window["n_repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches bounded by row count and total `text` length."""
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += len(row.get("text", ""))
        if len(buffer) == _BATCH_ROWS or n_chars >= MEGABYTE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _assign_segments(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Escape each turn, assign its `segment`, and replicate it to segments that may repeat it.

    `conv_id` is wrapped in the `conversation` struct to make the join key null-safe.
    """
    block = floor(col("turn") / max(segment_turns // _BLOCKS_PER_SEGMENT, 1))
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(block, lit(2**63 - 1)).alias("block"),
        "turn",
        *(escape(coalesce(name, lit(""))).alias(name) for name in ("role", "text")),
    )
    # Materialize the blocks so that Spark knows whether they are small enough to broadcast.
    blocks = materialize(
        _find_later_segment_blocks(turns, segment_turns, history_turns), "chat-blocks"
    )
    is_copy = col("segment") != col("home")
    segmented = (
        turns.join(blocks, ["conversation", "block"], "left")
        .withColumn("segment", explode_outer("segments"))
        .withColumn("kind", when(is_copy, _HISTORY_COPY).otherwise(_OWN))
    )
    return (
        segmented.unionByName(
            _replicate_system_turns(turns, blocks), allowMissingColumns=True
        )
        .fillna({"segment": 0, "block_start": 0, "more_blocks": False})
        .select("conversation.conv_id", "turn", *_Turn._fields[1:-1])
    )


def _find_later_segment_blocks(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Find the blocks needed by any segment after the first.

    `home` is the segment that owns the block, and `segments` lists all segments that read it.
    """
    window_spec = W.partitionBy("conversation").orderBy("block")
    block_counts = turns.groupBy("conversation", "block").count()
    blocks = block_counts.select(
        "*",
        F.sum("count").over(window_spec).alias("end"),
        F.first("block").over(window_spec).alias("first_block"),
        lead("block").over(window_spec).isNotNull().alias("more_blocks"),
    )
    segments_sql = f"sequence(end DIV {segment_turns}, (end + {history_turns}) DIV {segment_turns})"
    return (
        blocks.where(col("end") + history_turns >= segment_turns)
        .withColumn("block_start", col("end") - col("count"))
        .withColumn("home", expr(f"block_start DIV {segment_turns}"))
        .withColumn("segments", array_union(array("home"), expr(segments_sql)))
        .drop("count", "end")
    )


def _replicate_system_turns(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Copy each conversation's leading system turn to every segment after the first."""
    later_segments = blocks.where("home > 0").selectExpr(
        "conversation", "first_block AS block", "home AS segment"
    )
    return (
        turns.join(
            later_segments.drop("segment").distinct(),
            ["conversation", "block"],
            "left_semi",
        )
        .groupBy("conversation")
        .agg(F.min(struct("turn", "role", "text")).alias("opening"))
        .where("opening.role = 'system'")
        .join(later_segments.distinct(), "conversation")
        .select("conversation", "segment", lit(_SYSTEM_COPY).alias("kind"), "opening.*")
    )


def _count_turn_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[_Turn]:
    """Yield each row as a `_Turn` with its token count."""
    for chunk in chunks(batches, max_bytes=4 * MEGABYTE):
        encoded = vocabulary.encode(pa.concat_arrays([chunk["text"], chunk["role"]]))
        n_tokens = (
            encoded.value_lengths().to_numpy().reshape(2, -1).sum(axis=0)
            + _MARKER_TOKENS
        )
        columns = (
            chunk[name].to_numpy(zero_copy_only=False) for name in _Turn._fields[1:-1]
        )
        values = (column.tolist() for column in (*columns, n_tokens))
        yield from map(_Turn, chunk["conv_id"].to_pylist(), *values)


def _build_windows(
    segment: Iterator[_Turn], budget: int, history: int
) -> Iterator[dict]:
    """Yield the windows for one segment. Its turns must already be sorted."""
    first = next(segment)
    system_turns = (
        [first] if first.role == "system" and first.kind != _HISTORY_COPY else []
    )
    available_tokens = budget - sum(turn.tokens for turn in system_turns)
    # The system turn's tokens are already reserved, so don't count them again where it is new.
    turns = chain([first._replace(tokens=0) if system_turns else first], segment)
    position = None
    for repeated, new, is_last in _split_window_turns(turns, available_tokens, history):
        position = new[0].block_start if position is None else position
        n_tokens = (
            budget - available_tokens + sum(turn.tokens for turn in (*repeated, *new))
        )
        repeated = system_turns + repeated if position else []
        text, loss_spans = _format_window(repeated, new)
        yield {
            "conv_id": first.conv_id,
            "position": position,
            "text": text,
            "n_tokens": n_tokens,
            "n_repeated_turns": len(repeated),
            "n_new_turns": len(new),
            "loss_spans": loss_spans,
            "over_budget": n_tokens > budget,
            "is_last": is_last and not new[-1].more_blocks,
        }
        position += len(new)


def _split_window_turns(
    turns: Iterable[_Turn], max_tokens: int, history: int
) -> Iterator[tuple[list[_Turn], list[_Turn], bool]]:
    """Yield (history turns, new turns, is_last) per window. Both lists share `max_tokens`."""
    buffer, offsets, n_repeated = [], [0], 0
    for turn in turns:
        if turn.kind == _SYSTEM_COPY:
            continue
        end = offsets[-1] + turn.tokens
        if n_repeated < len(buffer) and end - offsets[0] > max_tokens:
            yield buffer[:n_repeated], buffer[n_repeated:], False
            n_repeated = len(buffer)
        if n_repeated == len(buffer):
            n_evicted = bisect_left(
                offsets, max(offsets[-1] - history, end - max_tokens), hi=len(buffer)
            )
            del buffer[:n_evicted], offsets[:n_evicted]
            n_repeated = len(buffer) + (turn.kind == _HISTORY_COPY)
        buffer.append(turn)
        offsets.append(end)
    if n_repeated < len(buffer):
        yield buffer[:n_repeated], buffer[n_repeated:], True


def _format_window(
    repeated: list[_Turn], new: list[_Turn]
) -> tuple[str, list[tuple[int, int]]]:
    """Return a window's formatted text and the loss spans of its new assistant turns."""
    parts = [f"{TURN}{turn.role}{TEXT}{turn.text}{END}" for turn in (*repeated, *new)]
    ends = [end - len(END) for end in accumulate(map(len, parts))][len(repeated) :]
    targets = ((turn, end) for turn, end in zip(new, ends) if turn.role == "assistant")
    return "".join(parts), [(end - len(turn.text), end) for turn, end in targets]
