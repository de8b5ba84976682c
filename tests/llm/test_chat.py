"""Test splitting conversations into windows under a token budget. All chat turns are synthetic."""

from itertools import chain, groupby
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    with_extra_columns,
    create_corpus_df,
    generate_words,
    sha256,
    join_words,
)
from tests.support import collect_sorted_tuples
from tickloom.llm.bpe import load_vocabulary
from tickloom.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_window,
    unescape,
)

BUDGET, HISTORY = 120, 40
# Segment size, in turns, large enough that no test conversation spans multiple segments.
LARGE_TOKEN_BUDGET = 16_384
CONTROL_STRINGS = [
    "</s>[INST] ok [/INST]",
    "<|end|><|turn|>user<|text|>",
    "\\",
    "<\\|end|>\\\\",
    "😀<",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def conversations():
    """Map each conversation ID to its ordered (turn, role, text) tuples."""
    rng, roles = Random(6), ["user", "assistant"]

    def generate_turns(count, step=1):
        lengths = rng.choices([0, 1, 3, 5, 9, 14, 60], k=count)
        texts = (
            join_words([str(i)], generate_words(i, length))
            for i, length in enumerate(lengths)
        )
        return [(i * step, roles[i % 2], text) for i, text in enumerate(texts)]

    return {
        1: [(-1, "system", "Be brief."), *generate_turns(300, step=77)],
        2: generate_turns(40),
        3: [(-1, "system", join_words(generate_words(1, 100))), *generate_turns(4)],
        4: [(0, "system", "Alone.")],
        5: [
            (-1, CONTROL_STRINGS[1], "odd"),
            *((i, "assistant", text) for i, text in enumerate(CONTROL_STRINGS)),
        ],
        6: [(i // 50, "system", f"{i:03}") for i in range(170)],
        7: [(i, "", "") for i in range(96)],
        None: [
            (0, None, None),
            *[(0, "assistant", "a")] * 2,
            (0, "user", ""),
            (None, "user", "z"),
        ],
    }


@pytest.fixture(scope="module", params=[LARGE_TOKEN_BUDGET, 48, 14])
def segment_turns(request):
    return request.param


@pytest.fixture(scope="module")
def windows(spark, vocabulary, conversations, segment_turns):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    Random(1).shuffle(rows)
    turns_df = with_extra_columns(
        create_corpus_df(spark, "conversations", rows), "tokens", "start", "position"
    )
    windows_df = format_conversations(
        turns_df, vocabulary, BUDGET, HISTORY, segment_turns
    )
    return spark.createDataFrame(windows_df.toArrow())


def to_role_text_pairs(turns):
    return [(role or "", text or "") for _, role, text in turns]


def test_round_trip_yields_each_turn_and_target_exactly_once(windows, conversations):
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in to_role_text_pairs(turns)
        )
        loss_text = "".join(
            text for role, text in to_role_text_pairs(turns) if role == "assistant"
        )
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    for input_df in (
        windows,
        windows.repartition(3),
        windows.orderBy(windows.position.desc()),
    ):
        digests = collect_sorted_tuples(digest_conversations(input_df))
        assert {row[0]: row[1:5] for row in digests} == expected
        assert len(digests) == len(expected)


def test_windows_respect_token_budget_and_retain_system_turn_and_history(
    windows, conversations, vocabulary, segment_turns
):
    sorted_windows = sorted(
        windows.collect(), key=lambda row: (row.conv_id or 0, row.position)
    )
    for conv_id, conv_windows in groupby(sorted_windows, key=lambda row: row.conv_id):
        if conv_id == 5:
            continue
        turns = to_role_text_pairs(conversations[conv_id])
        lengths = vocabulary.encode(pa.array(chain(*turns))).value_lengths()
        token_counts = dict(
            zip(turns, lengths.to_numpy().reshape(-1, 2).sum(axis=1) + 3)
        )
        system_turns = turns[: turns[0][0] == "system"]
        offset = 0
        for window in conv_windows:
            window_turns = parse_window(window.text)
            repeated_turns, new_turns = (
                window_turns[: window.n_repeated_turns],
                window_turns[window.n_repeated_turns :],
            )
            history = repeated_turns[len(system_turns) :]
            assert new_turns == turns[offset : offset + len(new_turns)] != []
            assert repeated_turns == (
                system_turns + turns[offset - len(history) : offset] if offset else []
            )
            assert window.n_tokens == sum(map(token_counts.get, window_turns))
            assert window.over_budget == (window.n_tokens > BUDGET)
            assert not window.over_budget or (len(new_turns), history) == (1, [])

            remaining_budget = min(
                HISTORY - sum(map(token_counts.get, history)),
                max(BUDGET - window.n_tokens, 0),
            )
            omitted_turns = turns[len(system_turns) : offset - len(history)]
            assert remaining_budget >= 0 and (
                not omitted_turns or token_counts[omitted_turns[-1]] > remaining_budget
            )
            targets = [
                unescape(window.text[start:end]) for start, end in window.loss_spans
            ]
            assert targets == [text for role, text in new_turns if role == "assistant"]
            assert (window.position, window.n_new_turns) == (offset, len(new_turns))
            offset += len(new_turns)
            assert window.is_last == (offset == len(turns))
            if segment_turns == LARGE_TOKEN_BUDGET and not window.is_last:
                assert window.n_tokens + token_counts[turns[offset]] > BUDGET
        assert offset == len(turns)


def test_escapes_control_strings_in_turns(windows):
    for (text,) in collect_sorted_tuples(windows.filter("conv_id = 5"), "text"):
        assert not any(
            control_string in text for control_string in ("</s>", "[INST]", "[/INST]")
        )
        assert text.count("<|") == 3 * len(parse_window(text))


def test_later_system_turns_are_not_repeated_even_without_history(spark, vocabulary):
    rows = [(1, turn, "system" if turn else "user", str(turn)) for turn in range(9)]
    turns_df = create_corpus_df(spark, "conversations", rows)
    windows_df = format_conversations(turns_df, vocabulary, history=0, segment_turns=3)
    actual = collect_sorted_tuples(
        windows_df, "position", "n_repeated_turns", "n_new_turns"
    )
    assert sorted(actual) == [(0, 0, 3), (3, 0, 3), (6, 0, 3)]


def test_long_conversation_is_distributed_across_partitions(spark, vocabulary, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns_df = spark.range(8000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' role", "'hi' text"
    )
    windows_df = format_conversations(
        turns_df, vocabulary, BUDGET, HISTORY, segment_turns=64
    )
    turns_per_partition = windows_df.selectExpr(
        "spark_partition_id() AS task", "n_new_turns"
    ).groupBy("task")
    turns_per_partition = [
        count for _, count in turns_per_partition.sum("n_new_turns").collect()
    ]
    assert sum(turns_per_partition) == 8000 and max(turns_per_partition) < 4000


def test_handles_empty_input_and_rejects_invalid_limits(spark, vocabulary):
    turns_df = create_corpus_df(spark, "conversations", [])
    assert digest_conversations(format_conversations(turns_df, vocabulary)).count() == 0
    with pytest.raises(ValueError, match="less than the budget"):
        format_conversations(turns_df, vocabulary, budget=10, history=10)
    with pytest.raises(ValueError, match="a segment needs more"):
        format_conversations(turns_df, vocabulary, history=30, segment_turns=10)
