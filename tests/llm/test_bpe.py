"""Test BPE merges against a sequential reference, and tokenization against `tokenizers`."""

import json
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    generate_words,
    join_words,
)
from tests.support import values
from tickloom.llm.arrays import counts_to_offsets
from tickloom.llm.bpe import decode, encode, load_vocabulary
from tickloom.llm.pair_index import Merges, apply_merges

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
MERGE_RULES = [
    (0, 0, 3),
    (0, 1, 4),
    (4, 4, 5),
    (3, 0, 6),
    (3, 3, 7),
    (2, 4, 8),
    (1, 2, 9),
    (5, 4, 10),
]
PIECE_STRATEGY = st.lists(st.sampled_from([[0], [0, 1], [1], [2]])).map(
    lambda parts: sum(parts, [])
)
FRAGMENTS = [
    *"a aaa the 's ' İ Σ ΑΣ é e\u0301 ß ǅ 1 22 . !! 日本 😀 <|endoftext|> <|ENDOFTEXT|>".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x00",
        "\x1c",
        "\x85",
        "<|startoftext|>",
    ],
]


def get_tokenizer_path(filename):
    return Path(os.environ["TOKENIZER_DIR"]) / filename


def merged_one_by_one(piece):
    ranks = {rule[:2]: rank for rank, rule in enumerate(MERGE_RULES)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(piece)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        piece = [*piece[:pos], MERGE_RULES[rank][2], *piece[pos + 2 :]]
    return piece


@given(st.lists(PIECE_STRATEGY))
@settings(deadline=None, max_examples=300)
def test_vectorized_merges_match_sequential_merges(pieces):
    symbols = np.array(sum(pieces, []), int)
    offsets = counts_to_offsets(np.array([*map(len, pieces)], int))
    tokens, offsets = apply_merges(
        symbols, offsets, Merges.from_rules(np.array(MERGE_RULES))
    )
    actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == list(map(merged_one_by_one, pieces))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, name):
    rng = Random(1)
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(600)]
    texts += [
        " ".join(
            f"{chr(code_point)}x {chr(code_point)}" for code_point in range(0x3100)
        )
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:5], join_words(generate_words(1, 20_000))]
    docs = with_extra_columns(documents(spark, texts), "token_ids")
    for row in encode(docs, load_vocabulary(name), round_trip=True).collect():
        assert (
            row.token_ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference_tokenizer.decode(
            row.token_ids, skip_special_tokens=False
        )


def test_decode_handles_nulls_unknown_ids_and_partial_utf8(spark):
    rows = [(0, None), (1, []), (2, [15496, None, -1, 10**6, 995]), (3, [127])]
    token_ids_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded_df = decode(token_ids_df, load_vocabulary(TOKENIZER_FILES[1]))
    assert values(decoded_df, "decoded", ["doc_id"]) == [
        "",
        "",
        "Hello world",
        "\ufffd",
    ]


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    unsupported_config = json.loads(
        get_tokenizer_path(TOKENIZER_FILES[1]).read_text()
    ) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="its normalizer"):
        load_vocabulary("changed.json", str(tmp_path))
    with pytest.raises(ValueError, match="later merge"):
        Merges.from_rules(np.array(MERGE_RULES[::-1]))
