"""Toxicity scoring for deobfuscated text (see `deobfuscation`).

A lexicon is learned from labelled documents: the words and prefixes that are significantly more
frequent in toxic ones. A text's evidence is the maximum total lexicon weight over a sliding window,
so abuse isn't diluted in a long text and scattered chance matches don't accumulate. A logistic
function maps the evidence to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, least, lit, log, when

from tickloom.llm.arrays import (
    to_list_array,
    distinct,
    look_up,
    counts_to_offsets,
    offsets_to_row_indices,
)
from tickloom.llm.bag_minhash import compute_band_keys, build_shingle_bags, signatures
from tickloom.llm.chunks import MEGABYTE, chunks, with_computed_columns
from tickloom.llm.deobfuscation import CHUNK_BYTES, learn_character_model, restore_chunk
from tickloom.llm.tables import MAX_LABELS, sample_labels
from tickloom.llm.words import split_words
from tickloom.session import materialize

TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 64
# Words are matched both whole and by prefix, so that inflected forms share terms.
_STEM_BYTES = (4, 5, 6, 7)
# Minimum G statistic and toxic-to-clean frequency ratio for a term to enter the lexicon.
_MIN_SIGNIFICANCE, _MIN_RATIO = 20.0, 5.0
# A weight is the log of that ratio over the ratio a small sample can produce by chance, in tenths
# of a nat. Ratios are capped at `_SURE_RATIO`, above which terms are equally predictive.
_CHANCE_RATIO, _SURE_RATIO = 3.0, 100.0
# Number of short MinHash bands. Examples that match in any band are treated as near-duplicates.
_DEDUP_BANDS = 6


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes and their weights."""

    terms: np.ndarray
    weights: np.ndarray

    def evidence(self, restored: pa.Array) -> np.ndarray:
        """Return each text's maximum total weight over `PASSAGE_WORDS` consecutive words."""
        words = split_words(restored)
        vocabulary, codes = words.vocabulary()
        weights = look_up(self.terms, self.weights, _terms(vocabulary), 0).max(axis=0)[
            codes
        ]
        hits = np.flatnonzero(weights)
        rows = words.rows_of(hits)
        ends = np.searchsorted(
            hits, np.minimum(hits + PASSAGE_WORDS, words.offsets[rows + 1])
        )
        prefix_sums = counts_to_offsets(weights[hits])
        evidence = np.zeros(len(restored), np.int64)
        np.maximum.at(evidence, rows, prefix_sums[ends] - prefix_sums[:-1])
        return evidence


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, a lexicon and logistic calibration coefficients."""

    characters: np.ndarray
    lexicon: Lexicon
    intercept: float
    slope: float


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a character model on all texts and a classifier on `labels` (`doc_id`, `toxic` 0 or 1).

    The classifier is fitted on at most `max_labels` labelled documents, sampled by hash, and keeps
    its `max_terms` most significant terms. Examples are deduplicated first; otherwise every word of
    a heavily duplicated text would look predictive. Null labels are skipped, and a document with
    both labels is toxic. If either class is missing, the lexicon is empty and no score exceeds 0.5.
    """
    character_model = learn_character_model(docs)
    sample = sample_labels(labels, col("toxic").cast("int") == 1, max_labels)
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = _deduplicate_examples(
        materialize(_prepare_examples(labelled, character_model), "examples")
    )
    lexicon = _learn_lexicon(examples, max_terms)

    def compute_evidence(restored: pa.Array) -> list:
        return [lexicon.evidence(restored)]

    scored = with_computed_columns(
        examples, "evidence long", compute_evidence, ["restored"], drops=["restored"]
    )
    # Safe to collect: evidence is an integer of at most `PASSAGE_WORDS` times the maximum weight.
    histogram = scored.groupBy("evidence", "label").count().toArrow()
    histogram = histogram.sort_by([("evidence", "ascending"), ("label", "ascending")])
    coefs = _fit_platt_scaling(*(column.to_numpy() for column in histogram.columns))
    return ToxicityModel(character_model, lexicon, *coefs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that `text` as a whole is toxic.

    Rows are scored independently. Null or empty text scores the same as text with no lexicon match.
    """

    def score_chunk(texts: pa.Array) -> list:
        evidence = model.lexicon.evidence(restore_chunk(texts, model.characters))
        return [_sigmoid(model.intercept + model.slope * evidence)]

    return with_computed_columns(
        docs, "score double", score_chunk, max_bytes=CHUNK_BYTES
    )


def _prepare_examples(labelled: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Replace `text` with its deobfuscated form, distinct word count and MinHash bands."""

    def prepare_chunk(texts: pa.Array) -> list:
        restored = restore_chunk(texts, character_model)
        distinct_counts = []
        bands = []
        for chunk in chunks(
            [pa.record_batch({"text": restored})], max_bytes=MEGABYTE // 4
        ):
            distinct_counts.append(
                np.diff(build_shingle_bags(chunk["text"], 1).offsets)
            )
            minhashes = signatures(
                build_shingle_bags(chunk["text"], 5), 2 * _DEDUP_BANDS
            )
            bands.append(compute_band_keys(minhashes, _DEDUP_BANDS).ravel())
        band_offsets = np.arange(len(texts) + 1) * _DEDUP_BANDS
        return [
            restored,
            np.concatenate(distinct_counts),
            to_list_array(band_offsets, np.concatenate(bands)),
        ]

    output_schema = "restored string, n_distinct long, bands array<long>"
    return with_computed_columns(
        labelled, output_schema, prepare_chunk, drops=["text"], max_bytes=CHUNK_BYTES
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples that have the smallest `doc_id` for their label in all of their bands."""
    bands = examples.select("doc_id", "label", explode("bands").alias("band"))
    first_per_band = bands.groupBy("label", "band").agg(F.min("doc_id").alias("doc_id"))
    originals = (
        first_per_band.groupBy("doc_id").count().filter(col("count") >= _DEDUP_BANDS)
    )
    # Safe to broadcast: the row count is bounded by the number of sampled labels.
    return examples.join(
        broadcast(materialize(originals, "originals")), "doc_id", "left_semi"
    )


def _terms(vocabulary: pa.StringArray) -> np.ndarray:
    """Return term hashes, with one row for whole words and one for each stem length."""
    words = split_words(vocabulary)
    stems = [words.hashes(seed=size, prefix=size) for size in _STEM_BYTES]
    return np.stack([words.hashes(), *stems]).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms in each chunk's toxic and clean documents. A word counts once per document."""
    for chunk in chunks(batches, "restored", CHUNK_BYTES):
        words = split_words(chunk["restored"])
        vocabulary, codes = words.vocabulary()
        is_toxic = chunk["label"].to_numpy(zero_copy_only=False)
        doc_word_pairs = distinct(offsets_to_row_indices(words.offsets) << 32 | codes)
        for hashes in _terms(vocabulary):
            terms, word_to_term = np.unique(hashes, return_inverse=True)
            bins = (
                2 * word_to_term[doc_word_pairs & 0xFFFFFFFF]
                + is_toxic[doc_word_pairs >> 32]
            )
            clean, toxic = np.bincount(bins, minlength=2 * len(terms)).reshape(-1, 2).T
            yield pa.record_batch(
                [terms, toxic, clean], names=["term", "toxic", "clean"]
            )


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    word_counts = dict(examples.groupBy("label").agg(F.sum("n_distinct")).collect())
    n_toxic = word_counts.get(True)
    n_clean = word_counts.get(False)
    if not n_toxic or not n_clean:
        return Lexicon(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def partial_g_statistic(toxic: Column, clean: Column) -> Column:
        """Return one row's contribution to the G statistic of a 2x2 contingency table."""
        pooled_rate = (toxic + clean) / (n_toxic + n_clean)
        return sum(
            when(
                observed > 0, 2 * observed * log(observed / (pooled_rate * total))
            ).otherwise(0.0)
            for observed, total in ((toxic, n_toxic), (clean, n_clean))
        )

    toxic, clean = col("toxic"), col("clean")
    ratio = ((toxic + 0.5) / (n_toxic + 1)) / ((clean + 0.5) / (n_clean + 1))
    significance = partial_g_statistic(toxic, clean) + partial_g_statistic(
        n_toxic - toxic, n_clean - clean
    )
    weight = F.round(10 * log(least(ratio, lit(_SURE_RATIO)) / _CHANCE_RATIO)).cast(
        "long"
    )
    top_terms = (
        examples.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((ratio >= _MIN_RATIO) & (significance >= _MIN_SIGNIFICANCE))
        .orderBy(significance.desc(), "term")
        .limit(max_terms)
        .select("term", weight.alias("weight"))
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(top_terms["term"].to_numpy(), top_terms["weight"].to_numpy())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression with label smoothing to handle separable classes."""
    is_toxic = is_toxic.astype(bool)
    n_toxic = counts[is_toxic].sum()
    n_clean = counts[~is_toxic].sum()
    if not evidence.any():
        return min(math.log((n_toxic + 1) / (n_clean + 1)), 0.0), 0.0
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([np.ones(len(evidence)), evidence])

    def loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - probs)))
        coefs = min((coefs + step / 2**halvings for halvings in range(20)), key=loss)
    return float(coefs[0]), float(coefs[1])
