"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram vector binds its letter vectors by
rotating the first twice and the second once, then multiplying all three. A text's profile bundles
(sums) its trigram vectors, and a language's prototype bundles the profiles of its texts.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tickloom.llm.arrays import to_list_array, mix64, offsets_to_row_indices
from tickloom.llm.chunks import MEGABYTE, chunks, with_computed_columns
from tickloom.llm.words import classify_code_points, to_code_points

UNDETERMINED = "und"
_OTHER, _MARK, _LETTER = range(3)
# Together these limit the size of the dense text-by-trigram and trigram-by-dimension matrices.
_CHUNK_LIMITS = {"max_bytes": MEGABYTE // 2, "max_rows": 96}
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Prototypes:
    """One prototype vector per language, in the order of `languages`."""

    languages: list[str]
    vectors: np.ndarray


def learn_prototypes(
    docs: DataFrame, dimensions: int = 1024, max_languages: int = 1000
) -> Prototypes:
    """Aggregate `text` profiles into one prototype per `lang`, skipping rows where either is null.

    Sums are integers, so they don't depend on partitioning. A language whose texts have no letters
    is omitted. Exceeding `max_languages` raises ValueError, as prototypes are sent to every task.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, **_CHUNK_LIMITS):
            trigrams, weights = _compute_trigram_weights(chunk["text"])
            encoded = chunk["lang"].dictionary_encode()
            language_ids = np.arange(len(encoded.dictionary))
            one_hot = (language_ids[:, None] == encoded.indices.to_numpy()).astype(
                np.float32
            )
            sums = _bundle_trigram_vectors(
                trigrams, one_hot @ weights, dimensions
            ).astype(np.int64)
            vectors = to_list_array(
                np.arange(len(language_ids) + 1) * dimensions, sums.ravel()
            )
            yield pa.record_batch(
                [encoded.dictionary, vectors], names=["lang", "vector"]
            )

    totals = (
        docs.select(col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(sum_by_language, "lang string, vector array<long>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if totals.num_rows > max_languages * dimensions:
        raise ValueError(f"lang has more than {max_languages} values")
    vectors = totals["value"].to_numpy().reshape(-1, dimensions)
    nonzero = np.flatnonzero(vectors.any(axis=1))
    return Prototypes(
        totals["lang"].take(nonzero * dimensions).to_pylist(), vectors[nonzero]
    )


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred`, the language nearest to the whole `text`, and its cosine similarity `score`.

    Negative similarities are clipped to 0, and ties go to the language that sorts first. The result
    is `und` and 0 if the text is null or has no letters, or if there are no prototypes. Rows are
    processed independently. Existing columns with the output names are replaced.
    """
    labels = pa.array([*prototypes.languages, UNDETERMINED], pa.string())
    vectors = prototypes.vectors.astype(np.float64)
    prototype_norms = np.linalg.norm(vectors, axis=1)

    def predict(texts: pa.Array) -> list:
        label_idx = np.full(len(texts), len(vectors))
        scores = np.zeros(len(texts))
        trigrams, weights = _compute_trigram_weights(texts)
        valid_rows = np.flatnonzero(weights.any(axis=1))
        if len(vectors):
            profiles = _bundle_trigram_vectors(
                trigrams, weights[valid_rows], vectors.shape[1]
            )
            profile_norms = np.maximum(
                np.linalg.norm(profiles, axis=1, keepdims=True), 1
            )
            cosines = profiles @ vectors.T / prototype_norms / profile_norms
            label_idx[valid_rows], scores[valid_rows] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
        return [labels.take(label_idx), scores]

    return with_computed_columns(
        docs, "lang_pred string, score double", predict, **_CHUNK_LIMITS
    )


def generate_letter_vectors(points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom vector for each code point, deterministic across processes."""
    bits = mix64(points.astype(np.int64)[:, None] << 32 | np.arange(dimensions // 64))
    return (
        np.unpackbits(bits.astype("<u8").view(np.uint8), axis=1).view(np.int8) * 2 - 1
    )


def _classify_character(character: str) -> int:
    return {"L": _LETTER, "M": _MARK}.get(unicodedata.category(character)[0], _OTHER)


def _compute_trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams of the lowercased words and their weights in each text.

    A trigram packs three 21-bit code points, with 0 for a word boundary. Its weight is the bit
    length of its count, so that a few frequent words don't dominate the profile.
    """
    points, offsets = to_code_points(pc.utf8_lower(texts))
    categories = classify_code_points(points, _classify_character)
    in_word = categories != _OTHER
    padded = np.zeros(len(points) + 2, np.int64)
    np.multiply(points, in_word, out=padded[1:-1])
    center_idx = np.flatnonzero(in_word)
    packed = (padded[:-2] << 42 | padded[1:-1] << 21 | padded[2:])[center_idx]
    encoded = pa.array(packed).dictionary_encode()

    shape = len(texts), len(encoded.dictionary)
    flat_idx = (
        offsets_to_row_indices(np.searchsorted(center_idx, offsets)) * shape[1]
        + encoded.indices.to_numpy()
    )
    counts = (
        np.bincount(flat_idx, minlength=shape[0] * shape[1])
        .astype(np.float32)
        .reshape(shape)
    )
    counts[np.maximum.reduceat(categories, offsets[:-1]) != _LETTER] = 0
    return encoded.dictionary.to_numpy(), np.frexp(counts)[1].astype(np.float32)


def _bundle_trigram_vectors(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of `weights`."""
    sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        letters = trigrams[batch] >> np.array([[42], [21], [0]]) & (1 << 21) - 1
        points, inverse_idx = np.unique(letters, return_inverse=True)
        first, second, third = inverse_idx.reshape(3, -1)
        vectors = generate_letter_vectors(points, dimensions)
        trigram_vectors = (
            np.roll(vectors, 2, 1)[first]
            * np.roll(vectors, 1, 1)[second]
            * vectors[third]
        )
        sums += weights[:, batch] @ trigram_vectors.astype(np.float32)
    return sums
