"""Near-duplicate clustering with BagMinHash LSH candidates verified by weighted Jaccard similarity.

1. Documents with identical shingle bags are linked directly and reduced to one representative.
2. Each member of an LSH bucket is compared only with the bucket's lowest-ID document. This takes
   linear time and resolves buckets made up of near duplicates.
3. Buckets that still span several clusters may contain more edges. Members of oversized buckets,
   caused by shared boilerplate, are regrouped by their rarest shingles: a prefix filter that loses
   no similar pair. In groups that remain oversized, each member is compared with the most central one.
4. Within each group, only the remaining cross-cluster pairs that could be similar are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    floor,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tickloom.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    signatures,
    weighted_jaccard,
)
from tickloom.llm.chunks import (
    MEGABYTE,
    chunks,
    make_unique_column_name,
    with_computed_columns,
)
from tickloom.llm.components import connected_components
from tickloom.llm.parcels import (
    SHARD_BLOCK_SCHEMA,
    pack_shard_blocks,
    unpack_shard_column,
)
from tickloom.llm.tables import enable_skew_join
from tickloom.session import materialize

# Prevents floating-point error from rounding down an integral quotient such as 28 / 0.8.
_ROUNDING_TOLERANCE = 1e-6
# The shingle count table takes 16 MB regardless of corpus size.
_COUNT_SHARDS, _COUNTS_PER_SHARD = 16, 1 << 18
# Within a group, a member can be similar only to documents whose weight is at most its `reach`.
_GROUP_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys(
        ["bucket", "doc_id", "class_id", "weight", "reach", "previous"], pa.int64()
    )
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6.
    Buckets with more than `crowd` documents are regrouped, which affects performance but not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    crowd: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and `class_id`, the lowest ID in its connected component, for each input row.

    Documents are linked if the weighted Jaccard similarity of their bags of lowercased word
    shingles reaches the threshold. Text shorter than a shingle counts as one shingle. Null or blank
    text matches nothing, and a null ID gets a null `class_id`. Rows that share an ID are treated as
    one document, linked through any of its texts. Other columns are ignored.
    """
    return _with_class_ids(docs.select("doc_id"), _find_duplicates(docs, config))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-ID document in each cluster, preserving all columns.

    Among rows that share an ID, the one whose text sorts first is kept. All null-ID rows are kept.
    """
    duplicates = _find_duplicates(docs, config).select(col("node").alias("doc_id"))
    row_number_col = make_unique_column_name(docs, "place")
    dedup_window = W.partitionBy("doc_id").orderBy(col("text").asc_nulls_last())
    deduplicated = (
        docs.where(col("doc_id").isNotNull())
        .join(duplicates, "doc_id", "left_anti")
        .withColumn(row_number_col, row_number().over(dedup_window))
        .where(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `node` and `root` for every document except the lowest-ID one in each cluster."""
    texts = docs.select("doc_id", "text").dropna()
    doc_signatures = materialize(_compute_signatures(texts, config), "signatures")
    min_doc_id = F.min("doc_id").alias("doc_id")
    bags = doc_signatures.groupBy("bag", "weight").agg(
        min_doc_id, any_value("buckets").alias("buckets")
    )
    exact_edges = doc_signatures.join(
        _find_duplicate_keys(doc_signatures, "bag"), "bag"
    ).select("doc_id", "hub")

    entries = bags.select("doc_id", "weight", explode("buckets").alias("bucket"))
    members = materialize(
        entries.join(_find_duplicate_keys(entries, "bucket"), "bucket"), "buckets"
    )
    candidate_texts = materialize(
        texts.join(members, "doc_id", "left_semi").distinct(), "suspects"
    )
    candidate_pairs = members.select("doc_id", "hub").where("doc_id != hub")
    roots = connected_components(
        exact_edges.union(_verify_pairs(candidate_pairs, candidate_texts, config))
    )

    def merge_clusters(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        new_edges = materialize(
            _verify_pairs(pairs, candidate_texts, config), "bridges"
        )
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges))
        )

    groups = _find_unresolved_groups(members, roots, candidate_texts, config)
    roots = merge_clusters(roots, _pair_with_centres(groups, config.crowd))
    groups = _with_class_ids(groups.drop("class_id"), roots).select(*groups.columns)
    return merge_clusters(roots, _pair_across_clusters(groups))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_chunk(chunk: pa.Array) -> list:
        bags = build_shingle_bags(chunk, config.shingle_words)
        minhashes = signatures(bags, config.bands * config.band_slots)
        offsets = np.arange(len(chunk) + 1)
        buckets = to_list_array(
            offsets * config.bands, compute_band_keys(minhashes, config.bands).ravel()
        )
        return [to_binary_array(offsets, bags.fingerprints()), bags.weights, buckets]

    signature_schema = "bag binary, weight long, buckets array<long>"
    doc_signatures = with_computed_columns(
        texts,
        signature_schema,
        hash_chunk,
        drops=["text"],
        max_bytes=MEGABYTE // 4,
        max_rows=512,
    )
    return doc_signatures.where("weight > 0")


def _find_duplicate_keys(entries: DataFrame, key: str) -> DataFrame:
    """Return each repeated key with its row count (`members`) and lowest document ID (`hub`)."""
    aggregations = [count("*").alias("members"), F.min("doc_id").alias("hub")]
    return enable_skew_join(
        entries.groupBy(key).agg(*aggregations).where("members > 1")
    )


def _with_class_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the candidate ID pairs whose texts meet the similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(chunks(batches, "text"), "other_text"):
            left = build_shingle_bags(chunk["text"], config.shingle_words)
            right = build_shingle_bags(chunk["other_text"], config.shingle_words)
            is_similar = weighted_jaccard(left, right) >= config.threshold
            yield chunk.select(["doc_id", "other_id"]).filter(is_similar)

    pairs = pairs.toDF("doc_id", "other_id").distinct()
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return text_pairs.mapInArrow(verify, pairs.schema)


def _find_unresolved_groups(
    members: DataFrame, roots: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build candidate groups such that every missing edge connects two members of the same group."""
    clustered = _with_class_ids(members, roots)
    mixed_buckets = clustered.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    mixed_buckets = enable_skew_join(mixed_buckets.where("mixed"))
    unresolved = materialize(
        clustered.join(mixed_buckets, "bucket", "left_semi"), "unsettled"
    )

    is_small = col("members") <= config.crowd
    large_bucket_docs = (
        unresolved.where(~is_small).select("doc_id", "class_id").distinct()
    )
    regrouped = _bucket_by_rare_shingles(
        materialize(large_bucket_docs.join(texts, "doc_id"), "crowded"), config
    )
    max_match_weight = floor(col("weight") / config.threshold + _ROUNDING_TOLERANCE)
    small_groups = unresolved.where(is_small).withColumns(
        {"reach": max_match_weight, "previous": col("doc_id")}
    )
    return materialize(
        regrouped.union(small_groups.select(*regrouped.columns)), "groups"
    )


def _bucket_by_rare_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each document to one bucket per shingle in its rarest-first prefix (Xiao et al., 2008).

    The overlap of two bags is bounded by the shingles each has remaining at their first shared
    shingle. At threshold t, the overlap must reach t / (1 + t) of their combined weight. This holds
    for any global shingle order, so approximate counts are enough to rank by frequency.
    """
    counts = _estimate_shingle_counts(texts, config.shingle_words)
    threshold = config.threshold

    def generate_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            bags = build_shingle_bags(chunk["text"], config.shingle_words)
            shingles, row_indices = bags.occurrences(), offsets_to_row_indices(
                counts_to_offsets(bags.weights)
            )
            shingles = shingles[
                np.lexsort((shingles, counts[shingles % len(counts)], row_indices))
            ]
            weight = bags.weights[row_indices]
            remaining = weight - concat_ranges(0, bags.weights)
            max_match_weight = (
                remaining + remaining / threshold + _ROUNDING_TOLERANCE
            ).astype(np.int64) - weight
            may_be_shared = counts[shingles % len(counts)] > 1
            prefix_indices = np.flatnonzero(
                may_be_shared
                & (max_match_weight + _ROUNDING_TOLERANCE >= threshold * weight)
            )

            doc_id, class_id = (
                chunk.select(["doc_id", "class_id"])
                .take(row_indices[prefix_indices])
                .columns
            )
            bucket, previous = (
                shingles[prefix_indices - lag].view(np.int64) for lag in (0, 1)
            )
            previous = np.where(
                remaining[prefix_indices] < weight[prefix_indices],
                previous,
                doc_id.to_numpy(),
            )
            columns = [
                bucket,
                doc_id,
                class_id,
                weight[prefix_indices],
                max_match_weight[prefix_indices],
                previous,
            ]
            yield pa.record_batch(columns, schema=_GROUP_MEMBER_SCHEMA)

    return texts.mapInArrow(generate_prefixes, from_arrow_schema(_GROUP_MEMBER_SCHEMA))


def _estimate_shingle_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a fixed-size table where entry `shingle % size` is an upper bound on the shingle's count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_COUNT_SHARDS * _COUNTS_PER_SHARD, np.uint32)
        for chunk in chunks(batches):
            shingles = build_shingle_bags(chunk["text"], shingle_words).occurrences()
            np.add.at(sums, shingles % len(sums), np.uint32(1))
        indices = np.flatnonzero(sums > 0).astype(np.uint32)
        yield pack_shard_blocks(*np.divmod(indices, _COUNTS_PER_SHARD), sums[indices])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, shard = np.zeros(_COUNTS_PER_SHARD), None
        for blocks in map(pa.table, batches):
            shard = blocks["shard"][0].as_py()
            indices, counts = (
                unpack_shard_column(blocks[name], np.uint32)
                for name in ("keys", "values")
            )
            sums += np.bincount(indices, counts, len(sums))
        if shard is not None:
            yield pa.record_batch(
                {"shard": [shard], "sums": [sums.astype(np.float32).tobytes()]}
            )

    blocks = texts.mapInArrow(count_partition, SHARD_BLOCK_SCHEMA).repartitionById(
        _COUNT_SHARDS, "shard"
    )
    counts = np.zeros((_COUNT_SHARDS, _COUNTS_PER_SHARD), np.float32)
    for shard, sums in blocks.mapInArrow(
        merge_counts, "shard long, sums binary"
    ).collect():
        counts[shard] = np.frombuffer(sums, np.float32)
    return counts.ravel()


def _pair_with_centres(groups: DataFrame, max_group_size: int) -> DataFrame:
    """Pair members of each oversized group with its centre, the member with the least unique text."""
    member = struct(
        col("reach") / col("weight"), "doc_id", "class_id", "weight", "reach"
    )
    aggregations = [count("*").alias("members"), F.max(member).alias("centre")]
    centres = (
        groups.groupBy("bucket")
        .agg(*aggregations)
        .where(col("members") > max_group_size)
    )
    return (
        groups.join(enable_skew_join(centres), "bucket")
        .where(
            "class_id != centre.class_id AND centre.weight <= reach AND weight <= centre.reach"
        )
        .select("doc_id", "centre.doc_id")
    )


def _pair_across_clusters(groups: DataFrame) -> DataFrame:
    """Pair each member with possible matches of equal or lower weight in other clusters.

    Members are joined to their group's clusters first, so no intra-cluster pair is generated. Pairs
    with the same `previous` shingle are skipped because that shingle's group already covers them.
    """
    other_members = groups.where("reach >= weight")
    other_members = other_members.toDF(
        "bucket", *(f"other_{name}" for name in groups.columns[1:])
    )
    cluster_bounds = other_members.groupBy("bucket", "other_class_id").agg(
        F.min("other_weight").alias("lightest"), F.max("other_reach").alias("farthest")
    )
    return (
        groups.join(enable_skew_join(cluster_bounds), "bucket")
        .where("class_id != other_class_id")
        .where("lightest <= least(weight, reach) AND weight <= farthest")
        .join(other_members, ["bucket", "other_class_id"])
        .where(
            "other_weight <= reach AND weight <= other_reach AND previous != other_previous"
        )
        .where(
            "other_weight < weight OR other_weight = weight AND other_doc_id < doc_id"
        )
        .select("doc_id", "other_doc_id")
    )
