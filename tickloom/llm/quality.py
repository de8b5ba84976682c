"""Quality rules and a likelihood-ratio filter, implemented with built-in Spark functions only.

The filter follows "Data Selection for Language Models via Importance Resampling" (Xie et al.,
2023): it fits two multinomials over hashed n-grams, one to trusted documents and one to the raw
corpus. A document's score is its log-likelihood ratio divided by its n-gram count. Only per-bucket
counts are shuffled; all document metrics are computed row by row.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tickloom.functions.columns import alias_sql_expressions
from tickloom.llm.tables import MAX_LABELS, sample_labels

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
# The default threshold allows n-grams to be a third less likely in trusted text on average.
MIN_LOG_RATIO = -0.4

# Replacing whitespace and splitting on one literal character is much faster than a regex split.
_NORMALIZED_TEXT_SQL = reduce(
    lambda expr, code: f"replace({expr}, chr({code}), ' ')", range(9, 14), "text"
)
_WORDS_SQL = f"array_remove(split({_NORMALIZED_TEXT_SQL}, ' '), '')"
# Hash of the bigram that starts with `word`, at index `i` of `words`.
_BIGRAM_HASH_SQL = "xxhash64(word, get(words, i + 1))"
# Hash of each five-word window, built from the three bigrams that cover it.
_WINDOW_HASHES_SQL = """transform(slice(pairs, 1, greatest(size(pairs) - 4, 0)),
    (pair, i) -> xxhash64(pair, get(pairs, i + 2), get(pairs, i + 3)))"""
# Log ratios are stored as integer thousandths of a nat so that sums are exact.
_LOG_RATIO_SCALE = 1000
# Additive smoothing: shrinks the ratio of low-count buckets towards 1.
_PRIOR_COUNT = 5


def learn_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = 15,
    max_trusted: int = MAX_LABELS,
) -> list[int]:
    """Estimate each bucket's log probability ratio of trusted text to all of `docs`.

    `trusted` lists `doc_id`s, of which at most `max_trusted` are sampled by hash. The raw counts
    cover every document. If there is no trusted text, all log ratios are 0.
    """
    sample = sample_labels(trusted, lit(True), max_trusted)
    labelled_docs = docs.select("doc_id", "text").join(sample, "doc_id", "left")
    num_buckets = 1 << bucket_bits
    counts = (
        _project_once(labelled_docs, ["label"], words=_WORDS_SQL)
        .selectExpr("*", "posexplode(words) AS (i, word)")
        .selectExpr(
            "label",
            f"explode(array({', '.join(_build_bucket_expressions(_BIGRAM_HASH_SQL, num_buckets))})) AS bucket",
        )
        .groupBy("bucket")
        .agg(count("label").alias("in_trusted"), count("*").alias("in_raw"))
        .collect()
    )
    trusted_fraction = sum(row.in_trusted for row in counts) / max(
        sum(row.in_raw for row in counts), 1
    )
    log_ratios = [0] * num_buckets
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + _PRIOR_COUNT) / (
            raw_count * trusted_fraction + _PRIOR_COUNT
        )
        log_ratios[bucket] = round(_LOG_RATIO_SCALE * math.log(ratio))
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[int], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return `doc_id`, quality metrics and filter flags for each row of `docs`.

    Words are separated by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    the characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by repeated 5-grams. `base_failed` flags texts with too few
    words or too many repeated words. For the rest, `kept` is true if `log_ratio`, in nats per
    n-gram, reaches the threshold.

    Null text is treated as empty: all its metrics are 0 and it fails. Other columns are ignored.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    df = _project_once(
        texts,
        ["doc_id"],
        words=_WORDS_SQL,
        lines=r"filter(split(text, chr(10)), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        n_symbols="octet_length(text) - octet_length(regexp_replace(text, '[#*$%&|<>]+', ''))",
    )
    df = _project_once(
        df,
        ["doc_id", "n_symbols", "words"],
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        pairs=f"transform(words, (word, i) -> {_BIGRAM_HASH_SQL})",
    )
    # The optimizer folds this into one constant array.
    lookup_sql = f"CAST(split('{','.join(map(str, log_ratios))}', ',') AS array<int>)"
    word_score_sql = " + ".join(
        f"get({lookup_sql}, {bucket})"
        for bucket in _build_bucket_expressions("pair", len(log_ratios))
    )
    total_score_sql = f"aggregate(zip_with(words, pairs, (word, pair) -> {word_score_sql}), 0L, (sum, n) -> sum + n)"
    passthrough_cols = ["doc_id", "n_symbols", "n_dup_lines"]
    df = _project_once(
        df,
        passthrough_cols,
        n_words="size(words)",
        word_chars="length(array_join(words, ''))",
        log_ratio=f"{total_score_sql} / {_LOG_RATIO_SCALE}D / greatest(3L * size(words), 1)",
        windows=_WINDOW_HASHES_SQL,
    )
    df = _with_repeated_word_count(
        df, [*passthrough_cols, "n_words", "word_chars", "log_ratio"]
    )

    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    df = df.select(
        "doc_id", *(col(name).cast("long") for name in count_cols), "log_ratio"
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    fails_rules = (col("n_words") < MIN_WORDS) | too_repetitive
    passes_filter = ~fails_rules & (col("log_ratio") >= threshold)
    return df.select(
        "doc_id",
        *count_cols,
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def _project_once(
    df: DataFrame, passthrough_cols: Sequence[str], **expressions: str
) -> DataFrame:
    """Select `passthrough_cols` and evaluate each expression once per row.

    The generator stops the optimizer from inlining them into a lambda, where they would run per element.
    """
    return df.selectExpr(
        *passthrough_cols,
        f"inline(array(struct({', '.join(alias_sql_expressions(expressions))})))",
    )


def _build_bucket_expressions(bigram_hash_sql: str, num_buckets: int) -> list[str]:
    """Build SQL for the hash buckets of `word`, its bigram and its two-character suffix.

    Suffixes capture trailing noise on words that are too rare to have their own counts.
    """
    hash_exprs = ("hash(word)", bigram_hash_sql, "hash(1, substring(word, -2))")
    return [f"CAST({expr} & {num_buckets - 1} AS int)" for expr in hash_exprs]


def _with_repeated_word_count(
    df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Count the words covered by repeated `windows`, sorting by hash to make duplicates adjacent."""
    indexed_windows = "transform(windows, (hash, start) -> struct(hash, start))"
    has_repeats = "size(array_distinct(windows)) < size(windows)"
    df = _project_once(
        df,
        passthrough_cols,
        sorted=f"if({has_repeats}, sort_array({indexed_windows}), array())",
    )
    is_repeated = (
        "run.hash = get(sorted, i - 1).hash OR run.hash = get(sorted, i + 1).hash"
    )
    starts = f"sort_array(filter(sorted, (run, i) -> {is_repeated}).start)"
    df = _project_once(df, passthrough_cols, starts=starts)
    covered_counts = (
        "transform(starts, (start, i) -> least(get(starts, i + 1) - start, 5))"
    )
    return _project_once(
        df,
        passthrough_cols,
        n_repeat_words=f"aggregate({covered_counts}, 0L, (sum, n) -> sum + n)",
    )
