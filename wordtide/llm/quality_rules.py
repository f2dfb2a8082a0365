"""Filters documents by heuristic rules and by similarity to a trusted corpus.

Similarity is the log-likelihood ratio of a document's hashed unigrams and bigrams under two
multinomials, one fitted on trusted documents and one on the raw corpus (Xie et al., NeurIPS
2023). Uses only built-in Spark functions, and shuffles only bucket counts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.frames import let, text_or_empty
from wordtide.llm.spans import matches
from wordtide.workspace import materialize_with_metrics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_BUCKETS = 1 << 18

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 5
# Log ratios are stored as integer thousandths of a nat, so sums are exact in any order.
_UNITS_PER_NAT = 1000
# Pseudo-count of neutral n-grams added to every document, so short ones are not rejected by noise.
_NEUTRAL_NGRAMS = 40


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, num_buckets: int = 1 << 15
) -> list[int]:
    """Compute log(trusted share / raw share) for each hash bucket, in thousandths of a nat.

    Both corpora are counted in full. Trusted shares are smoothed towards the raw shares, so a
    bucket with no observations has a log ratio of 0. With no trusted text, all log ratios are 0.
    """
    if not 1 <= num_buckets <= MAX_BUCKETS:
        raise ValueError(f"expected 1 to {MAX_BUCKETS} buckets")

    def count_ngrams(docs: DataFrame, count_col: str) -> DataFrame:
        # Exploded rows stay in generated code, which is several times faster than array functions.
        words = docs.select(_words(F.col("text")).alias("words"))
        exploded = words.select(
            "words", F.posexplode_outer("words").alias("place", "word")
        )
        word_hash = F.xxhash64("word")
        prev_hash = F.xxhash64(F.get("words", F.col("place") - 1))
        bigram_hash = F.when(F.col("place") > 0, F.xxhash64(prev_hash, word_hash))
        ngrams = exploded.dropna(subset="word").select(
            F.explode(F.array(word_hash, bigram_hash)).alias("ngram")
        )
        bucket = _bucket(F.col("ngram"), num_buckets).alias("bucket")
        return ngrams.dropna().groupBy(bucket).agg(F.count("*").alias(count_col))

    counts, totals = materialize_with_metrics(
        count_ngrams(trusted, "trusted")
        .join(count_ngrams(raw, "raw"), "bucket", "full")
        .fillna(0),
        trusted=F.zeroifnull(F.sum("trusted")),
        raw=F.zeroifnull(F.sum("raw")),
    )
    # Additive smoothing: add 5 to both the trusted count and the one expected from the raw corpus.
    expected = F.col("raw") * (totals["trusted"] / max(1, totals["raw"]))
    log_ratio = F.round(_UNITS_PER_NAT * F.ln((F.col("trusted") + 5) / (expected + 5)))
    log_ratios = dict(counts.select("bucket", log_ratio.cast("int")).collect())
    return [log_ratios.get(bucket, 0) for bucket in range(num_buckets)]


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = -0.1
) -> DataFrame:
    """Add text statistics, `log_ratio` (in nats per n-gram) and a `kept` flag to `docs`.

    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in 5-word windows that occur more than
    once). `base_failed` is true for texts with fewer than 10 words, including null and empty ones,
    or with over 20% repeated words. `kept` is true if the text passes those rules and its log ratio
    is at least `min_log_ratio`. Long texts are not truncated. Rows are evaluated independently,
    regardless of id. Existing columns with these names are replaced; all others pass through.
    """
    text = text_or_empty()
    # A literal array is built once per task, whereas a joined one would be copied into each row.
    ratio_lookup = F.from_json(
        F.lit(json.dumps(list(log_ratios), separators=(",", ":"))), "ARRAY<LONG>"
    )

    def add_log_ratio(acc: Column, ngram: Column) -> Column:
        return acc + ratio_lookup[_bucket(ngram, len(log_ratios))]

    def build_stats(words: Column, unigrams: Column, bigrams: Column) -> Column:
        total = F.aggregate(
            F.concat(unigrams, bigrams), F.lit(0).cast("long"), add_log_ratio
        )
        num_ngrams = F.size(unigrams) + F.size(bigrams) + _NEUTRAL_NGRAMS
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(bigrams).alias("n_repeat_words"),
            (total / _UNITS_PER_NAT / num_ngrams).alias("log_ratio"),
        )

    def compute_word_stats(words: Column) -> Column:
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(
            word_hashes,
            lambda unigrams: let(
                _hash_bigrams(unigrams),
                lambda bigrams: build_stats(words, unigrams, bigrams),
            ),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    counts = {
        "n_symbols": F.octet_length(F.concat_ws("", matches(text, _SYMBOLS_PATTERN))),
        "n_dup_lines": let(
            line_hashes,
            lambda hashes: F.size(hashes) - F.size(F.array_distinct(hashes)),
        ),
    }
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    # Use a generator so the word statistics are evaluated once, however often they are referenced.
    word_stats = F.inline_outer(F.transform(F.array(_words(text)), compute_word_stats))
    return (
        docs.drop("n_words", "word_chars", "n_repeat_words", "log_ratio")
        .select("*", word_stats)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("log_ratio") >= min_log_ratio))
    )


def _words(text: Column) -> Column:
    return matches(text, _WORD_PATTERN)


def _hash_bigrams(word_hashes: Column) -> Column:
    next_hashes = F.slice(word_hashes, 2, F.size(word_hashes))
    return F.transform(
        next_hashes, lambda next_hash, i: F.xxhash64(word_hashes[i], next_hash)
    )


def _bucket(ngram: Column, num_buckets: int) -> Column:
    return F.pmod(ngram, F.lit(num_buckets).cast("long"))


def _count_repeated_words(bigrams: Column) -> Column:
    """Count the words covered by duplicate windows, given the text's bigram hashes."""

    def count_duplicate_words(window_hashes: Column) -> Column:
        keyed = F.transform(
            window_hashes, lambda key, i: F.struct(key.alias("key"), i.alias("start"))
        )
        starts = let(F.sort_array(keyed), find_duplicate_starts)
        has_duplicates = F.size(F.array_distinct(window_hashes)) < F.size(window_hashes)
        return (
            F.when(has_duplicates, let(starts, count_covered_words))
            .otherwise(0)
            .cast("long")
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_key = F.get(sorted_windows, i - 1).key
            next_key = F.get(sorted_windows, i + 1).key
            return window.key.eqNullSafe(prev_key) | window.key.eqNullSafe(next_key)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    # Three bigrams cover the five words of a window.
    last_bigrams = F.slice(bigrams, 4, F.size(bigrams))
    window_hashes = F.transform(
        last_bigrams, lambda last, i: F.xxhash64(bigrams[i], bigrams[i + 2], last)
    )
    return let(window_hashes, count_duplicate_words)
