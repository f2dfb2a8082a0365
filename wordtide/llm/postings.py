"""Finds the keys in each document that occur more than once in the corpus.

A posting is one occurrence of a 64-bit key in a document. Postings are first shuffled by key, and
keys that occur only once are dropped. The rest are shuffled by document, along with a summary of
their key. The bucket count scales with the corpus, so bucket size stays roughly constant.

A hot key, one that occurs in a large share of the documents, would skew its bucket. Hot keys are
detected up front from a sample, and their postings are routed directly by document. This only
affects routing: a hot key that the sample misses is still found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import parcels
from wordtide.llm.arrays import mix64, ranges, find_runs
from wordtide.llm.frames import Corpus, limit_arrow_batches
from wordtide.llm.texts import TextBatch, text_chunks


class RoutingConfig(NamedTuple):
    """Controls how postings are partitioned across tasks. Does not affect results."""

    text_bytes_per_bucket: int = 1 << 23
    sample_one_in: int = 256
    hot_sample_count: int = 8
    max_hot_keys: int = 1 << 18
    fan_out: int = 1 << 13


class PostingSpec(NamedTuple):
    """Defines how postings are extracted from text.

    `extract(texts)` returns the posting count per text, the keys, and `details` additional arrays
    with one value per posting. `origin(doc_ids, *details)` returns an id for each source location.
    """

    extract: Callable[[TextBatch], Sequence[np.ndarray]]
    origin: Callable[..., np.ndarray]
    details: int = 0


class SharedPostings(NamedTuple):
    """Unordered postings of duplicate keys. All postings of a key have the same summary."""

    doc_ids: np.ndarray
    frequencies: np.ndarray
    """The key's posting count, estimated for hot keys."""
    homes: np.ndarray
    """The key's minimum origin, which co-occurring keys usually share."""
    signatures: np.ndarray
    """A fingerprint that is equal only for keys with the same origins."""
    details: np.ndarray


BucketFinalizer = Callable[[np.ndarray, np.ndarray, SharedPostings], pa.Table]


def map_shared_postings(
    corpus: Corpus,
    spec: PostingSpec,
    finalize: BucketFinalizer,
    schema: str,
    routing: RoutingConfig,
) -> DataFrame:
    """Apply `finalize(doc_ids, totals, shared)` to each bucket of documents and return its rows.

    `doc_ids` are sorted ascending, and `totals` counts all postings per document, shared or not.
    """
    spark = corpus.docs.sparkSession
    limit_arrow_batches(spark)
    router = parcels.BucketRouter.of(
        spark, corpus.size, routing.text_bytes_per_bucket, routing.fan_out
    )
    hot_broadcast = spark.sparkContext.broadcast(
        _find_hot_keys(corpus.docs, spec, routing)
    )
    posting_width = 2 + spec.details
    shared_width = 4 + spec.details

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys = pd.Index(hot_broadcast.value[0])
        hot_summaries = hot_broadcast.value[1:]
        for rows, texts in text_chunks(batches):
            totals, keys, *details = spec.extract(texts)
            doc_ids = rows["doc_id"].to_numpy()
            postings = np.stack([keys, np.repeat(doc_ids, totals), *details])
            hot_indices = hot_keys.get_indexer(keys)
            cold = postings.compress(hot_indices < 0, 1)
            hot = postings.compress(hot_indices >= 0, 1)
            yield router.send(cold)

            # A header record, marked by frequency 0, carries each document's total posting count.
            headers = np.zeros((shared_width, len(doc_ids)), np.int64)
            headers[0], headers[2] = doc_ids, totals
            hot = np.vstack(
                [hot[1], hot_summaries[:, hot_indices[hot_indices >= 0]], hot[2:]]
            )
            yield router.send(np.hstack([headers, hot]))

    def summarize_keys(bucket: pa.Table) -> pa.Table:
        shared = _find_shared_postings(parcels.unpack(bucket, posting_width), spec)
        return pa.table(
            router.send(np.hstack([shared, parcels.unpack(bucket, shared_width)]))
        )

    def finalize_bucket(bucket: pa.Table) -> pa.Table:
        records = parcels.unpack(bucket, shared_width)
        headers = records.compress(records[1] == 0, 1)
        shared = records.compress(records[1] > 0, 1)
        headers = headers[:, np.argsort(headers[0])]
        return finalize(headers[0], headers[2], SharedPostings(*shared[:4], shared[4:]))

    emitted = corpus.docs.mapInArrow(emit_postings, parcels.SCHEMA)
    summarized = router.deliver(emitted).applyInArrow(summarize_keys, parcels.SCHEMA)
    return router.deliver(summarized).applyInArrow(finalize_bucket, schema)


def _find_shared_postings(postings: np.ndarray, spec: PostingSpec) -> list[np.ndarray]:
    """Return the `SharedPostings` fields for the `postings` whose key occurs more than once."""
    key_order = np.argsort(postings[0])
    starts, counts = find_runs(postings[0][key_order])
    starts, counts = starts[counts > 1], counts[counts > 1]
    shared_indices = key_order[ranges(starts, counts)]
    doc_ids, *details = postings[1:].take(shared_indices, axis=1)
    origins = spec.origin(doc_ids, *details)
    group_starts = np.cumsum(counts) - counts
    signatures = np.add.reduceat(mix64(origins), group_starts)
    summaries = counts, np.minimum.reduceat(origins, group_starts), signatures
    fields = doc_ids, *(np.repeat(summary, counts) for summary in summaries), *details
    # A document's identical summaries compress to almost nothing when they are adjacent.
    output_order = np.lexsort((fields[3], doc_ids))
    return [field[output_order] for field in fields]


def _find_hot_keys(
    docs: DataFrame, spec: PostingSpec, routing: RoutingConfig
) -> np.ndarray:
    """Detect up to `max_hot_keys` hot keys from a sample of `docs`.

    Return an array whose rows are the keys, estimated frequencies, minimum origins and signatures.
    """

    def extract_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            totals, keys, *details = spec.extract(texts)
            origins = spec.origin(
                np.repeat(rows["doc_id"].to_numpy(), totals), *details
            )
            yield pa.record_batch({"key": keys, "origin": origins})

    hot_key_stats = (
        docs.where(F.pmod(F.xxhash64("doc_id"), routing.sample_one_in) == 0)
        .mapInArrow(extract_postings, "key BIGINT, origin BIGINT")
        .groupBy("key")
        .agg(F.count("*").alias("seen"), F.min("origin").alias("home"))
        .where(F.col("seen") >= max(2, routing.hot_sample_count))
        .orderBy(F.desc("seen"), "key")
        .limit(routing.max_hot_keys)
        .toArrow()
    )
    keys, sample_counts, min_origins = (
        column.to_numpy() for column in hot_key_stats.columns
    )
    return np.stack([keys, sample_counts * routing.sample_one_in, min_origins, keys])
