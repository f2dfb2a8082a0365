"""Exact substring deduplication using run-length BWT indexes.

A corpus is too large for a single index, so it is sharded to co-locate identical windows
(substrings of the minimum length):

1. Each window is keyed by its minimizer, the smallest hash among its k-grams. Identical windows
   always share a key and adjacent windows usually do. A window with a unique key cannot repeat.
2. The remaining windows are routed by their key's `home`, a partition key that identifies one of
   the text pages containing it. Adjacent windows with the same home are merged into a segment, and
   identical segments are deduplicated and counted before their text is shuffled.
3. Each shard therefore holds passages along with their variants. It is indexed, and positions whose
   matching statistic reaches the minimum length are marked (`wordtide.llm.run_index`).
4. A home whose segments exceed one shard is split into slices. Each slice's index yields its
   distinct windows, whose fingerprints are matched against those of the other slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm import arrays, parcels
from wordtide.llm.frames import Corpus, key_by_document, let, text_or_empty
from wordtide.llm.joins import size_aware_join
from wordtide.llm.postings import (
    PostingSpec,
    RoutingConfig,
    SharedPostings,
    map_shared_postings,
)
from wordtide.llm.run_index import MAX_SYMBOLS, RunIndex
from wordtide.llm.texts import TextBatch, hash_windows
from wordtide.operators.skew import join_skewed
from wordtide.session import get_shuffle_partitions
from wordtide.workspace import materialize, materialize_with_metrics

PAGE_BYTES = 1 << 15

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_SEGMENTS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, home: BIGINT>>"
_SPAN_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT"
# Sentinel bucket for parcels of repeated spans. All other buckets hold fingerprints.
_MARKED = -1
_SEPARATOR = 1
_FINGERPRINTS_PER_BUCKET = 1 << 21
# Small `home` groups are indexed together, up to a size whose arrays fit in the CPU cache.
_SMALL_SHARD_BYTES = 1 << 16


def remove_repeats(docs: DataFrame, min_bytes: int = 400, **options) -> DataFrame:
    """Add `removed` (sorted spans from `find_repeated_spans`) and `kept` (the remaining bytes).

    A span may split a multi-byte character; use `remove_byte_spans` to get valid text. Null texts
    are treated as empty. Rows with the same id and text count as one document, so they do not match
    each other. Every other row is a separate document, even if its id is null or shared. Existing
    `removed` and `kept` columns are overwritten; other columns pass through.
    """
    keyed = key_by_document(docs.drop("removed"))
    spans = find_repeated_spans(
        keyed.select("doc_id", "row.text"), min_bytes, **options
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        _collect_as_json("start", "end").alias("removed")
    )
    joined = size_aware_join(keyed, spans_by_doc, ["doc_id"], "left").select(
        "row.*", "removed"
    )
    removed = F.coalesce(
        F.from_json("removed", _SPANS_TYPE), F.array().cast(_SPANS_TYPE)
    )
    content = text_or_empty().cast("binary")
    retained = F.when(F.size("removed") == 0, content).otherwise(
        let(content, _retained_bytes)
    )
    return joined.withColumn("removed", removed).withColumn("kept", retained)


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove every character of `text` that overlaps one of the byte `spans`."""

    def trim_partial_chars(gap: Column) -> Column:
        # Latin-1 maps each byte to one character, so a regex can trim partial UTF-8 sequences.
        pattern = r"^[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
        return F.encode(
            F.regexp_replace(F.decode(gap, "ISO-8859-1"), pattern, ""), "ISO-8859-1"
        )

    def concat_gaps(content: Column) -> Column:
        gaps = F.transform(_slices_outside_spans(content, spans), trim_partial_chars)
        return F.array_join(gaps.cast("array<string>"), "")

    return F.when(F.size(spans) == 0, text).otherwise(
        let(text.cast("binary"), concat_gaps)
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    shard_bytes: int = 1 << 20,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Find the maximal byte spans covered by repeated substrings of length `min_bytes`.

    Returns `doc_id`, `start` and `end` (exclusive), with offsets in UTF-8 bytes. All occurrences
    are reported, including those that overlap or share a document; matches never cross documents.
    Null, empty and short texts have no spans, and long texts are searched in full. Rows with a null
    id are dropped, rows with the same id count as one document, and other columns are ignored.
    """
    if not 1 <= min_bytes <= PAGE_BYTES or not 1 <= shard_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"min_bytes is 1 to {PAGE_BYTES}, and shard_bytes 1 to {MAX_SYMBOLS}"
        )
    segments = materialize(
        _find_candidate_segments(Corpus.of(docs), min_bytes, routing)
    )
    distinct_segments = materialize(
        segments.groupBy("home", "digest").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.max(F.col("end") - F.col("start") + 1).alias("size"),
        )
    )
    home_sizes, oversized_metrics = materialize_with_metrics(
        distinct_segments.groupBy("home")
        .agg(F.sum("size").alias("load"), F.min("copies").alias("fewest"))
        .where(F.col("fewest") == 1)
        .drop("fewest"),
        size=F.sum(F.when(F.col("load") > shard_bytes, F.col("load")).otherwise(0)),
    )
    segments_to_index = join_skewed(distinct_segments, home_sizes, ["home"]).select(
        "first.*", "copies", F.ceil(F.col("load") / shard_bytes).alias("slices")
    )
    spark = docs.sparkSession
    max_fingerprints = oversized_metrics["size"] or 0
    router = parcels.BucketRouter.of(
        spark, max_fingerprints, _FINGERPRINTS_PER_BUCKET, routing.fan_out
    )
    search = partial(
        _search_shards, width=min_bytes, shard_bytes=shard_bytes, router=router
    )
    shard_results = materialize(
        size_aware_join(segments, segments_to_index, ["doc_id", "start"])
        .withColumn("slice", F.pmod(F.xxhash64("digest"), F.col("slices")))
        .drop("digest", "end")
        .repartition(get_shuffle_partitions(spark), "home", "slice")
        .sortWithinPartitions("home", "slice")
        .mapInArrow(search, parcels.SCHEMA)
    )

    is_span_bucket = F.col("bucket") == _MARKED
    shard_spans = shard_results.where(is_span_bucket).mapInArrow(
        _unpack_spans, _SPAN_SCHEMA
    )
    cross_slice = router.deliver(shard_results.where(~is_span_bucket))
    cross_slice = cross_slice.applyInArrow(
        lambda bucket: _match_slices(bucket, min_bytes), _SPAN_SCHEMA
    )
    duplicate_digests = distinct_segments.where(F.col("copies") > 1).select("digest")
    duplicates = join_skewed(
        segments.drop("text"), duplicate_digests, ["digest"], "left_semi"
    )
    return _merge_spans(
        shard_spans.union(cross_slice).union(
            duplicates.select("doc_id", "start", "end")
        )
    )


def _find_candidate_segments(
    corpus: Corpus, width: int, routing: RoutingConfig
) -> DataFrame:
    """Return the segments that may repeat, with their offsets, `home`, `text` and `digest`."""
    spec = PostingSpec(partial(_window_keys, width=width), _page_key, details=2)
    merge_windows = partial(_merge_adjacent_windows, width=width)
    segments = map_shared_postings(
        corpus, spec, merge_windows, f"{_SPAN_SCHEMA}, home BIGINT", routing
    )
    segments_by_doc = segments.groupBy("doc_id").agg(
        _collect_as_json("start", "end", "home").alias("places")
    )

    def extract_segments(content: Column) -> Column:
        return F.transform(
            F.from_json("places", _SEGMENTS_TYPE),
            lambda seg: seg.withField(
                "text", _slice_bytes(content, seg["start"], seg["end"])
            ),
        )

    return (
        size_aware_join(corpus.docs, segments_by_doc, ["doc_id"])
        .select("doc_id", F.inline(let(F.col("text").cast("binary"), extract_segments)))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _window_keys(texts: TextBatch, width: int) -> tuple[np.ndarray, ...]:
    """Build a posting for each run of windows that share a minimizer.

    Returns the posting count per text, then each posting's key, start offset and window count.
    """
    kgram_size = max(1, width * 16 // 25)
    kgrams_per_window = width - kgram_size + 1
    window_counts = np.maximum(texts.lengths - width + 1, 0)
    ends = texts.offsets[:-1] + window_counts
    page_counts = -(-window_counts // PAGE_BYTES)
    page_starts = np.repeat(
        texts.offsets[:-1], page_counts
    ) + PAGE_BYTES * arrays.ranges(0, page_counts)

    keys = np.zeros(len(texts.data) + 1, np.int64)
    key_recurs = np.zeros(len(keys), bool)
    for offset in range(0, len(texts.data) - width + 1, PAGE_BYTES):
        hashes = hash_windows(
            texts.data[offset : offset + PAGE_BYTES + width], kgram_size
        )
        minimizers = _sliding_minimum(hashes, kgrams_per_window)
        keys[offset : offset + len(minimizers)] = minimizers
        # A run can contain two identical windows only if its key stays the same after a k-gram
        # with that hash slides out of the window.
        next_keys = minimizers[1:]
        key_recurs[offset : offset + len(next_keys)] = (
            hashes[: len(next_keys)] == next_keys
        )

    is_run_start = np.append(True, keys[1:] != keys[:-1])
    is_run_start[page_starts] = is_run_start[ends] = True
    starts = np.flatnonzero(is_run_start)
    starts, lengths = starts[:-1], np.diff(starts)
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    # Emit two postings for a run whose key recurs within it, so the key counts as repeated.
    recurrences = np.flatnonzero(key_recurs)
    emit_twice = np.searchsorted(recurrences, starts + lengths) > np.searchsorted(
        recurrences, starts
    )
    run_indices = np.repeat(
        np.arange(len(starts)), (starts < ends[text_indices]) * (1 + emit_twice)
    )
    starts = starts[run_indices]
    text_indices = text_indices[run_indices]
    counts = np.bincount(text_indices, minlength=len(ends))
    return (
        counts,
        keys[starts],
        starts - texts.offsets[text_indices],
        lengths[run_indices],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _page_key(doc_ids: np.ndarray, firsts: np.ndarray, _: np.ndarray) -> np.ndarray:
    return arrays.mix64(arrays.mix64(doc_ids) + firsts // PAGE_BYTES)


def _merge_adjacent_windows(
    _ids: np.ndarray, _totals: np.ndarray, shared: SharedPostings, width: int
) -> pa.Table:
    """Merge adjacent windows with the same page and `home` into segments."""
    order = np.lexsort((shared.details[0], shared.doc_ids))
    order = order[arrays.find_runs(shared.doc_ids[order], shared.details[0][order])[0]]
    doc_ids = shared.doc_ids[order]
    homes = shared.homes[order]
    offsets, window_counts = shared.details[:, order]
    skipped_windows = offsets - arrays.lengths_to_offsets(window_counts)[:-1]
    starts, counts = arrays.find_runs(
        doc_ids, homes, skipped_windows, offsets // PAGE_BYTES
    )
    ends = (offsets + window_counts)[starts + counts - 1] + width - 1
    return pa.table(
        {
            "doc_id": doc_ids[starts],
            "start": offsets[starts],
            "end": ends,
            "home": homes[starts],
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    width: int,
    shard_bytes: int,
    router: parcels.BucketRouter,
) -> Iterator[pa.RecordBatch]:
    """Yield parcels of each shard's repeated spans and each slice's distinct window hashes."""
    for shard in _split_into_shards(batches, shard_bytes):
        texts = TextBatch.of(shard["text"])
        symbols = np.insert(texts.data + np.uint16(2), texts.offsets[1:], _SEPARATOR)
        lcp_prev, lcp_next = RunIndex.of(symbols).matching_statistics()

        window_counts = texts.lengths - width + 1
        rows, positions = arrays.lengths_to_parent_indices(
            window_counts
        ), arrays.ranges(texts.offsets[:-1], window_counts)
        lcp_prev = lcp_prev[positions + rows]
        lcp_next = lcp_next[positions + rows]
        doc_ids = shard["doc_id"].to_numpy()[rows]
        starts = positions + (shard["start"].to_numpy() - texts.offsets[:-1])[rows]
        is_repeated = np.maximum(lcp_prev, lcp_next) >= width
        spans = _windows_to_spans(doc_ids[is_repeated], starts[is_repeated], width)
        yield parcels.pack(np.full(len(spans[0]), _MARKED), spans)

        distinct = np.flatnonzero(
            (lcp_prev < width) & (shard["slices"].to_numpy() > 1)[rows]
        )
        if len(distinct):
            # Use separate hashes for bucketing and for comparison within a bucket, so the false
            # positive rate does not grow with the corpus.
            bucket_hashes, fingerprints = (
                hash_windows(texts.data, width, seed)[positions[distinct]]
                for seed in (1, 2)
            )
            yield router.send(
                [bucket_hashes >> 32, fingerprints, doc_ids[distinct], starts[distinct]]
            )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards of at most `shard_bytes`, or of a single oversized segment.

    A `home` group that is not sliced is never split across shards.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for group in arrays.rebatch_by_key(batches, ["home", "slice"]):
        offsets = arrays.lengths_to_offsets(TextBatch.of(group["text"]).lengths + 1)
        for rows in arrays.chunk_ranges(offsets, shard_bytes):
            size = offsets[rows.stop] - offsets[rows.start]
            if buffer and buffered_bytes + size > min(shard_bytes, _SMALL_SHARD_BYTES):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(group[rows])
            buffered_bytes += size
    if buffer:
        yield pa.concat_batches(buffer)


def _match_slices(bucket: pa.Table, width: int) -> pa.Table:
    _, fingerprints, doc_ids, starts = parcels.unpack(bucket, 4)
    is_repeated = pd.Index(fingerprints).duplicated(keep=False)
    spans = _windows_to_spans(doc_ids[is_repeated], starts[is_repeated], width)
    return pa.table(spans, ["doc_id", "start", "end"])


def _windows_to_spans(
    doc_ids: np.ndarray, starts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Convert the windows at `starts` to spans, merging consecutive windows that overlap."""
    deltas = np.diff(starts, prepend=0)
    run_starts, run_lengths = arrays.find_runs(
        doc_ids, np.cumsum((deltas < 0) | (deltas > width))
    )
    return [
        doc_ids[run_starts],
        starts[run_starts],
        starts[run_starts + run_lengths - 1] + width,
    ]


def _unpack_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(parcels.unpack(pa.table(batch), 3)), ["doc_id", "start", "end"]
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _collect_as_json(*fields: str) -> Column:
    """Collect `fields` into a sorted JSON array, whose size can be measured before a broadcast."""
    return F.to_json(F.sort_array(F.collect_list(F.struct(*fields))))


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, (start + 1).cast("int"), (end - start).cast("int"))


def _slices_outside_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(content).cast("long"))
    return F.zip_with(
        starts, ends, lambda start, end: _slice_bytes(content, start, end)
    )


def _retained_bytes(content: Column) -> Column:
    # Casting between binary and string neither validates nor modifies the bytes.
    return F.array_join(
        _slices_outside_spans(content, F.col("removed")).cast("array<string>"), ""
    ).cast("binary")
