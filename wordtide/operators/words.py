"""Transformations that tokenize lines and count words, for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import batch_end
from wordtide.functions.text import DELIMITER, decode_utf8, lines_of_file, words_of

_PARTITION_BITS_PER_SHARD = 4
_MAX_COPIES_PER_EXPLODE = 1 << 14


def explode_words(
    lines: DataFrame, *cols: Column | str, delimiter: str = DELIMITER
) -> DataFrame:
    """Explode the `line` column into one row per word, returning `cols` and `word`."""
    return lines.select(
        *cols, F.explode(words_of(F.col("line"), delimiter)).alias("word")
    )


def posexplode_words(
    lines: DataFrame, *cols: Column | str, delimiter: str = DELIMITER
) -> DataFrame:
    """Like `explode_words`, but add each word's zero-based position in its line as `pos`."""
    words = F.posexplode(words_of(F.col("line"), delimiter))
    return lines.select(*cols, words.alias("pos", "word"))


def with_unit_weight(words: DataFrame) -> DataFrame:
    """Add a `count` of 1 to every occurrence to match the word count schema."""
    return words.withColumn("count", F.lit(1).cast("long"))


def explode_batch_words(
    lines: DataFrame,
    interval_ms: int,
    *cols: str,
    time: str = "received_at",
    keep_wordless: bool = False,
) -> DataFrame:
    """Return one row per word with `cols`, `batch_ms` (derived from `time`) and `word`.

    If `keep_wordless` is set, a line with no words produces one row with a null word. This supports
    jobs that advance their batch time on every line.
    """
    explode = F.explode_outer if keep_wordless else F.explode
    batched = lines.withColumn("batch_ms", batch_end(time, interval_ms))
    return batched.select(
        *cols, "batch_ms", explode(words_of(F.col("line"))).alias("word")
    )


def count_words(words: DataFrame, *keys: str) -> DataFrame:
    """Count each word per `keys`. Partial aggregation keeps the shuffle small for hot words."""
    return words.groupBy(*keys, "word").agg(F.count("word").alias("count"))


def count_words_per_batch(
    lines: DataFrame,
    interval_ms: int,
    *,
    time: str = "received_at",
    keep_wordless: bool = False,
) -> DataFrame:
    """Aggregate `explode_batch_words` rows to `batch_ms, word, count`. Null words count as 0."""
    words = explode_batch_words(
        lines, interval_ms, time=time, keep_wordless=keep_wordless
    )
    return count_words(words, "batch_ms")


def count_words_sharded(words: DataFrame, *keys: str) -> DataFrame:
    """Like `count_words`, but return partial counts, one per word and shard of input partitions."""
    shard = F.shiftright(F.spark_partition_id(), _PARTITION_BITS_PER_SHARD)
    return count_words(words.withColumn("shard", shard), *keys, "shard").drop("shard")


def explode_counts(counts: DataFrame) -> DataFrame:
    """Replicate each row `count` times and drop the `count` column."""
    count = F.col("count")
    chunk_size = F.lit(_MAX_COPIES_PER_EXPLODE)
    starts = F.sequence(F.lit(0), count - 1, chunk_size)
    copies = F.sequence(F.lit(1), F.least(count - F.col("start"), chunk_size))
    exploded = counts.withColumn("start", F.explode(starts)).withColumn(
        "copy", F.explode(copies)
    )
    return exploded.drop("count", "start", "copy")


def deduplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep the first occurrence of each word per feed and batch, to limit flooding.

    The `dropped` column holds the number of duplicates removed.
    """
    first_occurrence = F.min(F.struct("received_at", "line_id", "pos")).alias("first")
    return (
        occurrences.groupBy("batch_ms", "feed", "word")
        .agg(first_occurrence, (F.count("*") - 1).alias("dropped"))
        .select("first.line_id", "first.pos", "batch_ms", "feed", "word", "dropped")
    )


def decode_record_lines(records: DataFrame) -> DataFrame:
    """Replace each broker record's `record_value` with its UTF-8 decoded text, `line`."""
    return records.withColumn("line", decode_utf8(F.col("record_value"))).drop(
        "record_value"
    )


def split_file_lines(files: DataFrame) -> DataFrame:
    """Split `file_bytes` into lines, returning `file_id`, a one-based `line_no` and `line`."""
    lines = F.posexplode(lines_of_file(F.col("file_bytes"))).alias("pos", "line")
    line_no = (F.col("pos").cast("long") + 1).alias("line_no")
    return files.select("file_id", lines).select("file_id", line_no, "line")


def split_document_lines(documents: DataFrame) -> DataFrame:
    """Split `text` on line feeds into one row per `line`, keeping any trailing empty line."""
    return documents.select(F.explode(F.split("text", "\n")).alias("line"))
