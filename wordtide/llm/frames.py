"""DataFrame and Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.skew import join_skewed

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default is much larger, and several copies of each batch are held in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by `doc_id`, keeping the row whose text sorts last.

    Checks for duplicate IDs first to avoid shuffling the text when they are already unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (None, 1):
        return docs
    max_row = F.max(F.struct("text", *docs.drop("text").columns))
    return (
        docs.groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
        .select(docs.columns)
    )


def key_by_document(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `row` struct, keyed by a `doc_id` that is unique per (ID, text) pair.

    The key is the original ID if it is unique and non-null, otherwise a 64-bit hash of ID and text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"))
    id_counts = rows.groupBy("doc_id").count()
    ambiguous_ids = id_counts.filter((F.col("count") > 1) | F.col("doc_id").isNull())
    if ambiguous_ids.isEmpty():
        return rows
    unique_id = F.when(F.col("count").isNull(), F.col("doc_id"))
    key = F.coalesce(unique_id, F.xxhash64("doc_id", "row.text"))
    return join_skewed(rows, ambiguous_ids, ["doc_id"], "left").select(
        "row", key.alias("doc_id")
    )


class Corpus(NamedTuple):
    """Deduplicated `doc_id` and `text` rows (null text becomes empty), plus input size in bytes."""

    docs: DataFrame
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        (total_bytes,) = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
        return cls(deduplicate_by_id(docs), total_bytes)
