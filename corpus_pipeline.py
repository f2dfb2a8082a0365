"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. All stages except the last return the document columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.filesystem import FileSystem
from wordtide.llm.frames import deduplicate_by_id
from wordtide.llm.jaccard import jaccard_components
from wordtide.llm.joins import size_aware_join
from wordtide.llm.packing import pack_sequences
from wordtide.llm.quality_classifier import (
    ACCEPT_SCORE,
    fit_quality_classifier,
    quality_score,
)
from wordtide.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, WORD_VOCABULARY
from wordtide.llm.repeats import remove_byte_spans, remove_repeats
from wordtide.llm.secret_scan import scan_secrets
from wordtide.llm.spans import redact_spans
from wordtide.llm.tables import read_corpus_table, vocabulary_file
from wordtide.llm.token_pieces import tokenize_pieces
from wordtide.session import build_session
from wordtide.workspace import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# A 50-word passage exceeds this length even when its words are short.
MIN_REPEAT_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels.

    Null text is scored as an empty string. If there are no labeled examples, all rows are kept.
    """
    docs = _select_document_columns(docs)
    forest = fit_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        docs.filter(quality_score("text", forest) >= ACCEPT_SCORE)
        if forest.examples
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Documents with no words are never clustered and are kept. Rows with a null ID are dropped, and
    rows that share an ID are deduplicated to the one whose text sorts last.
    """
    docs = deduplicate_by_id(_select_document_columns(docs))
    components = jaccard_components(docs, shingle_words=5, threshold=0.8)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return _select_document_columns(
        size_aware_join(docs, duplicate_ids, ["doc_id"], "left_anti")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each long repeated passage, preserving all rows and null texts."""
    annotated = remove_repeats(_select_document_columns(docs), MIN_REPEAT_BYTES)
    return _replace_text(
        annotated, remove_byte_spans(F.col("text"), F.col("removed")), "removed"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords, preserving all rows and null texts."""
    scanned = scan_secrets(_select_document_columns(docs))
    return _replace_text(
        scanned, redact_spans(F.col("text"), F.col("secrets")), "secrets"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token `ids` and assign each a sequence and offset.

    Null text is treated as an empty string.
    """
    vocabulary = vocabulary_file(WORD_VOCABULARY)
    pieces = tokenize_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_sequences(pieces, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared scratch directory."""
    return run_in_folder(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_in_folder(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages, writing each stage's output to `<output_dir>/<stage name>`.

    Outputs are committed atomically and completed stages are skipped, so an interrupted run
    resumes when given the same directory. Use a new directory for different input documents.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    fs = FileSystem(spark, output_dir)
    for name, stage in STAGES:
        output_path = f"{output_dir}/{name}"
        if not fs.exists(output_path):
            staging_path = fs.pending_folder(output_dir)
            stage(spark, df, sf_dir).write.parquet(staging_path, compression="zstd")
            fs.rename(staging_path, output_path)
        df = spark.read.parquet(output_path)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables of documents and labels"
    )
    parser.add_argument(
        "folder", help="where the stages store their results, or have stored some"
    )
    args = parser.parse_args()
    run_in_folder(build_session("corpus-pipeline"), args.data_dir, args.folder)


def _select_document_columns(df: DataFrame) -> DataFrame:
    """Select only the document columns to avoid name collisions with columns a stage adds."""
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))


def _replace_text(df: DataFrame, text: Column, spans_col: str) -> DataFrame:
    df = df.withColumn("text", text)
    if "n_chars" in df.columns:
        n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        df = df.withColumn("n_chars", n_chars)
    return _select_document_columns(df)


if __name__ == "__main__":
    main()
