"""Queries that run each operator on the full tables of a corpus, with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import spans
from wordtide.llm.jaccard import jaccard_components
from wordtide.llm.joins import size_aware_join
from wordtide.llm.language_model import score_documents
from wordtide.llm.packing import pack_sequences
from wordtide.llm.personal_data import SEED_RULES, find_personal_data
from wordtide.llm.quality_classifier import (
    ACCEPT_SCORE,
    fit_quality_classifier,
    quality_score,
)
from wordtide.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wordtide.llm.repeats import remove_repeats
from wordtide.llm.secret_scan import BASE_RULES, scan_secrets
from wordtide.llm.segmentation import PieceModel, sample_pieces
from wordtide.llm.tables import read_corpus_table, vocabulary_file
from wordtide.llm.token_pieces import tokenize_pieces
from wordtide.llm.vector_search import nearest_neighbours

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = tokenize_pieces(
        _read_documents(spark, data_dir),
        vocabulary_file(WORD_VOCABULARY),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(checksummed, SEQUENCE_TOKENS)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one SentencePiece encoding per document and check that it round-trips."""
    model = PieceModel.load(vocabulary_file(PIECE_VOCABULARY))
    sampled = sample_pieces(_read_documents(spark, data_dir), model)
    return sampled.withColumn(
        "n_pieces", F.zeroifnull(F.array_size("ids")).cast("long")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of keys, tokens and passwords in each document."""
    return _span_report(
        scan_secrets(_read_documents(spark, data_dir)), F.col("secrets"), BASE_RULES
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report removal statistics per document."""
    span_lengths = F.transform("removed", lambda span: span.end - span.start)
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with 25% of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = quality_score("text", fit_quality_classifier(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, using documents labelled high quality as the reference corpus."""
    docs = _read_documents(spark, data_dir)
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    reference_docs = size_aware_join(
        docs, positive_labels.select("doc_id"), ["doc_id"], "left_semi"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_quality_rules(docs, fit_log_ratios(reference_docs, docs))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding 20% of documents out of training."""
    return score_documents(
        _read_documents(spark, data_dir), held_out=_in_fold(1, folds=5)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII, such as email and network addresses and card and phone numbers."""
    return _span_report(
        find_personal_data(_read_documents(spark, data_dir)), F.col("spans"), SEED_RULES
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _span_report(
    df: DataFrame, spans_col: Column, rules: Sequence[spans.Rule]
) -> DataFrame:
    """Return span counts for each of `rules`, a digest of those spans, and all spans as text."""
    kinds = [rule.kind for rule in rules]
    return df.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(spans_col, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(spans.filter_by_kind(spans_col, *kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(spans_col).alias("spans"),
    )
