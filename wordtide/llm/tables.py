"""Helpers for reading corpus tables and locating vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`.

    `documents` has `doc_id, text, lang, source, n_chars`, `labels` has `doc_id, quality` for a
    subset of the documents, and `embeddings` has `vec_id, embedding`.
    """
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path to vocabulary file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
