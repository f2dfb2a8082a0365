"""Small synthetic corpora and edge-case rows for operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Übung ÜBUNG übung",
    "a\u00a0b\u2003c \x00 \x1f ▁mark \ufeff 漢字 😀😀 e\u0301",
    "  two  spaces \n\n and\ttabs\r\n",
]
# Column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row size rank block draw blob place due spans secrets removed kept places score n_words"
    " log_ratio held_out start end home key count sequence_id offset component_id first_rank"
).split()


def prose(generator: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    syllables = "ba de ki lo mu na ré si tu vö".split()
    parts = []
    for _ in range(words):
        word_id = int(vocabulary ** generator.random())
        word = "".join(syllables[int(digit)] for digit in str(word_id))
        parts += [word, generator.choice([" "] * 12 + [", ", ". ", ".\n"])]
    return "".join(parts).rstrip()


def apply_random_edits(generator: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[generator.randrange(len(words))] = f"edit{generator.randrange(10**6)}"
    return " ".join(words)


def junk(generator: random.Random, words: int) -> str:
    suffix = generator.choice(["$$$", "###", "!!", " |"])
    return " ".join(word.upper() + suffix for word in prose(generator, words).split())


def lowered_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", df._jdf.queryExecution().toString()))
