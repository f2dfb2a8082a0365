"""Queries that split text into lines and words, or archive it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import words
from wordtide.plans.inputs import line_stream
from wordtide.plans.sql_parts import FILE_LINES, WORDS
from wordtide.sinks.console import show_nothing
from wordtide.sinks.files import land_files
from wordtide.sources.lines import TextFolder
from wordtide.sources.tables import read_table
from wordtide.streaming.archive import archive_lines
from wordtide.streaming.totals import keep_totals
from wordtide.workspace import new_scratch_path


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored lines into one row per word, with its position and a `count` of 1."""
    lines = read_table(spark, data_dir, "socket_lines")
    return words.with_unit_weight(words.posexplode_words(lines, "line_id"))


SPLIT_WORDS_SQL = f"""
SELECT line_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word,
    1::BIGINT AS count
FROM (SELECT line_id, {WORDS} AS words FROM socket_lines)
"""


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every delivered text file into numbered lines."""
    return words.split_file_lines(read_table(spark, data_dir, "text_files"))


TEXT_FILE_LINES_SQL = f"WITH {FILE_LINES} SELECT * FROM file_lines"


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each comma-separated word across all documents in a single batch."""
    lines = words.split_document_lines(read_table(spark, data_dir, "documents"))
    return words.count_words(words.explode_words(lines))


DOCUMENT_WORD_COUNT_SQL = f"""
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents)
SELECT word, count(*) AS count FROM (SELECT unnest({WORDS}) AS word FROM lines) GROUP BY word
"""


def text_folder_word_count(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Compute word totals from a watched directory, using the first delivery of each file name."""
    scratch_dir = new_scratch_path(spark, "text-folder")
    land_files(read_table(spark, data_dir, "text_files"), f"{scratch_dir}/inbox")
    source = TextFolder(f"{scratch_dir}/inbox", files_per_batch)
    return keep_totals(spark, source, scratch_dir, show=show_nothing).result()


TEXT_FOLDER_WORD_COUNT_SQL = f"""
WITH {FILE_LINES}, counted AS (
    SELECT file_id FROM text_files WHERE file_bytes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) = 1
)
SELECT word, count(*) AS count
FROM (SELECT unnest({WORDS}) AS word FROM file_lines JOIN counted USING (file_id))
GROUP BY word
"""


def line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the line stream by day and hour, and return hourly statistics."""
    return archive_lines(spark, line_stream(data_dir)).result()


LINE_ARCHIVE_SQL = """
SELECT utc::DATE AS utc_day, hour(utc)::INT AS utc_hour, count(line) AS archived,
    count(*) - count(line) AS quarantined, coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes
FROM (SELECT DISTINCT line_id, line, make_timestamp(epoch_us(received_at)) AS utc FROM socket_lines)
GROUP BY ALL
"""
