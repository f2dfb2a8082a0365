"""Sources and database setup for the predefined queries."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from wordtide.sinks.database import PASSWORD_VARIABLE, Database
from wordtide.sources.base import TableStream
from wordtide.sources.lines import LineTable
from wordtide.sources.tables import SCHEMAS, table_path
from wordtide.sources.topics import DEFAULT_GROUP, StoredLog

DATABASE_URL_SETTING = "spark.wordtide.database.url"
DATABASE_USER_SETTING = "spark.wordtide.database.user"


def line_stream(data_dir: str) -> LineTable:
    return LineTable(table_path(data_dir, "socket_lines"))


def topic_stream(
    data_dir: str, topics: str | None = None, group: str = DEFAULT_GROUP
) -> StoredLog:
    return StoredLog(table_path(data_dir, "topic_records"), topics, group)


def table_stream(data_dir: str, table_name: str) -> TableStream:
    return TableStream(table_path(data_dir, table_name), SCHEMAS[table_name])


def prepare_target_table(spark: SparkSession, base_name: str) -> tuple[Database, str]:
    """Return the target database and an unused table name.

    Uses the database in the Spark session config, falling back to a new embedded database.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url is None:
        return Database.embedded(spark), base_name
    user = spark.conf.get(DATABASE_USER_SETTING, None)
    database = Database(spark, url, user, os.environ.get(PASSWORD_VARIABLE))
    return database, f"{base_name}_{uuid.uuid4().hex[:8]}"
