"""Command-line options for a job, derived from the types of its parameters."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.clock import SlidingWindow
from wordtide.operators.blocklist import Entries
from wordtide.sinks.console import Show, show_batches, show_nothing
from wordtide.sinks.database import PASSWORD_VARIABLE, Database
from wordtide.sources.base import Source, TableStream
from wordtide.sources.lines import LineSource, line_source
from wordtide.sources.tables import SCHEMAS
from wordtide.sources.topics import (
    CLIENT_PREFIX,
    DEFAULT_GROUP,
    Broker,
    StoredLog,
    TopicSource,
)

# Maps job parameter names to table names in SCHEMAS.
_TABLES = {
    "asked": "blocklist",
    "commits": "offset_commits",
    "edits": "blocklist_edits",
    "lines": "socket_lines",
    "records": "topic_records",
    "reports": "batch_ranges",
    "saved": "saved_totals",
    "stored": "stored_counts",
}


@dataclass(frozen=True)
class Option:
    """Defines the command-line arguments for one job parameter and resolves its value."""

    name: str
    kind: Any
    default: Any

    @property
    def flag(self) -> str:
        return f"--{self.name.replace('_', '-')}"

    @property
    def required(self) -> bool:
        return self.default is inspect.Parameter.empty

    def declare(self, parser: ArgumentParser) -> None:
        """Add this parameter's arguments to `parser`."""

    def value(self, spark: SparkSession, args: Namespace) -> Any:
        """Return the value to pass to the job."""
        return getattr(args, self.name)


class _SessionOption(Option):
    def value(self, spark: SparkSession, args: Namespace) -> SparkSession:
        return spark


class _ScalarOption(Option):
    def declare(self, parser: ArgumentParser) -> None:
        help_text = (
            None if self.required or self.default is None else "default: %(default)s"
        )
        parser.add_argument(
            self.flag,
            type=_PARSERS[self.kind],
            required=self.required,
            default=self.default,
            help=help_text,
        )


class _TableOption(Option):
    @property
    def schema(self) -> str:
        return SCHEMAS[_TABLES[self.name]]

    def declare(self, parser: ArgumentParser) -> None:
        help_text = f"Parquet: {self.schema}"
        parser.add_argument(self.flag, required=True, metavar="PATH", help=help_text)

    def value(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return spark.read.schema(self.schema).parquet(getattr(args, self.name))


class _TableStreamOption(_TableOption):
    def declare(self, parser: ArgumentParser) -> None:
        super().declare(parser)
        _declare_file_source_options(parser)

    def value(self, spark: SparkSession, args: Namespace) -> Source:
        path = getattr(args, self.name)
        return TableStream(path, self.schema, args.files_per_batch, args.follow)


class _LineSourceOption(Option):
    def declare(self, parser: ArgumentParser) -> None:
        parser.add_argument(
            self.flag,
            default="socket:localhost:9999",
            help="socket:HOST:PORT, folder:PATH or table:PATH (default: %(default)s)",
        )
        _declare_file_source_options(parser)

    def value(self, spark: SparkSession, args: Namespace) -> LineSource:
        address = getattr(args, self.name)
        return line_source(address, args.files_per_batch, args.follow)


class _TopicSourceOption(Option):
    def declare(self, parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        group.add_argument("--brokers", metavar="HOST:PORT,...", help="a Kafka cluster")
        group.add_argument("--log", metavar="PATH", help="a stored log in Parquet")
        parser.add_argument(
            "--topics", help="comma-separated; a stored log's default is all"
        )
        parser.add_argument(
            "--group", default=DEFAULT_GROUP, help="default: %(default)s"
        )
        parser.add_argument(
            "--partitions", type=int, help="per topic; by default Kafka is asked"
        )
        _declare_settings(
            parser, "client", "for the Kafka client, such as security.protocol"
        )
        _declare_file_source_options(parser)

    def value(self, spark: SparkSession, args: Namespace) -> TopicSource:
        if args.brokers:
            topics = args.topics or ""
            client_options = {
                CLIENT_PREFIX + name: value for name, value in args.client
            }
            return Broker(
                args.brokers, topics, args.group, args.partitions, client_options
            )
        file_source_options = args.files_per_batch, args.follow
        return StoredLog(args.log, args.topics, args.group, *file_source_options)


class _BlocklistOption(Option):
    def declare(self, parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=self.required)
        group.add_argument(
            self.flag, metavar="PATH", help=f"Parquet: {SCHEMAS['blocklist']}"
        )
        help_text = None if self.required else f"default: {' '.join(self.default)}"
        group.add_argument(
            "--blocked", nargs="*", default=self.default, metavar="WORD", help=help_text
        )

    def value(self, spark: SparkSession, args: Namespace) -> Entries:
        path = getattr(args, self.name)
        return (
            spark.read.schema(SCHEMAS["blocklist"]).parquet(path)
            if path
            else args.blocked
        )


class _WindowOption(Option):
    def declare(self, parser: ArgumentParser) -> None:
        _ScalarOption("length_ms", int, self.default.length_ms).declare(parser)
        _ScalarOption("slide_ms", int, self.default.slide_ms).declare(parser)

    def value(self, spark: SparkSession, args: Namespace) -> SlidingWindow:
        return SlidingWindow(args.length_ms, args.slide_ms)


class _PreviewOption(Option):
    def declare(self, parser: ArgumentParser) -> None:
        parser.add_argument(
            "--quiet", action="store_true", help="print no preview of the batches"
        )

    def value(self, spark: SparkSession, args: Namespace) -> Show:
        if args.quiet:
            return show_nothing
        return show_batches if self.default is show_nothing else self.default


class _DatabaseOption(Option):
    def declare(self, parser: ArgumentParser) -> None:
        parser.add_argument("--url", required=True, help="the JDBC address")
        parser.add_argument(
            "--user", help=f"the password is read from ${PASSWORD_VARIABLE}"
        )
        parser.add_argument(
            "--no-transactions", dest="transactions", action="store_false"
        )
        _ScalarOption("rows_per_group", int, Database.rows_per_group).declare(parser)
        _ScalarOption("max_connections", int, Database.max_connections).declare(parser)
        _ScalarOption(
            "rows_per_transaction", int, Database.rows_per_transaction
        ).declare(parser)
        parser.add_argument(
            "--driver-class", help="the JDBC class, if the address finds none"
        )
        _declare_settings(parser, "connection", "for every JDBC connection")

    def value(self, spark: SparkSession, args: Namespace) -> Database:
        return Database(
            spark,
            args.url,
            args.user,
            os.environ.get(PASSWORD_VARIABLE),
            args.rows_per_group,
            args.transactions,
            args.max_connections,
            args.rows_per_transaction,
            args.driver_class,
            dict(args.connection),
        )


def get_job_options(job: Callable) -> list[Option]:
    """Return the options for `job`.

    Parameters of unsupported types, such as actions, keep their defaults.
    """
    hints = get_type_hints(job)
    return [
        _OPTIONS[hints[name]](name, hints[name], parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        if hints[name] in _OPTIONS
    ]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse `NAME=VALUE` into a `(name, value)` pair."""
    name, value = text.split("=", 1)
    return name.strip(), value.strip()


def settings_file(path: str) -> list[tuple[str, str]]:
    """Read `NAME=VALUE` settings from a file, skipping blank lines and `#` comments."""
    lines = map(str.strip, Path(path).read_text(encoding="utf-8").splitlines())
    return [setting(line) for line in lines if line and not line.startswith("#")]


def _declare_settings(parser: ArgumentParser, name: str, help_text: str) -> None:
    kwargs = {"dest": name, "default": []}
    parser.add_argument(
        f"--{name}",
        action="append",
        type=setting,
        metavar="NAME=VALUE",
        help=help_text,
        **kwargs,
    )
    parser.add_argument(
        f"--{name}-file",
        action="extend",
        type=settings_file,
        metavar="PATH",
        help="a file of such settings, which keeps secrets off the command line",
        **kwargs,
    )


def _declare_file_source_options(parser: ArgumentParser) -> None:
    """Add the options shared by all of a job's file sources, unless already added."""
    if parser.get_default("follow") is None:
        parser.add_argument(
            "--follow", action="store_true", help="keep waiting for new files"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files to read at a time"
        )


_PARSERS = {int: int, float: float, str: str, str | None: str, datetime | None: instant}

_OPTIONS: dict[Any, type[Option]] = {
    **dict.fromkeys(_PARSERS, _ScalarOption),
    SparkSession: _SessionOption,
    DataFrame: _TableOption,
    Source: _TableStreamOption,
    LineSource: _LineSourceOption,
    TopicSource: _TopicSourceOption,
    Entries: _BlocklistOption,
    SlidingWindow: _WindowOption,
    Show: _PreviewOption,
    Database: _DatabaseOption,
}
