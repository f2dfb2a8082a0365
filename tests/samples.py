"""Builders for small test tables. All data, including the malformed bytes, is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.batch_sets import BatchSet
from wordtide.sources.tables import SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIDNIGHT_MS = 1_740_787_200_000

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Words that differ only by case, whitespace or Unicode normalisation, resemble regexes or SQL, sort
# differently in UTF-8 and UTF-16, or fall on either side of the database's length limit.
EDGE_CASE_WORDS = [
    *(
        "a",
        "A",
        "a ",
        " a",
        "",
        " ",
        "!",
        "?",
        "!!",
        "a!",
        ".*",
        "%",
        "it's",
        '"q"',
        "\\",
        "a\tb",
    ),
    *("\u00e9", "e\u0301", "\uff0c", "\ufffd", "\U0001f600"),
    *("x\ny", "x\ry", "\u2028", "null", "\0"),
    *("\U0001f600" * 1024, "w" * 1024, "w" * 1025),
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\x80\x80",
    b"\xe4\xbd",
    b"\xf0\x9f\x98",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
]
TOPICS = ["search_terms", "item_tags", "search_terms_test", "007", "a/b=c"]
GROUPS = ["tally_main", "tally_pair", "archiver", "Archiver "]


def from_epoch_ms(ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return EPOCH + timedelta(milliseconds=ms)


def reference_split_words(line: str | None, delimiter: str = ",") -> list[str]:
    """Split a line into words (pure-Python reference implementation)."""
    if line is None:
        return []
    tokens = line.split(delimiter)
    while line and tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def to_arrow(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert `rows` to an Arrow table. `schema` is a DDL string or a table name in `SCHEMAS`."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows))


def make_batch_set(spark: SparkSession, *batch_times: int) -> BatchSet:
    return BatchSet.of(make_df(spark, "batch_ms BIGINT", zip(batch_times)))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def make_line(
    line_id: int, ms: float, text: str | None, feed: str | None = "feed"
) -> tuple:
    """Build a `socket_lines` row with both the sent and received timestamps set to `ms`."""
    return line_id, feed, from_epoch_ms(ms), from_epoch_ms(ms), text


def make_record(
    partition: int, offset: int, text: str | None, topic: str = "t", key: bytes = b"k"
) -> tuple:
    """Build a `topic_records` row, using the offset as its timestamp in epoch milliseconds."""
    return (
        topic,
        partition,
        offset,
        key,
        None if text is None else text.encode(),
        from_epoch_ms(offset),
        0,
    )


class StreamInputDir:
    """A streaming source directory whose Parquet files are read in the order they are added."""

    def __init__(self, path: Path | str, schema: str = "socket_lines"):
        self.path = str(path)
        self._schema = schema
        os.makedirs(path)

    def add(self, *rows: Sequence) -> StreamInputDir:
        file_index = len(os.listdir(self.path))
        staging_path = f"{self.path}/_{file_index}"
        pq.write_table(to_arrow(self._schema, rows), staging_path)
        os.utime(staging_path, (1000 + file_index, 1000 + file_index))
        os.rename(staging_path, f"{self.path}/{file_index}.parquet")
        return self


def write_tables(
    data_dir: Path, tables: dict[str, list[tuple]], files: int = 1
) -> Path:
    """Write each table as a directory of `files` Parquet files, each holding consecutive rows."""
    for name, rows in tables.items():
        table_dir = StreamInputDir(table_path(data_dir, name), name)
        rows_per_file = -(-len(rows) // files)
        for file_index in range(files):
            table_dir.add(
                *rows[file_index * rows_per_file : (file_index + 1) * rows_per_file]
            )
    return data_dir


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, ties and boundary values, in random row order."""
    generator = _RandomDataGenerator(seed)
    records = generator.records()
    tables = {
        "socket_lines": generator.with_copies(generator.lines()),
        "topic_records": records,
        "text_files": generator.files(),
        "documents": [
            (n, generator.maybe(f"{generator.text()}\n{generator.text()}"))
            for n in range(30)
        ],
        "blocklist": [
            (w, generator.random() < 0.8)
            for w in ("!", "!", "a ", ".*", None, "w3", "z")
        ],
        "blocklist_edits": generator.with_copies(generator.edits()),
        "batch_ranges": generator.with_copies(generator.ranges(records)),
        "offset_commits": generator.commits(records),
        "stored_counts": generator.with_copies(generator.counts()),
        "saved_totals": [
            ("a", 2**31 - 1),
            ("", -7),
            ("w1", 0),
            ("gone", 3),
            ("\u00e9", 1),
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def word(self) -> str:
        if self.random() < 0.4:
            return self.choice(EDGE_CASE_WORDS)
        return self.choice(["!", f"w{int(self.paretovariate(0.7))}"])

    def text(self) -> str:
        if self.random() < 0.15:
            start = self.randrange(12)
            return ",".join(f"chain{index}" for index in range(start, start + 3))
        words = [self.word() for _ in range(self.randrange(7))]
        return ",".join(words) + "," * self.choice([0, 0, 2])

    def time(self) -> datetime:
        """Sample a timestamp from sparse bursts around midnight, often on or near a batch boundary."""
        seconds = self.choice(
            [-900, -360, -300, -60, 0, 60, 122, 600]
        ) + self.randrange(-4, 5)
        micros = self.choice([0, 0, -1, 1, self.randrange(1_000_000)])
        return from_epoch_ms(MIDNIGHT_MS) + timedelta(
            seconds=seconds, microseconds=micros
        )

    def lines(self) -> list[tuple]:
        rows = []
        for line_id in range(-20, 400):
            received = self.time()
            delay = timedelta(microseconds=self.choice([0, 5, 10**7, 10**7 + 1]))
            sent = self.choice(
                [
                    received - delay,
                    received - delay,
                    received + delay,
                    from_epoch_ms(-1.5),
                ]
            )
            feed = self.maybe(self.choice(["f", "F", "f ", ""]))
            rows.append(
                (line_id, feed, self.maybe(sent), received, self.maybe(self.text()))
            )
        for line_id, (_, feed, sent, _, text) in enumerate(
            self.choices(rows, k=80), start=1000
        ):
            rows.append((line_id, feed, sent, self.time(), text))
        # The earliest and latest lines, which bound the batch time range, contain no words.
        boundary_rows = make_line(2000, MIDNIGHT_MS - 1_000_000, None), make_line(
            2001, MIDNIGHT_MS + 662_000, ","
        )
        return [*rows, *boundary_rows]

    def data(self) -> bytes:
        invalid_bytes = self.choice(INVALID_UTF8_BYTES) if self.random() < 0.2 else b""
        return self.text().encode() + invalid_bytes + self.choice([b"", b"", b",z"])

    def records(self) -> list[tuple]:
        rows = []
        for topic in TOPICS:
            for partition in (0, 1, 2**33):
                offset = self.choice([0, 16_370, 2**32 - 20])
                for _ in range(self.choice([1, 10, 70])):
                    keys = [b"", b"k", b"K", b"\xff", b"\xfe", self.randbytes(1)]
                    key = self.maybe(self.choice(keys))
                    value = self.maybe(self.data())
                    rows.append((topic, partition, offset, key, value, self.time(), 0))
                    offset += self.choices([1, 2, 40, 100_000], [40, 4, 2, 1])[0]
        return rows

    def files(self) -> list[tuple]:
        bom = "\ufeff".encode()
        contents = [
            None,
            b"",
            bom,
            bom * 2,
            bom + b"\n",
            b"\r",
            b"\n\r",
            b"a\r\n\r\n",
            bom[:2],
        ]
        for _ in range(20):
            chunks = (
                self.data() + self.choice([b"\n", b"\r", b"\r\n", b""])
                for _ in range(4)
            )
            contents.append(self.choice([b"", bom]) + b"".join(chunks))
        names = ["_hidden", ".dot", "../up", "a.gz", "a b", "", *map(str, range(30))]
        return [
            (
                file_id,
                self.choice(names),
                from_epoch_ms(1000 * self.randrange(3)),
                content,
            )
            for file_id, content in enumerate(contents)
        ]

    def edits(self) -> list[tuple]:
        return [
            (n, self.maybe(self.word()), self.random() < 0.5, self.time())
            for n in range(80)
        ]

    def ranges(self, records: list[tuple]) -> list[tuple]:
        rows = []
        for topic, partition, offset, *_ in self.choices(records, k=300):
            end_offset = offset + self.choice([-3, 0, 1, 5, 5, 25, 25, 5000, 2**50])
            offset_range = map(self.maybe, (topic, partition, offset, end_offset))
            succeeded = self.maybe(self.random() < 0.6)
            group = self.choice(GROUPS)
            rows.append(
                (group, self.randrange(3), self.randrange(2), *offset_range, succeeded)
            )
        return rows

    def commits(self, records: list[tuple]) -> list[tuple]:
        partition_offsets = [row[:3] for row in self.choices(records, k=100)] + [
            ("vanished", 0, 5)
        ]
        rows = []
        for commit_id, (topic, partition, offset) in enumerate(partition_offsets):
            committed_offset = self.maybe(
                offset + self.choice([0, 0, 0, 1, -(10**6), 10**7])
            )
            group = self.choice(GROUPS)
            rows.append(
                (
                    commit_id,
                    group,
                    topic,
                    partition,
                    committed_offset,
                    from_epoch_ms(self.randrange(3)),
                )
            )
        return rows

    def counts(self) -> list[tuple]:
        seconds = [-86_400, -3600, -300, -60, -1, 0, 1, 60, 663]
        counts = [-1, 0, 1, 2, 2**31 - 1]
        return [
            (
                MIDNIGHT_MS + 1000 * self.choice(seconds),
                self.word(),
                self.choice(counts),
            )
            for _ in range(200)
        ]
