"""DuckDB SQL expressions and CTEs shared by the reference queries."""


def batch_end_sql(ts_col: str, interval_ms: int) -> str:
    """Build SQL for the first multiple of `interval_ms` strictly after the timestamp `ts_col`."""
    micros = f"epoch_us({ts_col})"
    step_us = interval_ms * 1000
    return f"(({micros} - ({micros} % {step_us} + {step_us}) % {step_us}) // 1000 + {interval_ms})"


def window_ends_sql(ts_col: str, length_ms: int, slide_ms: int) -> str:
    """Build SQL for the end time of each window containing `ts_col`, one row per window."""
    return f"({batch_end_sql(ts_col, slide_ms)} + unnest(range(0, {length_ms}, {slide_ms})))"


def epoch_millis_sql(ts_col: str) -> str:
    """Build SQL that converts `ts_col` to epoch milliseconds, rounded down."""
    return f"({batch_end_sql(ts_col, 1)} - 1)"


# Matches one hex-encoded UTF-8 sequence, its longest valid prefix, or else a single byte.
_UTF8_SEQUENCE_PATTERN = (
    "(?:C[2-9A-F]|D.)T?|E0(?:[AB].T?)?|ED(?:[89].T?)?|E.T{0,2}"
    "|F0(?:[9AB].T{0,2})?|F4(?:8.T{0,2})?|F[1-3]T{0,3}|.."
).replace("T", "(?:[89AB].)")


def decode_utf8_sql(binary_col: str) -> str:
    """Build SQL to decode UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({binary_col}), '{_UTF8_SEQUENCE_PATTERN}')"
    decoded_chars = (
        f"[coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN {sequences}]"
    )
    return f"coalesce(try(decode({binary_col})), array_to_string({decoded_chars}, ''))"


WORDS = """CASE WHEN line = '' OR rtrim(line, ',') <> ''
    THEN string_split(rtrim(line, ','), ',') ELSE [] END"""

IN_BLOCKLIST = "word IN (SELECT word FROM blocklist WHERE word IS NOT NULL)"

LINE_WORDS = f"line_words AS (SELECT *, unnest({WORDS}) AS word FROM socket_lines)"

RECORD_LINES = f"record_lines AS (SELECT *, {decode_utf8_sql('record_value')} AS line FROM topic_records)"

RECORD_WORDS = f"""{RECORD_LINES},
record_words AS (SELECT *, unnest({WORDS}) AS word FROM record_lines)"""

LATEST_COMMITS = """latest_commits AS (
    SELECT * FROM offset_commits
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, commit_id DESC)
)"""

FILE_LINES = rf"""file_pieces AS (
    SELECT file_id, regexp_split_to_array(
        regexp_replace({decode_utf8_sql("file_bytes")}, '^\x{{FEFF}}', ''), '\r\n|\n|\r') AS pieces
    FROM text_files
), file_lines AS (
    SELECT file_id, line_no, line
    FROM (
        SELECT file_id, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line,
            len(pieces) AS last_no
        FROM file_pieces)
    WHERE line_no < last_no OR line <> ''
)"""


def batch_counts_ctes(interval_ms: int) -> str:
    """Build the `line_words` and `counts(batch_ms, word, count)` CTEs."""
    return f"""{LINE_WORDS}, counts AS (
    SELECT {batch_end_sql("received_at", interval_ms)} AS batch_ms, word, count(*) AS count
    FROM line_words GROUP BY ALL
)"""


def clock(interval_ms: int) -> str:
    """Build the `clock(first_tick, last_tick)` CTE with the earliest and latest batch end times."""
    batch_end = batch_end_sql("received_at", interval_ms)
    return f"""clock AS (
    SELECT min({batch_end}) AS first_tick, max({batch_end}) AS last_tick FROM socket_lines
)"""
