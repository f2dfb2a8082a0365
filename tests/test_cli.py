"""Tests for the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from tests.samples import StreamInputDir, make_line, make_record
from wordtide.cli import COMMANDS, build_parser, run
from wordtide.options import get_job_options


def run_cli(spark, command, *args):
    run(spark, build_parser().parse_args([*command.split(), *map(str, args)]))


@pytest.mark.parametrize("command", COMMANDS)
def test_command_has_help_and_options_for_required_parameters(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    job = COMMANDS[command]
    assert inspect.getdoc(job) in capsys.readouterr().out
    parameters = inspect.signature(job).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= {option.name for option in get_job_options(job)}


def test_forwards_window_and_interval_options(spark, inbox, capsys):
    inbox.add(make_line(1, 0, "a"))
    flags = "--interval-ms 500 --length-ms 1500 --slide-ms 500"
    run_cli(spark, f"count-windows {flags} --source", f"table:{inbox.path}")
    stdout = capsys.readouterr().out
    assert stdout.count("(a,1)") == 3 and "Time: 1500 ms" in stdout


def test_blocked_option_filters_given_words(spark, tmp_path, capsys):
    (tmp_path / "lines.txt").write_text("keep,drop,!\n")
    run_cli(spark, "filter --blocked drop --source", f"folder:{tmp_path}")
    stdout = capsys.readouterr().out
    assert "(keep,1)" in stdout and "(!,1)" in stdout and "(drop,1)" not in stdout


def test_consumes_stored_log_at_configured_rate(spark, tmp_path, capsys):
    log = StreamInputDir(tmp_path / "log", "topic_records").add(
        *(make_record(0, n, "a") for n in range(10))
    )
    commits = StreamInputDir(tmp_path / "commits", "offset_commits").add()
    flags = "--topics t --group g --rate 1 --started-at 1970-01-01T00:00:00.002"
    run_cli(
        spark,
        f"consume-with-commits {flags}",
        "--log",
        log.path,
        "--commits",
        commits.path,
    )
    stdout = capsys.readouterr().out
    assert "(a,5)" in stdout and "(a,3)" in stdout


def test_forwards_kafka_options_and_jdbc_properties(spark, tmp_path):
    (tmp_path / "client").write_text(
        '# made up for the test\n\nsasl.jaas.config = user="x";\n'
    )
    command = (
        "consume-to-database --brokers h:9092 --topics t --commits unused --url jdbc:x"
        f" --client security.protocol=SSL --client-file {tmp_path}/client"
        " --driver-class x.Driver --connection useSSL=true"
    )
    args = build_parser().parse_args(command.split())
    options = {
        option.name: option for option in get_job_options(COMMANDS[args.command])
    }
    broker, database = (
        options[name].value(spark, args) for name in ("source", "database")
    )
    kafka_options = {
        "kafka.security.protocol": "SSL",
        "kafka.sasl.jaas.config": 'user="x";',
    }
    assert (
        broker.partitions is None
        and kafka_options.items() <= broker.reader_options().items()
    )
    assert (database.driver, database.properties) == ("x.Driver", {"useSSL": "true"})


def test_predefined_query_writes_output(spark, awkward_dir, folder):
    run_cli(spark, "query text_file_lines", awkward_dir, "--output", folder)
    assert spark.read.parquet(folder).columns == ["file_id", "line_no", "line"]
