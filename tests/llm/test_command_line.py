"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest

from tests.llm.corpora import make_documents
from wordtide.llm import __main__ as command_line


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "85% alike" in " ".join(capsys.readouterr().out.split())


def test_writes_query_result_to_parquet(spark, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    make_documents(spark, ["some words", None]).write.parquet(
        f"{folder}/documents.parquet"
    )
    command_line.main(["sampled_segmentations", folder, f"{folder}/result"])
    result = spark.read.parquet(f"{folder}/result").select("doc_id", "lossless")
    assert sorted(result.collect()) == [(0, True), (1, True)]
