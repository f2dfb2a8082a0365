"""Tests that size-aware joins match a standard join regardless of the broadcast threshold."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.llm.test_repeats import brute_force_repeated_spans
from wordtide.llm.joins import size_aware_join, split_by_keys
from wordtide.llm.repeats import remove_repeats
from wordtide.llm.secret_scan import scan_secrets
from wordtide.operators.skew import BROADCAST_SETTING

# Large enough to broadcast two bitmap pages or a table of about 100 rows.
BITMAP_ONLY_THRESHOLD = 9000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "hot_keys"),
    [(BITMAP_ONLY_THRESHOLD, False), (BITMAP_ONLY_THRESHOLD, True), (-1, False)],
)
def test_size_aware_join_matches_standard_join(spark, configure, how, limit, hot_keys):
    configure(BROADCAST_SETTING, limit)
    left_ids = [*range(-1500, 1500), 0, 0, 1, None]
    left = with_conflicting_columns(
        make_documents(spark, [f"text {n}" for n in left_ids], left_ids)
    )
    left = left.withColumns({"doc_id": F.col("doc_id").cast("int"), "page": F.lit(1)})
    right_ids = [*range(-2000, 2000, 5), 0, None]
    right = make_documents(spark, [f"note {n}" for n in right_ids], right_ids).toDF(
        "doc_id", "bits"
    )

    actual = size_aware_join(left, right, ["doc_id"], how, hot_keys=hot_keys)
    expected = left.join(right, "doc_id", how)
    assert actual.columns == expected.columns and Counter(actual.collect()) == Counter(
        expected.collect()
    )


def test_prefilter_excludes_most_unmatched_rows_from_shuffle(spark):
    candidates, unmatched = split_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 50), ["id"]
    )
    assert 2000 <= candidates.count() == 100_000 - unmatched.count() < 4000


def test_skips_prefilter_when_bitmap_would_be_saturated(spark, configure):
    configure(BROADCAST_SETTING, BITMAP_ONLY_THRESHOLD)
    candidates, unmatched = split_by_keys(
        spark.range(-100, 0), spark.range(40_000), ["id"]
    )
    assert (candidates.count(), unmatched.count()) == (100, 0)


def test_scan_secrets_flags_all_duplicates_with_bitmap_prefilter(spark, configure):
    configure(BROADCAST_SETTING, BITMAP_ONLY_THRESHOLD)
    # These tokens are synthetic test data.
    leaks = [f"token=madeup{n:03}" for n in range(300)] + ["token=madeup000"] * 300
    scanned = scan_secrets(
        make_documents(spark, [*leaks, *(f"clean {n}" for n in range(300)), None])
    )
    actual = {doc_id: row.secrets for doc_id, row in collect_by_id(scanned).items()}
    assert actual == {n: [("assign", 0, 15)] * (n < len(leaks)) for n in range(901)}
    assert not uses_python_udf(scanned)


def test_removes_repeats_with_bitmap_prefilter(spark, configure):
    configure(BROADCAST_SETTING, BITMAP_ONLY_THRESHOLD)
    rng = random.Random(0)
    passages = [prose(rng, 20) for _ in range(100)] * 2 + [""] * 200
    texts = [prose(rng, 10) + passage for passage in passages]
    actual = collect_by_id(remove_repeats(make_documents(spark, texts), 60))
    for doc_id, (_, expected) in enumerate(brute_force_repeated_spans(texts, 60)):
        assert actual[doc_id].kept == expected
