"""Tests for PII seed rules (checked against Python regexes) and pattern bootstrapping.

All addresses and numbers in this file are synthetic test data.
"""

from __future__ import annotations

import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
)
from wordtide.llm.personal_data import (
    DISCOVERED_SUFFIX,
    BootstrapConfig,
    find_personal_data,
)


def reference_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        doubled = (d * (1 + i % 2) for i, d in enumerate(reversed(get_digits(value))))
        return (
            14 <= len(get_digits(value)) <= 19
            and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def confirmed_spans(row):
    return [
        tuple(span) for span in row.spans if not span.kind.endswith(DISCOVERED_SUFFIX)
    ]


def test_confirmed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "4111",
        "1111 1111",
        "0",
        "255.",
        "256",
        "007.",
        "1.2",
        "+1",
        "a@b",
        ".c",
        "_x",
    ]
    parts += [*"@.-  ()é😀\n"]
    texts = ["".join(rng.choices(parts, k=50)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "é 1.2.3.4, " * 3000,
    ]
    result = find_personal_data(with_conflicting_columns(make_documents(spark, texts)))
    actual = collect_by_id(result)
    for doc_id, text in enumerate(texts):
        assert confirmed_spans(actual[doc_id]) == reference_spans(text or "")
    assert (
        len({span[0] for row in actual.values() for span in confirmed_spans(row)}) == 4
    )
    assert not uses_python_udf(result)


def test_scans_long_character_runs_without_truncation(spark):
    size = 300_000
    texts = ["1" * size, "a" * size + " a@b.c", "a@b" + ".c" * size]
    texts += ["1 " * size + "1x", "(1" * size]
    actual = collect_by_id(find_personal_data(make_documents(spark, texts)))
    expected = [
        [],
        [("email", size + 1, size + 6)],
        [("email", 0, 2 * size + 3)],
        [],
        [],
    ]
    assert [confirmed_spans(actual[doc_id]) for doc_id in range(len(texts))] == expected


def test_bootstrap_iteratively_discovers_instances_and_patterns(spark):
    texts = [f"Please call +1 202 555 01{n:02} today" for n in range(30)]
    texts += [f"please call 555-02{n:02}\nor fax 555-02{n:02}" for n in range(10)]
    texts += [f"order number 7000{n:02} shipped" for n in range(30)]
    texts += ["or fax 555-0999", "order number +1 202 555 0100"]
    texts += ["seen 1.1.1.1"] * 20 + ["seen 123456"]
    docs = make_documents(spark, texts)

    first_round = collect_by_id(find_personal_data(docs, BootstrapConfig(rounds=1)))
    assert (
        first_round[30].spans == [("phone_like", 12, 20)]
        and first_round[70].spans == []
    )
    actual = collect_by_id(find_personal_data(docs))
    assert actual[0].spans == [("phone", 12, 27)]
    assert actual[70].spans == [("phone_like", 7, 15)]
    assert not any(actual[doc_id].spans for doc_id in [*range(40, 70), len(texts) - 1])


def test_handles_duplicate_ids_null_ids_and_empty_input(spark, no_broadcast):
    rows = find_personal_data(
        make_documents(spark, ["a@b.c"] * 3, [1, 1, None])
    ).collect()
    assert [row.spans for row in rows] == [[("email", 0, 5)]] * 3
    assert find_personal_data(make_documents(spark, [])).collect() == []
