"""Detects personal data (PII) with seed rules, then finds more from the contexts of their matches.

This is Snowball-style bootstrapping (Agichtein and Gravano, DL 2000). An instance is any string
that looks like an identifier, and seeds are the instances confirmed by a rule. A pattern combines
an instance's context words with its coarse shape. Each round scores patterns by how precisely they
match known instances of one kind, then scores instances by the confident patterns that match them.
Uses only built-in Spark functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm import spans
from wordtide.llm.frames import let, text_or_empty
from wordtide.llm.spans import Rule
from wordtide.operators.skew import join_skewed
from wordtide.workspace import materialize, materialize_with_metrics


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    octet_pattern = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(match: Column) -> Column:
    """Check whether `match` has 14 to 19 digits that pass the Luhn check."""
    digits = spans.matches(F.reverse(match), "[0-9]").cast("array<int>")
    weighted = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return F.length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_EMAIL_LOCAL_CHARS = r"[A-Za-z0-9._%+-]"
SEED_RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_extract_digits(m)).between(10, 15),
    ),
)
DISCOVERED_SUFFIX = "_like"
KINDS = [
    rule.kind + suffix for suffix in ("", DISCOVERED_SUFFIX) for rule in SEED_RULES
]

# Matches a string with an at sign, a number in digit groups, or an alphanumeric code.
_IDENTIFIER_PATTERN = (
    rf"(?<!{_EMAIL_LOCAL_CHARS})(?={_EMAIL_LOCAL_CHARS}*?[0-9@(])(?:{_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9.-]*[A-Za-z0-9]"
    r"|[+(]?[0-9][\x20()./0-9-]{4,}[0-9](?![A-Za-z0-9])"
    r"|(?=[A-Za-z-]*+[0-9])[A-Za-z0-9][A-Za-z0-9-]{4,}[A-Za-z0-9])"
)
_CONTEXT_CHARS = 48


class BootstrapConfig(NamedTuple):
    """Settings for pattern bootstrapping.

    `doubt` is a smoothing term: confidence = sum of instance scores / (instance count + `doubt`).
    """

    rounds: int = 3
    min_confidence: float = 0.6
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by start and then in `KINDS` order.

    Spans matched by `SEED_RULES` are always included. An unconfirmed identifier is added, with a
    kind such as `phone_like`, where it matches a confident pattern. Null and empty texts have no
    spans, and long texts are not truncated. Every input row yields one output row, including
    duplicates and rows with a null id; duplicates add no evidence. Ties between kinds go to the
    name that sorts last. Other columns are ignored.
    """
    text = F.col("text")
    seed_spans = F.flatten(F.array(*(rule.find(text) for rule in SEED_RULES)))
    # Prefilter: every rule and identifier requires a digit or an at sign, which most texts lack.
    scan_result = F.when(
        text.rlike("[0-9@]"),
        F.struct(seed_spans.alias("spans"), _extract_mentions(text)),
    )
    scanned = materialize(
        docs.select("doc_id", text_or_empty().alias("text")).select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            scan_result.alias("found"),
        )
    )
    mentions = scanned.select("row", F.inline("found.mentions"))
    mentions = mentions.withColumn("pattern", F.explode("patterns")).drop("patterns")

    patterns = score_patterns(
        mentions.select("pattern", "instance", "seed_kind"), config
    )
    kind = F.concat(
        F.max(F.struct("confidence", "kind"))["kind"], F.lit(DISCOVERED_SUFFIX)
    )
    discovered = (
        join_skewed(mentions.filter(F.col("seed_kind").isNull()), patterns, ["pattern"])
        .groupBy("row", "start", "end")
        .agg(kind.alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("discovered"))
    )
    all_spans = F.concat(
        *(
            F.coalesce(name, spans.empty_spans())
            for name in ("found.spans", "discovered")
        )
    )
    return scanned.join(discovered, "row", "left").select(
        "doc_id", spans.sort_spans(all_spans, KINDS).alias("spans")
    )


def score_patterns(
    edges: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the confident patterns in a `pattern`-`instance` graph, with `kind` and `confidence`.

    `seed_kind` holds the known kind of a seed instance and is null otherwise. Seeds score 1. Other
    instances score the probability that at least one of their patterns is correct (noisy-OR).
    """
    if config.rounds < 1 or config.doubt <= 0:
        raise ValueError("expected at least one round and a positive doubt")
    edges = materialize(edges.distinct())
    unlabeled_edges = edges.filter(F.col("seed_kind").isNull())
    scored_edges = edges.withColumns({"kind": F.col("seed_kind"), "score": F.lit(1.0)})
    prev_total_confidence = None
    for rounds_left in reversed(range(config.rounds)):
        patterns, metrics = materialize_with_metrics(
            _select_confident_patterns(scored_edges, config),
            strength=F.round(F.sum("confidence"), 6),
        )
        if not rounds_left or metrics["strength"] == prev_total_confidence:
            break
        prev_total_confidence = metrics["strength"]
        instances = (
            join_skewed(unlabeled_edges, patterns, ["pattern"])
            .groupBy("instance", "kind")
            .agg(F.round(1 - F.product(1 - F.col("confidence")), 6).alias("score"))
            .groupBy("instance")
            .agg(F.max(F.struct("score", "kind")).alias("best"))
            .select("instance", "best.*")
        )
        scored_edges = join_skewed(edges, instances, ["instance"], "left").withColumns(
            {
                "kind": F.coalesce("seed_kind", "kind"),
                "score": F.coalesce("score", F.lit(1.0)),
            }
        )
    return patterns


def _select_confident_patterns(
    scored_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    # Sum as decimals so that the result does not depend on row order.
    support = F.sum(F.col("score").cast("decimal(7,6)"))
    best = F.max(F.when(F.col("kind").isNotNull(), F.struct("support", "kind")))
    confidence = F.col("best.support").cast("double") / (
        F.col("instances") + config.doubt
    )
    return (
        scored_edges.groupBy("pattern", "kind")
        .agg(support.alias("support"), F.count("*").alias("instances"))
        .groupBy("pattern")
        .agg(best.alias("best"), F.sum("instances").alias("instances"))
        .select("pattern", "best.kind", confidence.alias("confidence"))
        .filter(F.col("confidence") >= config.min_confidence)
    )


def _extract_mentions(text: Column) -> Column:
    """Extract each identifier in `text` with its span, `instance`, `seed_kind` and `patterns`."""

    def build_mention(match: Column) -> Column:
        kinds = (
            F.when(
                F.exists(spans.matches(match.value, rule.pattern), rule.accepts),
                rule.kind,
            )
            for rule in SEED_RULES
        )
        return F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.xxhash64(match.value).alias("instance"),
            F.coalesce(*kinds).alias("seed_kind"),
            _context_patterns(match).alias("patterns"),
        )

    identifiers = spans.matches(text, _IDENTIFIER_PATTERN)
    located = let(
        identifiers,
        lambda values: spans.locate_matches(text, _IDENTIFIER_PATTERN, values),
    )
    return F.transform(located, build_mention).alias("mentions")


def _context_patterns(match: Column) -> Column:
    """Combine a match's shape with the previous one, previous two or next two words on its line."""
    shape = (
        F.when(match.value.contains("@"), "<address>")
        .when(match.value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    before = F.substring_index(F.right(match.before, F.lit(_CONTEXT_CHARS)), "\n", -1)
    after = F.substring_index(F.left(match.after, F.lit(_CONTEXT_CHARS)), "\n", 1)
    before, after = (
        spans.matches(F.lower(context), r"\p{L}+") for context in (before, after)
    )

    def get_token(offset: int) -> Column:
        if offset == 0:
            return shape
        return F.try_element_at(before if offset < 0 else after, F.lit(offset))

    def build_pattern(*offsets: int) -> Column:
        return F.rtrim(
            F.concat(*(F.concat(get_token(offset), F.lit(" ")) for offset in offsets))
        )

    return F.array_compact(
        F.array(build_pattern(-1, 0), build_pattern(-2, -1, 0), build_pattern(0, 1, 2))
    )
