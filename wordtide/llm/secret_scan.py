"""Incremental secret scanning over every stored version of a set of files.

Versions are content-addressed by SHA-256. A cache records which rule versions have been applied to
each blob, along with their findings. A scan reads each pending blob once, applies only the rules
with no cached result, and joins the findings back to every path that contains the blob. Only
built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.filesystem import FileSystem
from wordtide.llm import spans
from wordtide.llm.frames import text_or_empty
from wordtide.llm.joins import size_aware_join
from wordtide.llm.spans import Rule
from wordtide.workspace import materialize_with_metrics, new_scratch_path

_ASSIGNMENT_PREFIX = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_VALUE_CHARS = r"[A-Za-z0-9+/_.=-]"

# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        f"{_ASSIGNMENT_PREFIX}{_VALUE_CHARS}+",
        lambda m: m.rlike(f"^{_ASSIGNMENT_PREFIX}{_VALUE_CHARS}{{6}}"),
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Well-known formats: PEM keys, vendor-prefixed tokens, JWTs, and credentials in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,30}PRIVATE KEY-----)?",
    ),
    Rule(
        "service_token",
        r"(?=[gxsA])(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES

_SCAN_CACHE_SCHEMA = (
    "blob BINARY, rules ARRAY<STRING>,"
    f" findings ARRAY<STRUCT<rule: STRING, spans: {spans.SPANS_TYPE}>>"
)


class BlobScanCache:
    """Parquet cache with one row per blob and scan: the `rules` applied and their `findings`.

    It is append-only and stores offsets, never the secrets themselves. Duplicate rows from
    concurrent or interrupted scans are counted only once.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "blob-ledger")
        FileSystem(spark, self.folder).make_folder(self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self.folder)

    def update(
        self, versions: DataFrame, rules: Sequence[Rule], path_cols: Sequence[str]
    ) -> None:
        """Scan each blob in `versions` with the `rules` not yet applied, and cache the results."""
        blobs = versions.select(
            _blob_hash().alias("blob"),
            F.xxhash64(*path_cols).alias("place"),
            text_or_empty().alias("text"),
        )
        applied_rules = (
            self.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_mask = sum(
            F.when(F.array_contains("seen", _rule_label(rule)), 0).otherwise(1 << bit)
            for bit, rule in enumerate(rules)
        )
        # Pick one location per blob to avoid shuffling text just to deduplicate it.
        plan = (
            blobs.groupBy("blob")
            .agg(F.min("place").alias("place"), F.count("*").alias("copies"))
            .join(applied_rules, "blob", "left")
            .select("blob", "place", "copies", pending_mask.alias("due"))
        )
        results = F.array(
            *(
                F.when(F.bit_get("due", F.lit(bit)) == 1, _apply_rule(rule))
                for bit, rule in enumerate(rules)
            )
        )
        scanned = (
            _select_texts_to_scan(blobs, plan, all_rules=(1 << len(rules)) - 1)
            .select("blob", F.array_compact(results).alias("results"))
            .select(
                "blob",
                F.col("results.rule").alias("rules"),
                F.filter("results", lambda result: F.size(result.spans) > 0).alias(
                    "findings"
                ),
            )
        )
        # Only rows with identical content and path are scanned more than once.
        scanned.distinct().write.mode("append").parquet(self.folder)

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each `blob` that has findings for these versions of `rules`, with its `spans`."""
        sorted_spans = spans.sort_spans(
            F.flatten(F.collect_set("spans")), [rule.kind for rule in rules]
        )
        return (
            self.read()
            .select("blob", F.inline("findings"))
            .filter(F.col("rule").isin(*map(_rule_label, rules)))
            .groupBy("blob")
            .agg(sorted_spans.alias("spans"))
        )


def scan_secrets(
    versions: DataFrame,
    cache_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a `secrets` column of the spans that `rules` match in `text`, sorted by start and rule.

    `path_cols` are the columns that identify a version, such as repository, commit and file. The
    cache is updated eagerly; if `cache_dir` is omitted, a new cache is created in shared storage.
    Null and empty texts have no spans, and long texts are scanned in full. Every row is returned,
    including duplicates and rows with null paths. An existing `secrets` column is overwritten;
    other columns pass through.
    """
    if not 0 < len({rule.kind for rule in rules}) == len(rules) < 64:
        raise ValueError("expected 1 to 63 rules of different kinds")
    cache = BlobScanCache(versions.sparkSession, cache_dir)
    cache.update(versions, rules, path_cols)
    findings = cache.findings(rules).withColumn("spans", F.to_json("spans"))
    keyed = versions.drop("secrets").select(
        F.struct("*").alias("row"), _blob_hash().alias("blob")
    )
    secret_spans = F.coalesce(
        F.from_json("spans", spans.SPANS_TYPE), spans.empty_spans()
    )
    joined = size_aware_join(keyed, findings, ["blob"], "left", hot_keys=True)
    return joined.select("row.*", secret_spans.alias("secrets"))


def _select_texts_to_scan(
    blobs: DataFrame, plan: DataFrame, all_rules: int
) -> DataFrame:
    """Select each pending blob at its planned location, with its bitmask of `due` rules.

    An incremental scan has few pending blobs, so it joins against those. In an initial scan nearly
    all blobs are new and unique, so it joins against the exceptions and scans the rest in place.
    """
    is_pending = F.col("due") != 0
    is_duplicate_or_cached = (F.col("copies") > 1) | (F.col("due") != all_rules)
    plan, metrics = materialize_with_metrics(
        plan, due=F.count_if(is_pending), unusual=F.count_if(is_duplicate_or_cached)
    )
    if metrics["due"] <= metrics["unusual"]:
        return size_aware_join(
            blobs, plan.filter(is_pending).drop("copies"), ["blob", "place"]
        )
    overrides = plan.filter(is_duplicate_or_cached).select(
        "blob", F.col("place").alias("chosen"), "due"
    )
    return (
        size_aware_join(blobs, overrides, ["blob"], "left", hot_keys=True)
        .withColumn("due", F.coalesce("due", F.lit(all_rules)))
        .filter(is_pending & (F.col("place") == F.coalesce("chosen", "place")))
    )


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _rule_label(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _apply_rule(rule: Rule) -> Column:
    return F.struct(
        F.lit(_rule_label(rule)).alias("rule"), rule.find(F.col("text")).alias("spans")
    )
