"""Train a classifier on the usage of blocked words to suggest new blocklist entries.

Features are based on co-occurrence: how many of the other words in the same lines and feeds are
known to be blocklisted. To prevent label leakage, a word's own label is excluded from its features,
and the labels of held-out words are used only for evaluation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import words_of
from wordtide.operators.blocklist import Blocklist, Entries
from wordtide.operators.skew import join_skewed
from wordtide.sinks.parts import Part, PartFolder
from wordtide.workspace import materialize

FEATURES = ("line_contact", "line_share", "feed_share")


def is_held_out() -> Column:
    """Return whether a word is in the held-out test set (about one third of all words)."""
    return F.octet_length("word") % 3 == 0


def learn_suggestions(
    lines: DataFrame, blocklist: Entries, folder: str, *, min_count: int = 5
) -> DataFrame:
    """Train a model and score every non-empty word that occurs at least `min_count` times.

    The model is saved to `models`, and its metrics on the held-out set to `quality`.

    Returns `word, count, listed, held_out, score`; a higher score means the word is more similar to
    blocklisted words.
    """
    spark = lines.sparkSession
    features_df = materialize(
        _build_word_features(lines, Blocklist(spark, blocklist), min_count)
    )
    model = _train(features_df.filter(~F.col("held_out")))

    model_store = PartFolder(spark, f"{folder}/models")
    staging_path = model_store.pending_path()
    model.save(staging_path)
    model_store.publish(staging_path, Part(model_store.next_number))

    scores = PartFolder(spark, f"{folder}/scores").put_next(_score(features_df, folder))
    PartFolder(spark, f"{folder}/quality").put_next(evaluate_held_out(scores)).show()
    return scores


def score_suggestions(
    lines: DataFrame, blocklist: Entries, folder: str, *, min_count: int = 5
) -> DataFrame:
    """Score the words in new lines using the latest model saved in `folder`."""
    return _score(
        _build_word_features(
            lines, Blocklist(lines.sparkSession, blocklist), min_count
        ),
        folder,
    )


def evaluate_held_out(scores: DataFrame) -> DataFrame:
    """Return one row with the held-out class counts (`listed_words`, `unlisted_words`) and `auc`.

    The ROC AUC is the probability that a blocklisted word scores higher than an unlisted one. It is
    null if either class is missing.
    """
    test_df = scores.filter("held_out").select(
        F.col("listed").cast("double").alias("label"), "score"
    )
    class_counts = test_df.agg(
        F.count_if(F.col("label") == 1).alias("listed_words"),
        F.count_if(F.col("label") == 0).alias("unlisted_words"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(test_df) if all(class_counts.first()) else None
    return class_counts.withColumn("auc", F.lit(auc).cast("double"))


def _build_word_features(
    lines: DataFrame, blocklist: Blocklist, min_count: int
) -> DataFrame:
    """Return `count`, `FEATURES`, `listed` and `held_out` for each word meeting `min_count`."""
    train_blocklist = Blocklist(
        lines.sparkSession, blocklist.words.filter(~is_held_out())
    )
    cooccurrence_df = materialize(_aggregate_line_cooccurrence(lines, train_blocklist))

    count = F.col("count")
    word_hits = count * F.col("listed").cast("long")
    feed_totals = cooccurrence_df.groupBy("feed").agg(
        F.sum(count).alias("size"), F.sum(word_hits).alias("hits")
    )
    feed_share = F.zeroifnull(
        F.try_divide(F.col("hits") - word_hits, F.col("size") - count)
    )
    features_df = (
        join_skewed(cooccurrence_df, feed_totals, ["feed"])
        .withColumn("feed_share", count * feed_share)
        .groupBy("word")
        .agg(
            F.sum(count).alias("count"),
            *((F.sum(f) / F.sum(count)).alias(f) for f in FEATURES),
        )
        .filter(count >= min_count)
    )
    return blocklist.mark(features_df).withColumn("held_out", is_held_out())


def _aggregate_line_cooccurrence(
    lines: DataFrame, train_blocklist: Blocklist
) -> DataFrame:
    """Sum the line-level co-occurrence features by feed and word.

    For each occurrence, `line_contact` indicates whether the line contains another blocklisted word,
    and `line_share` is the number of distinct such words divided by the line's word count.
    """
    words = F.array_remove(words_of(F.col("line")), "")
    blocked_df = train_blocklist.blocked(
        lines.select("line_id", F.explode(words).alias("word"))
    )
    hits_per_line = blocked_df.groupBy("line_id").agg(
        F.count_distinct("word").alias("hits")
    )
    occurrences = (
        join_skewed(
            lines.select("line_id", "feed", "line"), hits_per_line, ["line_id"], "left"
        )
        .select(F.xxhash64("feed").alias("feed"), "hits", words.alias("words"))
        .withColumn("size", F.size("words"))
        .select("feed", "hits", "size", F.explode("words").alias("word"))
    )
    other_hits = F.zeroifnull("hits") - F.col("listed").cast("long")
    return (
        train_blocklist.mark(occurrences)
        .groupBy("feed", "word", "listed")
        .agg(
            F.count("*").alias("count"),
            F.count_if(other_hits > 0).alias("line_contact"),
            F.sum(other_hits / F.col("size")).alias("line_share"),
        )
    )


def _train(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression with balanced class weights, since blocklisted words are rare."""
    # Add two synthetic examples as a weak prior: a positive that co-occurs only with blocklisted
    # words and a negative that never does. They also keep the fit defined if a class is missing.
    prior_df = features_df.sparkSession.range(2, numPartitions=1).select(
        *(F.col("id").cast("double").alias(name) for name in ("label", *FEATURES))
    )
    train_df = features_df.select(
        F.col("listed").cast("double").alias("label"), *FEATURES
    ).union(prior_df)
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    class_weight = F.when(F.col("label") == 1, 1 - positive_rate).otherwise(
        positive_rate
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=20, tol=1e-4
    )
    return estimator.fit(
        _with_feature_vector(train_df).withColumn("weight", class_weight)
    )


def _score(features_df: DataFrame, folder: str) -> DataFrame:
    model_path = PartFolder(features_df.sparkSession, f"{folder}/models").latest_path()
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(features_df)
    )
    score = vector_to_array("probability")[1].alias("score")
    return predictions.select("word", "count", "listed", "held_out", score)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))
