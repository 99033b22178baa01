"""Learned models over the posts: predicting a post's final status and
suggesting its main tag.

Both are Spark ML pipelines: text is tokenized and hashed into a sparse
count vector (no vocabulary pass over the data), combined with tag and
author features, and fitted with multinomial naive Bayes, which needs one
aggregation pass over the training rows and keeps a model of classes x
features counts. Train and held-out rows are split by a hash of the
PostId, so the split is reproducible and every version of a post falls on
the same side. The result is the held-out posts with their true and
predicted class.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import canonical
from postlens.operators.joins import bounded_broadcast
from postlens.schema import KNOWN_STATUSES, TAG_COLUMNS
from postlens.session import new_work_dir
from postlens.sources.tables import read_posts

TAG_FEATURES = 1 << 12
TAG_TEXT_FEATURES = 1 << 14
SMOOTHING = 1.0


def holdout_flag(key: str, percent: int = 20, seed: int = 11):
    """True for about ``percent`` percent of keys, the same on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100)) < F.lit(percent)


def _prepared(posts: DataFrame) -> DataFrame:
    tags = F.filter(F.array(*[canonical(t) for t in TAG_COLUMNS]), lambda t: t.isNotNull() & (t != F.lit("")))
    return posts.select(
        "PostId",
        F.concat_ws(" ", F.coalesce("Title", F.lit("")), F.coalesce("BodyMarkdown", F.lit(""))).alias("text"),
        F.coalesce("Title", F.lit("")).alias("title"),
        tags.alias("tags"),
        F.log1p(F.greatest(F.coalesce("ReputationAtPostCreation", F.lit(0.0)), F.lit(0.0))).alias("log_rep"),
        F.log1p(F.greatest(F.coalesce("OwnerUndeletedAnswerCountAtPostTime", F.lit(0.0)), F.lit(0.0))).alias(
            "log_answers"
        ),
        canonical("OpenStatus").alias("status"),
        canonical("Tag1").alias("main_tag"),
    )


def _evaluate(predictions: DataFrame, label: str) -> DataFrame:
    """Held-out rows with their true and predicted class."""
    return predictions.select(
        "PostId",
        F.col(label).alias("actual"),
        F.col("predicted_label").alias("predicted"),
        (F.col(label) == F.col("predicted_label")).alias("correct"),
    )


def close_status_classifier(posts: DataFrame) -> DataFrame:
    """Train on posts whose status is a known status, predict the held-out
    ones. Features: title and body words, tags, log author reputation and
    answer count."""
    data = _prepared(posts).filter(F.col("status").isin(*KNOWN_STATUSES))
    test = holdout_flag("PostId")
    train, held = data.filter(~test), data.filter(test)
    # Multinomial naive Bayes over hashed word and tag counts and the two
    # (non-negative, log-scaled) author measures.
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="text_tf", numFeatures=TAG_TEXT_FEATURES),
        HashingTF(inputCol="tags", outputCol="tag_tf", numFeatures=TAG_FEATURES),
        VectorAssembler(inputCols=["text_tf", "tag_tf", "log_rep", "log_answers"], outputCol="features"),
        StringIndexer(inputCol="status", outputCol="label", handleInvalid="keep"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[-2].labels
    predicted = model.transform(held).withColumn(
        "predicted_label", F.try_element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    )
    return _evaluate(predicted, "status")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tag_suggestion_model(posts: DataFrame, min_posts: int = 20, max_classes: int = 100) -> DataFrame:
    """Train on posts with a main tag to suggest a main tag from the title and
    body. Every tag with at least ``min_posts`` training posts is a class of
    its own; all other tags share one class, 'other', so every post with a tag
    is used.

    Tags are dealt by hash into groups of about ``max_classes``, each with a
    classifier of its own, which bounds every model (classes x hashed
    features) whatever the number of tags. Naive Bayes scores a class by its
    own posts alone, so the best score of all groups is the one that a single
    model over all tags would give."""
    data = _prepared(posts).filter(F.col("main_tag").isNotNull() & (F.col("main_tag") != F.lit("")))
    data = data.withColumn("held", holdout_flag("PostId"))
    counts = data.filter(~F.col("held")).groupBy("main_tag").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.filter(F.col("n") >= min_posts).select("main_tag", F.lit(True).alias("frequent"))
    n_groups = max(1, math.ceil(frequent.count() / max_classes))
    tag_class = F.when(F.col("frequent"), F.col("main_tag")).otherwise(F.lit("other"))
    data = data.join(bounded_broadcast(frequent), "main_tag", "left").withColumn("tag_class", tag_class)
    data = data.withColumn("group", F.pmod(F.xxhash64("tag_class"), F.lit(n_groups)))
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=TAG_TEXT_FEATURES),
    ])
    data = words.fit(data).transform(data).select("PostId", "tag_class", "group", "held", "features")
    if n_groups == 1:
        return _evaluate(_suggested(data.filter(~F.col("held")), data.filter("held")), "tag_class")

    data = _stored(data.withColumn("row", F.monotonically_increasing_id()), "tag-features")
    train, held = data.filter(~F.col("held")), data.filter("held")
    sizes = train.groupBy("group").agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("tag_class").alias("classes"))
    found = []
    for size in sizes.collect():
        # A model's priors are shares of its own group; this makes them comparable.
        share = math.log(size["posts"] + SMOOTHING * size["classes"])
        suggested = _suggested(train.filter(F.col("group") == size["group"]), held)
        best = F.struct((F.array_max(vector_to_array("rawPrediction")) + share).alias("score"), "predicted_label")
        found.append(_stored(suggested.select("row", "PostId", "tag_class", best.alias("best")), "tag-scores"))
    best = reduce(DataFrame.unionByName, found).groupBy("row", "PostId", "tag_class").agg(F.max("best").alias("best"))
    return _evaluate(best.select("PostId", "tag_class", "best.predicted_label"), "tag_class")


def _suggested(train: DataFrame, held: DataFrame) -> DataFrame:
    """``held`` with the most likely of the classes in ``train``."""
    # Multinomial naive Bayes on hashed word counts: one aggregation pass
    # over the training rows, and a model of classes x features counts.
    indexer = StringIndexer(inputCol="tag_class", outputCol="label", handleInvalid="keep").fit(train)
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=SMOOTHING).fit(indexer.transform(train))
    labels = F.array(*[F.lit(x) for x in indexer.labels])
    return model.transform(held).withColumn("predicted_label", F.try_element_at(labels, F.col("prediction").cast("int") + 1))


def close_status_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return close_status_classifier(read_posts(spark, root))


def tag_suggestion_model_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_suggestion_model(read_posts(spark, root))
