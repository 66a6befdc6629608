"""Topics learned from the works that keywords match, for works that no keyword matches."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "source_record_key"
FEATURES = 1 << 16


def _with_words(works: DataFrame) -> DataFrame:
    """Add ``words``: the title's distinct words and pairs of neighbouring words, in lower case."""
    words = F.regexp_extract_all(F.lower(F.coalesce("title", F.lit(""))), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    return works.withColumn("words", words).withColumn("words", F.array_distinct(F.concat("words", F.array_compact(pairs))))


def held_out(key: str = KEY):
    """Whether a work takes no part in learning: the MD5 of its key starts with 0, 1 or 2."""
    return F.substring(F.md5(key), 1, 1).isin("0", "1", "2")


def learn_topics(works: DataFrame, matches: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model on the titles of works with known topics; None if there are none.

    A work counts once for each of its topics. Fitting is one aggregation over
    the titles, whatever their number.
    """
    known = matches.where("topic is not null").select(KEY, "topic").distinct()
    examples = _with_words(works.where(~held_out()).select(KEY, "title")).join(known, KEY).select("words", "topic")
    if examples.isEmpty():
        return None
    labels = StringIndexer(inputCol="topic", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
    stages = [HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True), NaiveBayes(smoothing=0.1)]
    fitted = Pipeline(stages=stages).fit(labels.transform(examples))
    return PipelineModel([*fitted.stages, IndexToString(inputCol="prediction", outputCol="learned_topic", labels=labels.labels)])


def suggest_topics(works: DataFrame, matches: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Every work with the topic that its title fits best, how surely (0 to 1), and whether keywords match it.

    Without a model, topic and score are null.
    """
    known = matches.select(KEY).distinct().withColumn("has_keyword", F.lit(True))
    if model is None:
        rated = works.select(KEY, F.lit(None).cast("string").alias("topic"), F.lit(None).cast("double").alias("score"))
    else:
        best = F.array_max(vector_to_array("probability"))
        rated = model.transform(_with_words(works.select(KEY, "title"))).select(KEY, F.col("learned_topic").alias("topic"), best.alias("score"))
    return rated.join(known, KEY, "left").select(
        KEY, "topic", "score", held_out().alias("held_out"), F.coalesce("has_keyword", F.lit(False)).alias("has_keyword")
    )


def topic_accuracy(suggested: DataFrame, matches: DataFrame) -> DataFrame:
    """One row: held-out works with known topics, those whose suggested topic is one of them, and their share."""
    known = matches.groupBy(KEY).agg(F.collect_set("topic").alias("topics"))
    tested = suggested.where("held_out").join(known, KEY)
    right = F.count_if(F.array_contains("topics", F.col("topic")))
    return tested.agg(F.count(F.lit(1)).alias("tested"), right.alias("right"), F.try_divide(right, F.count(F.lit(1))).alias("share"))
