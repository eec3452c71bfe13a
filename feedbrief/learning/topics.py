"""Topics of briefing articles, found by k-means without keywords or labels."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, xxhash64

from feedbrief.functions.language import StopWords
from feedbrief.operators.ranking import top_per_group
from feedbrief.plans.analysis import content_terms
from feedbrief.workspace import materialize

N_TOPICS = 8

_NUM_FEATURES = 1 << 15
_ROWS_PER_TASK = 200_000
_MIN_TASKS = 8
_SEED = 1


def assign_topics(
    articles: DataFrame, stop_words: StopWords, n_topics: int = N_TOPICS
) -> DataFrame:
    """Replace ``body_en`` by its ``terms`` and a ``topic_no`` from 1 that is the same in all reports.

    An article is the unit vector of its distinct words.
    """
    articles = materialize(
        articles.withColumn("terms", content_terms(stop_words)).drop("body_en")
    )
    n_rows = articles.count()
    if n_rows == 0:
        return articles.withColumn("topic_no", lit(1).cast("long"))
    # Seeding samples each partition in turn. Laying the rows out by their content alone makes the
    # result independent of the cluster and of the input's order, and spreads copies evenly.
    content = xxhash64(*articles.columns)
    laid_out = articles.repartition(
        max(_MIN_TASKS, n_rows // _ROWS_PER_TASK), content
    ).sortWithinPartitions(content)
    learner = KMeans(
        k=n_topics,
        seed=_SEED,
        maxIter=20,
        tol=0.02,
        featuresCol="_unit",
        predictionCol="_topic",
    )
    assigned = learner.fit(_with_unit_vectors(laid_out)).transform(
        _with_unit_vectors(articles)
    )
    return materialize(
        assigned.select(
            *articles.columns, (col("_topic") + 1).cast("long").alias("topic_no")
        )
    )


def top_topic_words(assigned: DataFrame, n_words: int = 10) -> DataFrame:
    """Per topic, the words whose share of its articles most exceeds their share of all articles."""
    sizes = assigned.groupBy("topic_no").agg(count("*").alias("topic_size"))
    in_topic = (
        assigned.select("topic_no", explode("terms").alias("word"))
        .groupBy("topic_no", "word")
        .count()
    )
    overall = in_topic.groupBy("word").agg(F.sum("count").alias("n_overall"))
    share = col("count") / col("topic_size")
    excess = share - col("n_overall") / assigned.agg(count("*")).scalar()
    scored = in_topic.join(overall, "word").join(sizes, "topic_no")
    scored = scored.select(
        "topic_no", "word", share.alias("share"), excess.alias("excess")
    )
    return top_per_group(
        scored, ["topic_no"], [desc("excess"), "word"], n_words, "word_rank"
    )


def _with_unit_vectors(articles: DataFrame) -> DataFrame:
    ones = HashingTF(
        inputCol="terms", outputCol="_ones", numFeatures=_NUM_FEATURES, binary=True
    ).transform(articles)
    return Normalizer(inputCol="_ones", outputCol="_unit").transform(ones)
