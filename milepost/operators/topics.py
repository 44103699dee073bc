"""Suggest a source's topic from its description using leave-one-out naive Bayes.

The model is a table of word counts, so training is a single aggregation. Each source's own words
and topic are subtracted from the counts when it is scored. This avoids retraining per fold and
prevents label leakage, so a suggestion that differs from the stored topic is evidence against it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from milepost.functions.values import words
from milepost.operators.execution import materialize, repartition_small_scan
from milepost.operators.joins import join_lookup

_SMOOTHING = 0.5
# Fixed-point scale: weights are summed as integers so the result does not depend on row order.
_WEIGHT_UNITS = 10_000
_DOCUMENT_COLUMNS = ["source_id", "topic", "length"]
_IS_OWN_TOPIC = "int(topic <=> candidate)"


def suggest_topics(sources: DataFrame) -> DataFrame:
    """Return each source's stored ``topic`` with a ``suggested`` topic and its ``confidence``."""
    documents = materialize(
        repartition_small_scan(sources)
        .select(
            col("id").alias("source_id"),
            get("category", 0).alias("topic"),
            array_distinct(words("description")).alias("words"),
        )
        .withColumn("length", size("words"))
    )
    tokens = documents.select(*_DOCUMENT_COLUMNS, explode("words").alias("word"))
    topics = (
        documents.filter("topic IS NOT NULL")
        .groupBy(col("topic").alias("candidate"))
        .agg(count("*").alias("n_sources"), F.sum("length").alias("n_words"))
    )
    # Score only topics that share a word with the source, plus the most common one as a fallback.
    fallback = documents.select(
        *_DOCUMENT_COLUMNS, _most_common_other_topic(topics), lit(0)
    )
    evidence = (
        _compute_word_weights(tokens)
        .union(fallback)
        .groupBy(*_DOCUMENT_COLUMNS, "candidate")
        .agg((F.sum("weight") / _WEIGHT_UNITS).alias("evidence"))
    )

    smoothing_mass = _SMOOTHING * (tokens.select("word").distinct().count() + 1)
    log_likelihood = f"""ln(n_sources - {_IS_OWN_TOPIC}) + evidence
        - length * ln(n_words - {_IS_OWN_TOPIC} * length + {smoothing_mass}D)"""
    scored_candidate = struct((-expr(log_likelihood)).alias("cost"), "candidate")
    ranked = (
        join_lookup(evidence, topics, ["candidate"], "left", costly=True)
        .groupBy("source_id", "topic")
        .agg(
            sort_array(collect_list(scored_candidate)).alias("options")
        )  # One entry per topic
    )
    normalizer = (
        "reduce(options, 0D, (sum, option) -> sum + exp(options[0].cost - option.cost))"
    )
    return ranked.selectExpr(
        "source_id",
        "topic",
        "options[0].candidate AS suggested",
        f"1 / {normalizer} AS confidence",
    )


def _compute_word_weights(tokens: DataFrame) -> DataFrame:
    """Compute each token's log weight for every topic in which other sources use that word."""
    counts = tokens.filter("topic IS NOT NULL").groupBy(
        "word", col("topic").alias("candidate")
    )
    weight = (
        f"bigint({_WEIGHT_UNITS} * ln(1 + (count - {_IS_OWN_TOPIC}) / {_SMOOTHING}D))"
    )
    return (
        join_lookup(tokens, counts.count(), ["word"])
        .filter(f"count > {_IS_OWN_TOPIC}")
        .selectExpr(*_DOCUMENT_COLUMNS, "candidate", f"{weight} AS weight")
    )


def _most_common_other_topic(topics: DataFrame) -> Column:
    """Return the most common topic, excluding the current row's source; null if there is none."""
    top_two = topics.orderBy(desc("n_sources"), "candidate").take(2)
    if not top_two:
        return lit(None).cast("string")
    top_topic = top_two[0].candidate
    other_counts = {
        row.candidate: row.n_sources - (row.candidate == top_topic) for row in top_two
    }
    adjusted_top = max(
        filter(other_counts.get, sorted(other_counts)),
        key=other_counts.get,
        default=None,
    )
    return when(col("topic") == top_topic, adjusted_top).otherwise(top_topic)
