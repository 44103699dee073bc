"""Cluster tables by the Jaccard similarity of their column names, with no false negatives."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, size, struct

from milepost.model import TABLE_KEY
from milepost.operators.components import connected_components
from milepost.operators.execution import materialize
from milepost.operators.inventory import column_names
from milepost.operators.joins import join_lookup
from milepost.operators.set_links import link_similar_sets


def cluster_schemas(
    columns: DataFrame, min_similarity: Fraction, **tuning: int
) -> DataFrame:
    """Label each relation with its cluster's minimum table key, size and number of variants.

    Tables with identical column names are deduplicated into one variant before comparison.

    Args:
        columns: Live columns.
        min_similarity: Minimum Jaccard similarity of column names required to link two relations.
        tuning: Options forwarded to ``link_similar_sets``.
    """
    relations = materialize(column_names(columns).withColumnRenamed("columns", "names"))
    variants = materialize(
        relations.groupBy("names")
        .agg(count("*").alias("n_tables"), F.min(struct(*TABLE_KEY)).alias("least"))
        .withColumns({"width": size("names"), "set_id": monotonically_increasing_id()})
    )
    self_loops = variants.selectExpr("set_id AS a", "set_id AS b")
    edges = self_loops.union(link_similar_sets(variants, min_similarity, **tuning))
    components = connected_components(edges.withColumn("scope", lit(0)))

    members = variants.join(components.withColumnRenamed("node", "set_id"), "set_id")
    clusters = members.groupBy("component").agg(
        F.min("least").alias("least"),
        F.sum("n_tables").alias("n_tables"),
        count("*").alias("n_variants"),
    )
    labels = join_lookup(members.select("names", "component"), clusters, ["component"])
    return join_lookup(relations, labels, ["names"]).selectExpr(
        *TABLE_KEY,
        "least.table_schema AS cluster_schema",
        "least.table_name AS cluster_table",
        "n_tables",
        "n_variants",
    )
