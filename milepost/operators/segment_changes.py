"""Track changes to individual road segments across snapshots, keyed by TMC code.

Rows are deduplicated by snapshot and code before any sort, so a code with many rows does not cause
skew. Every subsequent shuffle includes the code in its key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    expr,
    isnull,
    lag,
    row_number,
    struct,
    when,
)

from milepost.functions.values import finite_or_null, total
from milepost.model import SNAPSHOT_KEY, STATE_YEAR
from milepost.operators.stack import SNAPSHOT_ID_KEY, SnapshotStack, get_chain_id

RENAME_AGREEMENT_PERCENT = 90


def match_segments(
    stack: SnapshotStack, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per pair and TMC code, with the ``old`` and ``new`` values as structs.

    A side is null if it lacks the segment. A single aggregation matches both sides without a join.
    """
    rows = stack.rows_of_pairs(pairs).filter("tmc IS NOT NULL")
    return (
        rows.withColumn("content", stack.sort_key(columns))
        .groupBy("tmc", "snapshot_id")
        .agg(
            expr("min(content) FILTER (WHERE is_previous) AS old"),
            expr("min(content) FILTER (WHERE NOT is_previous) AS new"),
        )
    )


def build_change_feed(stack: SnapshotStack) -> DataFrame:
    """Return each pair's inserted, updated and deleted segments, with old and new content.

    Updates are detected only on columns declared by both snapshots, so a schema change alone does
    not mark every segment as updated.
    """
    return _find_changed_segments(stack).selectExpr(
        *SNAPSHOT_KEY,
        "tmc",
        """CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS change_type""",
        "changed_columns",
        "old AS old_content",
        "new AS new_content",
    )


def column_change_counts(stack: SnapshotStack) -> DataFrame:
    """Count each column's changes within a chain, and how many the next snapshot reverts."""
    changes = (
        _find_changed_segments(stack)
        .withColumn("column_name", explode("changed_columns"))
        .select(
            *STATE_YEAR,
            "tmc",
            "snapshot_id",
            "column_name",
            _value_as_text(stack, "old", "column_name").alias("old_value"),
            _value_as_text(stack, "new", "column_name").alias("new_value"),
        )
    )
    window_spec = (
        "(PARTITION BY state, data_year, tmc, column_name ORDER BY snapshot_id)"
    )
    is_revert = f"""lag(snapshot_id) OVER {window_spec} = snapshot_id - 1
        AND lag(old_value) OVER {window_spec} <=> new_value"""
    return (
        changes.withColumn("is_revert", expr(is_revert))
        .groupBy(*STATE_YEAR, "column_name")
        .agg(
            count("*").alias("n_changes"),
            count_distinct("tmc").alias("n_segments"),
            count_if(isnull("new_value")).alias("n_to_null"),
            count_if(isnull("old_value")).alias("n_from_null"),
            count_if("is_revert").alias("n_reverts"),
        )
    )


def segment_history(stack: SnapshotStack) -> DataFrame:
    """Build an SCD Type 2 history of each segment.

    Each row covers a run of consecutive snapshots in which the segment is unchanged.
    ``from_stamp`` is the run's first snapshot and ``to_stamp`` is the first one after it, or null
    if the run is still current.
    """
    attributes = stack.attributes
    segments = stack.segments_of(stack.snapshots, attributes).select(
        get_chain_id().alias("chain"),
        "tmc",
        "snapshot_id",
        struct(*attributes).alias("content"),
    )
    # Gaps and islands: snapshot ID minus row number is constant within a consecutive run.
    by_content = Window.partitionBy("tmc", "chain").orderBy("content", "snapshot_id")
    runs = (
        segments.withColumn("run", col("snapshot_id") - row_number().over(by_content))
        .groupBy("tmc", "chain", "content", "run")
        .agg(F.min("snapshot_id").alias("snapshot_id"), count("*").alias("n_snapshots"))
        .withColumn("next_id", col("snapshot_id") + col("n_snapshots"))
    )
    successors = stack.snapshots.selectExpr(
        "snapshot_id AS next_id", "stamp AS to_stamp"
    )
    intervals = stack.attach(runs, successors, ["next_id"], "left")
    return stack.with_snapshot(intervals, [*STATE_YEAR, "stamp"]).selectExpr(
        *STATE_YEAR,
        "tmc",
        "stamp AS from_stamp",
        "to_stamp",
        "n_snapshots",
        "content.*",
    )


def compare_year_over_year(stack: SnapshotStack) -> DataFrame:
    """Compare the latest snapshot of each state and year with that of the nearest earlier year."""
    by_year = Window.partitionBy("state").orderBy("data_year")
    year_pairs = stack.latest.select(
        *STATE_YEAR,
        "snapshot_id",
        "table_name",
        lag("table_name").over(by_year).alias("prev_table_name"),
        lag("data_year").over(by_year).alias("prev_year"),
    ).filter("prev_year IS NOT NULL")
    is_new = isnull("old")
    is_retired = isnull("new")
    is_retained = ~is_new & ~is_retired
    metrics = (
        match_segments(stack, year_pairs, ["miles"])
        .groupBy("snapshot_id")
        .agg(
            count_if(is_new).alias("n_new"),
            count_if(is_retired).alias("n_retired"),
            count_if(is_retained).alias("n_kept"),
            count_if(is_retained & ~equal_null("old.miles", "new.miles")).alias(
                "n_resized"
            ),
            total(when(is_new, finite_or_null("new.miles"))).alias("miles_new"),
            total(when(is_retired, finite_or_null("old.miles"))).alias("miles_retired"),
        )
    )
    comparison = year_pairs.join(metrics, "snapshot_id", "left").fillna(0)
    return comparison.drop("snapshot_id", "table_name", "prev_table_name")


def detect_renames(stack: SnapshotStack) -> DataFrame:
    """Detect renames by comparing the values of each dropped column with each added column.

    The number of candidates per pair is bounded by the stacked table's column count, not its row
    count.
    """
    pairs = stack.pairs.withColumns(
        {
            "dropped": stack.content_among(array_except("prev_columns", "columns")),
            "added": stack.content_among(array_except("columns", "prev_columns")),
        }
    ).filter("size(dropped) > 0 AND size(added) > 0")

    def explode_candidates(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("old_column", explode("dropped"))
        return exploded.withColumn("new_column", explode("added"))

    candidate_key = ["snapshot_id", "old_column", "new_column"]
    matched = match_segments(stack, pairs, stack.content).dropna(subset=["old", "new"])
    shared = stack.attach(
        matched, pairs.select("snapshot_id", "dropped", "added"), SNAPSHOT_ID_KEY
    )
    old_value = _value_as_text(stack, "old", "old_column")
    new_value = _value_as_text(stack, "new", "new_column")
    counts = (
        explode_candidates(shared)
        .groupBy(*candidate_key)
        .agg(
            count(old_value).alias("n_compared"),
            count_if(old_value == new_value).alias("n_equal"),
        )
    )
    meets_threshold = f"n_equal * 100 >= n_compared * {RENAME_AGREEMENT_PERCENT}"
    return (
        explode_candidates(pairs)
        .join(counts, candidate_key, "left")
        .select(*SNAPSHOT_KEY, "old_column", "new_column", "n_compared", "n_equal")
        .fillna(0)
        .withColumn("is_rename", expr(f"n_compared > 0 AND {meets_threshold}"))
    )


def _find_changed_segments(stack: SnapshotStack) -> DataFrame:
    attributes = stack.attributes
    diff_exprs = ", ".join(
        f"IF(old.{a} <=> new.{a}, NULL, '{a}')" for a in sorted(attributes)
    )
    pairs = stack.pairs.selectExpr(
        "snapshot_id",
        *STATE_YEAR,
        "table_name",
        "array_intersect(columns, prev_columns) AS shared",
    )
    is_insert_or_delete = "old IS NULL OR new IS NULL"
    changed = f"IF({is_insert_or_delete}, array(), array_intersect(array({diff_exprs}), shared))"
    segment_diffs = match_segments(stack, stack.pairs, attributes).filter(
        "NOT old <=> new"
    )
    return (
        stack.attach(segment_diffs, pairs, SNAPSHOT_ID_KEY)
        .withColumn("changed_columns", expr(changed))
        .filter(f"{is_insert_or_delete} OR size(changed_columns) > 0")
    )


def _value_as_text(stack: SnapshotStack, side: str, column_name: str) -> Column:
    """Return the value of the field named in each row's ``column_name`` as a canonical string.

    The string is prefixed with the type, so values of different types never match.
    """
    cases = []
    for field in stack.content_fields:
        type_name = field.dataType.simpleString()
        value = "tmc" if field.name == "tmc" else f"{side}.{field.name}"
        if type_name == "double":
            value = (
                f"IF({value} = 0, 0, {value})"  # -0.0 equals 0.0 but prints differently
            )
        cases.append(f"WHEN '{field.name}' THEN '{type_name}:' || string({value})")
    return expr(f"CASE {column_name} {' '.join(cases)} END")
