import math

from milepost.plans import segments
from milepost.sources.store import TableStore
from tests.compare import by_key, rows
from tests.failures import fail_at_commit
from tests.lakes import download_name, make_segment


def test_stored_change_feed_has_old_and_new_content(spark, lake, location):
    lake.snapshot(
        download_name(1),
        [make_segment("a", road="x", zip="1"), make_segment("b")],
        ["road", "zip"],
    )
    lake.snapshot(
        download_name(2),
        [make_segment("a", road="y"), make_segment("c"), make_segment(None)],
        ["road"],
    )
    feed = segments.segment_change_feed(spark, lake.write(), location)

    assert by_key(feed, "tmc", "change_type", "changed_columns") == {
        "a": ("UPDATE", ["road"]),
        "b": ("DELETE", []),
        "c": ("INSERT", []),
    }
    stored = TableStore(spark, location).read(segments.CHANGE_FEED)
    assert by_key(stored, "tmc", "old_content.road", "new_content.road")["a"] == (
        "x",
        "y",
    )


def test_duplicate_tmc_keeps_row_whose_content_sorts_first(spark, lake):
    lake.chain(
        [
            *(
                make_segment("a", road=road, aadt=n)
                for road, n in [("z", 1), (None, 9), ("", 5)]
            ),
            *(
                make_segment("b", miles=miles, aadt=n)
                for miles, n in [(math.nan, 1), (math.inf, 2)]
            ),
        ]
    )
    assert by_key(segments.segment_history(spark, lake.write()), "tmc", "aadt") == {
        "a": 9,
        "b": 2,
    }


def test_gap_or_content_change_closes_history_interval(spark, lake, location):
    original = make_segment("a", zip="1")
    changed = make_segment("a", zip="2")
    lake.chain(
        [original], [original], [], [original], [changed], [original], [original]
    )
    segments.segment_history(spark, lake.write(), location)

    stored = TableStore(spark, location).read(segments.HISTORY)
    intervals = stored.selectExpr(
        "substr(from_stamp, 8, 1)", "substr(to_stamp, 8, 1)", "n_snapshots", "zip"
    )
    assert rows(intervals) == [
        ("1", "3", 2, "1"),
        ("4", "5", 1, "1"),
        ("5", "6", 1, "2"),
        ("6", None, 2, "1"),
    ]


def test_only_changes_undone_in_next_snapshot_count_as_reverts(spark, lake):
    lake.chain(
        *([make_segment("a", road=road)] for road in ["A", None, "A", None, None, "A"])
    )
    counts = segments.column_change_counts(spark, lake.write())
    assert rows(counts.drop("state", "data_year")) == [("road", 4, 1, 2, 2, 2)]


def test_out_of_order_incremental_merges_match_full_merge(spark, lake, location):
    snapshots = [
        (
            download_name(3) + "_bak",
            [make_segment("a", road="copy"), make_segment("only in the copy")],
        ),
        (download_name(5), [make_segment("a", road=None), make_segment("c")]),
        (download_name(1), [make_segment("a", road="late"), make_segment("b")]),
        (download_name(3), [make_segment("a", road="original")]),
    ]
    for name, records in snapshots:
        lake.snapshot(name, records)
        incremental_df = segments.merge_current_segments(spark, lake.write(), location)
    rerun_df = segments.merge_current_segments(spark, lake.write(), location)

    assert (
        rows(incremental_df)
        == rows(rerun_df)
        == rows(segments.merge_current_segments(spark, lake.write()))
    )
    assert by_key(rerun_df, "tmc", "n_snapshots", "road", "is_active") == {
        "a": (3, None, True),
        "b": (1, None, False),
        "c": (1, None, True),
    }


def test_failed_merge_leaves_table_unchanged(spark, lake, location):
    lake.snapshot(download_name(1), [make_segment("a")])
    segments.merge_current_segments(spark, lake.write(), location)
    lake.snapshot(download_name(2), [])
    with fail_at_commit(1):
        segments.merge_current_segments(spark, lake.write(), location)

    assert rows(TableStore(spark, location).read(segments.MASTER), "is_active") == [
        (True,)
    ]
    actual = rows(
        segments.merge_current_segments(spark, lake.write(), location), "is_active"
    )
    assert actual == [(False,)]
