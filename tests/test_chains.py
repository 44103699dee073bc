from milepost.model import IDENTIFICATION, LISTING_TABLE
from milepost.operators.chains import discover_snapshots, link_versions
from milepost.plans.segments import segments_as_of
from milepost.plans.versions import snapshot_chains
from milepost.sources.lake import Lake
from tests.compare import by_key, rows
from tests.lakes import download_name, parse_timestamp, make_segment


def test_chains_are_partitioned_by_family_state_and_year(spark, lake):
    first = download_name(1)
    second = download_name(2)
    next_year = download_name(3, 2023)
    for name in (second, first, second + "_bak", next_year, "tmc_identification_2020"):
        lake.table("ny", name)
    for schema in ("NY", "public", "n1"):
        lake.table(schema, download_name(9))
    restored = lake.table("nj", download_name(4) + "_restored")

    chains_df = snapshot_chains(spark, lake.write())
    columns = [
        "prev_table_name",
        "n_copies",
        "year_version",
        "chain_position",
        "is_latest",
    ]
    assert by_key(chains_df, "table_name", *columns) == {
        first: (None, 0, 0, 0, False),
        second: (first, 1, 0, 1, True),
        next_year: (None, 0, 1, 0, True),
        restored: (None, 0, 0, 0, True),
    }


def test_parses_only_valid_timestamps_in_family_format(spark, lake):
    expected = {
        "x_2020_v20200229235959": parse_timestamp("2020-02-29 23:59:59"),
        "x_2020_v20210229000000": None,
        "x_2020_v20210101240000": None,
        "x_2020_v20210101000060": None,
        "x_2020_v20210101t000000": None,
        "x_2020_v2021": None,
        "tmc_identification_2020_v20210314T023000": parse_timestamp(
            "2021-03-14 02:30:00"
        ),
        "tmc_identification_2020_v20210101000000": None,
    }
    for name in expected:
        lake.table("ny", name)
    assert (
        by_key(snapshot_chains(spark, lake.write()), "table_name", "stamp_time")
        == expected
    )


def test_family_is_shortest_matching_prefix(spark, lake):
    lake.table("ny", "tmc_identification_extra_2020_v20210101000000")
    lake.table("ny", "a_2019_vb_2020_v20210101000000")
    listing_df = Lake(spark, lake.write()).read(LISTING_TABLE)

    actual = rows(discover_snapshots(listing_df), "family", "data_year", "stamp")
    assert actual == [
        ("a", 2019, "b_2020_v202101"),
        ("tmc_identification_extra", 2020, "20210101000000"),
    ]
    assert discover_snapshots(listing_df, [IDENTIFICATION]).isEmpty()


def test_linking_by_day_matches_single_pass_linking(spark, any_lake):
    snapshots_df = discover_snapshots(Lake(spark, any_lake).read(LISTING_TABLE))
    by_day_df = link_versions(snapshots_df)
    single_pass_df = link_versions(snapshots_df, long_chains=False)
    assert by_day_df.dtypes == single_pass_df.dtypes
    assert rows(by_day_df) == rows(single_pass_df)


def test_links_intraday_snapshots_across_day_boundaries(spark, lake):
    version_stamps = [
        "20210101010000",
        "20210101020000",
        "20210102010000",
        "20210102020000",
    ]
    names = [lake.table("ny", f"x_2020_v{stamp}") for stamp in version_stamps]
    linked_df = link_versions(
        discover_snapshots(Lake(spark, lake.write()).read(LISTING_TABLE))
    )
    assert rows(linked_df, "chain_position", "prev_table_name", "is_latest") == [
        (position, previous, position == 3)
        for position, previous in enumerate([None, *names[:-1]])
    ]


def test_as_of_read_does_not_skip_empty_snapshot(spark, lake):
    lake.chain(
        [make_segment("a"), make_segment("a"), make_segment(None)],
        [],
        [make_segment("c")],
    )
    data_dir = lake.write()

    def collect_tmc_codes(as_of):
        return rows(segments_as_of(spark, data_dir, parse_timestamp(as_of)), "tmc")

    assert collect_tmc_codes("2020-12-31 23:59:59") == []
    assert collect_tmc_codes("2021-01-01") == [(None,), ("a",), ("a",)]
    assert collect_tmc_codes("2021-01-02 12:00") == []
