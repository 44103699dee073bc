import datetime
from fractions import Fraction

import pytest

from milepost.cli import build_parser, main
from milepost.model import VIEWS_TABLE
from milepost.sources.store import TableStore
from tests.lakes import download_name


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("catalog_search lake --keywords a b", "keywords", ["a", "b"]),
        ("delete_sources lake --ids 3 4", "ids", [3, 4]),
        ("publish_map_tiles lake --zooms 3 4", "zooms", [3, 4]),
        (
            "source_freshness lake --as-of 2020-02-03",
            "as_of",
            datetime.date(2020, 2, 3),
        ),
        (
            "segments_as_of lake --as-of 2020-02-03T04:05",
            "as_of",
            datetime.datetime(2020, 2, 3, 4, 5),
        ),
        (
            "schema_clusters lake --min-similarity 0.9",
            "min_similarity",
            Fraction(9, 10),
        ),
        ("constraint_violations lake --rules rules.json", "rules", "rules.json"),
        ("classify_versions lake --symmetric", "symmetric", True),
        ("classify_versions lake", "symmetric", False),
    ],
)
def test_cli_options_match_job_parameters(command, option, value):
    assert getattr(build_parser().parse_args(command.split()), option) == value


def test_exit_code_indicates_whether_strict_load_failed(
    spark, lake, location, tmp_path
):
    lake.snapshot(download_name(1))
    options = [
        "--catalog-dir",
        location,
        "--strict",
        "--save",
        str(tmp_path / "result"),
    ]
    assert main(["load_identification_views", lake.write(), *options]) == 1
    assert (
        main(["load_identification_views", lake.road_catalog().write(), *options]) == 0
    )
    stored_df = TableStore(spark, location).read(VIEWS_TABLE)
    assert spark.read.parquet(options[-1]).collect() == stored_df.collect()
