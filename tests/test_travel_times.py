import math
from pathlib import Path

from milepost.model import READINGS_TABLE
from milepost.plans import travel_times
from milepost.sources.store import TableStore
from tests.compare import rows
from tests.lakes import download_name, parse_timestamp, make_segment


def make_reading(measured_at, tmc="a", state="ny", **values) -> dict:
    return {
        "tmc": tmc,
        "state": state,
        "measured_at": measured_at and parse_timestamp(measured_at),
    } | values


def test_latest_revision_is_counted_once_per_interval_length(spark, lake, location):
    revision = {"received_at": parse_timestamp("2021-04-01"), "speed": 40.0}
    lake.add(
        READINGS_TABLE,
        make_reading("2021-03-14 02:10", speed=99.0, travel_time_seconds=9.0),
        *[make_reading("2021-03-14 02:10", **revision)] * 2,
        make_reading("2021-03-14 02:14:59", speed=math.nan, travel_time_seconds=30.0),
        make_reading("2021-03-14 02:15", speed=20.0, travel_time_seconds=-1.0),
        make_reading(None),
    )
    averages = travel_times.aggregate_travel_times(spark, lake.write(), location)
    assert [(row[0], f"{row[3]:%H:%M}", *row[4:]) for row in rows(averages)] == [
        (5, "02:10", 2, 30.0, 40.0),
        (5, "02:15", 1, None, 20.0),
        (15, "02:00", 2, 30.0, 40.0),
        (15, "02:15", 1, None, 20.0),
        (60, "02:00", 3, 30.0, 30.0),
    ]
    store = TableStore(spark, location)
    subhourly_files = list(
        Path(location).glob("travel_time_averages/*/interval_minutes=*5/*.parquet")
    )
    for path in subhourly_files:
        path.write_text(
            "damaged"
        )  # Deliberately corrupt the file so that reading it would fail.
    hourly = store.read(travel_times.AVERAGES).filter("interval_minutes = 60")
    assert subhourly_files and rows(hourly, "n_readings") == [(3,)]
    assert rows(store.read(travel_times.INCOMPLETE_READINGS), "measured_at") == [
        (None,)
    ]


def test_readings_join_only_to_snapshot_as_of_measurement_time(spark, lake):
    early_table = lake.snapshot(
        "tmc_identification_2021_v20201224t000000", [make_segment("a", road="early")]
    )
    lake.snapshot(
        download_name(5, 2021).replace("t0", "T0"), [make_segment("a", road="tied")]
    )
    jan5_table = lake.snapshot(
        download_name(5, 2021), [make_segment("a", road=r) for r in ("y", "x")]
    )
    empty_table = lake.snapshot(download_name(9, 2021))
    lake.snapshot(download_name(32, 2021), [make_segment("a", road="no such day")])
    timestamps = [
        None,
        "2020-12-31",
        "2021-01-04 23:59",
        "2021-01-05",
        "2021-01-05",
        "2021-12-31 23:59",
    ]
    lake.add(
        READINGS_TABLE,
        *map(make_reading, timestamps),
        make_reading("2021-01-06", tmc=None),
    )

    enriched = travel_times.enrich_travel_times(spark, lake.write())
    assert [
        row[1:] for row in rows(enriched, "measured_at", "table_name", "status", "road")
    ] == [
        (None, "NO_SNAPSHOT", None),
        (None, "NO_SNAPSHOT", None),
        (early_table, "MATCHED", "early"),
        (jan5_table, "MATCHED", "x"),
        (jan5_table, "MATCHED", "x"),
        (jan5_table, "UNKNOWN_CODE", None),
        (empty_table, "UNKNOWN_CODE", None),
    ]
