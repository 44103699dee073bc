"""Generate a small, randomized data lake in which nearly every value is an edge case.

All data is synthetic, including the deliberately malformed names and JSON.
"""

import datetime
import json
import math
import random
from pathlib import Path

from milepost import model
from milepost.functions.geojson import (
    GEOMETRY_SPECS,
    GEOJSON_TYPES,
    build_geojson_schema,
)
from tests.lakes import SmallLake

STATES = ["in", "or", "zy"]
YEARS = [2019, 2021, 2022]
CODES = ["a", "A", "a ", "b", "c", "d|e", "#f", "", "é", "g", "h", None]
TEXTS = [
    None,
    "",
    " ",
    "x",
    "X",
    " x ",
    "a,b",
    'q"q',
    "\\",
    "one\r\ntwo\n",
    "NULL",
    "😀",
    "￮",
    "01234",
]
DOUBLES = [None, 0.0, 1.5, 1.5, -2.25, 1e-7, 0.1 + 0.2, math.nan, math.inf, -math.inf]
INTEGERS = [None, 0, 1, 2, -40_000, 32_767, 32_768, 2**31 - 1]
BOXES = [None, [], [None], [1.0, None], [None, 1.0], [1.0, 2.0], [2.0, 1.0], [math.nan]]
VALUES = {
    "string": TEXTS,
    "double": DOUBLES,
    "int": INTEGERS,
    "boolean": [None, True, False],
    "array<double>": BOXES,
}
DECLARED_TYPES = {
    "string": ["text", "character(1)", "character varying(2)", "character varying"],
    "int": ["integer", "smallint", "bigint"],
}
OTHER_TYPES = [
    "boolean",
    "boolean[]",
    '"char"[]',
    "character(3)[]",
    "date",
    "date[]",
    "timestamp(3) without time zone",
    "bigserial",
    "numeric(10,2)",
    "jsonb",
    "TEXT",
    'my"type\\',
    "geometry",
    "geography(Point,4326)",
    "geometry(PointZM,4326)",
    "geometry(Point,99999999999)",
    "public.geometry(GeometryCollection)",
    "geometry(GeometryZ,4326)",
    "geometry(Point,4326)[]",
    "geometry(CircularString,4326)",
]
COLUMN_NAMES = [
    "id",
    "ID",
    "a.b",
    'q"q',
    "año",
    "truck_count",
    "Bridge inspection",
    "trucks",
    "😀",
    "￮",
]
STATISTICS = [
    None,
    "null",
    "[1]",
    "{",
    '{"previous_version_comparison": "DATA_CHANGED"} x',
    '{"previous_version_comparison": ["UNCHANGED"]}',
    '{"previous_version_comparison": "unchanged"}',
    '{"inner": {"previous_version_comparison": "UNCHANGED"}, "n_rows": 1, "é": null}',
    '{"note": 1, "note": 2}',
    *(
        json.dumps({model.LABEL_MEMBER: label})
        for label in [*model.CHANGE_LABELS, model.UNCHANGED] * 3
    ),
]
METADATA_TEXTS = [None] * 4 + [
    "null",
    "{}",
    "[]",
    "[",
    '[{"name": "id"}, {"name": 1}, "tmc", {"name": "gone"}]',
]
SOURCE_NAMES = [
    "Bridge",
    "bridge",
    "bridge ",
    "TRUCK_INSPECTION",
    "é",
    "é",
    "",
    "n1",
    "n2",
    "n3",
]


def build_edge_case_lake(root: Path, seed: int) -> str:
    """Write the lake with three files per table and return its root directory."""
    generator = _EdgeCaseTableGenerator(random.Random(seed))
    lake = SmallLake(root)
    for part in range(3):
        for table, rows in generator.rows.items():
            lake.add(table, *rows[part::3])
        lake.write()
    return str(root)


def random_geojson(rng: random.Random, geojson_type: str) -> dict:
    """Generate a random, schema-valid GeoJSON object of the given type.

    It may contain duplicate positions, unclosed rings and out-of-bounds coordinates.
    """
    if geojson_type == "Geometry":
        return random_geojson(rng, rng.choice(list(GEOMETRY_SPECS)))
    value = {"type": geojson_type}
    if geojson_type == "FeatureCollection":
        value["features"] = [
            random_geojson(rng, "Feature") for _ in range(rng.randrange(3))
        ]
    elif geojson_type == "GeometryCollection":
        value["geometries"] = [
            random_geojson(rng, "Geometry") for _ in range(rng.randrange(3))
        ]
    elif geojson_type == "Feature":
        geometry_type = rng.choice([None, "Geometry", "Geometry", "GeometryCollection"])
        value["geometry"] = geometry_type and random_geojson(rng, geometry_type)
        properties = {
            "road": rng.choice([*TEXTS, 5]),
            "miles": rng.choice([1.5, 2, "1.5", None]),
        }
        value["properties"] = rng.choice([None, {}, properties, properties])
        if rng.random() < 0.3:
            value["id"] = rng.choice([7, "7", 1.5])
    else:
        value["coordinates"] = _random_coordinates(rng, *GEOMETRY_SPECS[geojson_type])
    if rng.random() < 0.3:
        value["bbox"] = rng.choice([[0, 0, 2, 2.5], [0, 0, 0, 1, 1, 1]])
    return value


def corrupt_json(rng: random.Random, value):
    """Return a copy of a JSON value with one random node replaced, dropped or wrapped in a list."""
    if not isinstance(value, (dict, list)) or not value or rng.random() < 0.15:
        return rng.choice([None, True, "1", 1, [], {}, [value], "Point"])
    corrupted = value.copy()
    key = rng.choice(
        list(corrupted) if isinstance(corrupted, dict) else range(len(corrupted))
    )
    if rng.random() < 0.2:
        del corrupted[key]
    else:
        corrupted[key] = corrupt_json(rng, corrupted[key])
    return corrupted


def _random_coordinates(rng: random.Random, depth: int, min_positions: int) -> list:
    if depth == 1:
        return [
            rng.choice([0, 1, 1.0, 2.5, 1e-7, -95, 181])
            for _ in range(rng.choice([2, 2, 3]))
        ]
    length = rng.randrange(3) + (min_positions if depth == 2 else 0)
    return [_random_coordinates(rng, depth - 1, min_positions) for _ in range(length)]


class _EdgeCaseTableGenerator:
    def __init__(self, rng: random.Random):
        self.pick = rng
        self.rows = {table: [] for table in model.TABLE_SCHEMAS}
        for family in model.ROAD_FAMILIES:
            for state in STATES:
                for year in rng.sample(YEARS, 2):
                    self._road_chain(family, state, year)
        self._small_families()
        self._catalog()
        self._shapes()
        self._readings()

    def _time(self, year: int = 2021) -> datetime.datetime | None:
        hours = self.pick.choice([None, 0, 0, 1, 24, 25, 24 * 31, 24 * 181, 24 * 400])
        return (
            None
            if hours is None
            else datetime.datetime(year, 1, 1) + datetime.timedelta(hours=hours)
        )

    def _declare(
        self, schema: str, name: str, columns: dict[str, str], listed: bool = True
    ):
        table_key = {"table_schema": schema, "table_name": name}
        if listed:
            self.rows[model.LISTING_TABLE].append(
                table_key | {"listed_at": self._time()}
            )
        live_columns = [
            (n, t, self.pick.randrange(1, 9), False) for n, t in columns.items()
        ]
        for column, data_type, ordinal, is_dropped in [
            *live_columns,
            ("sys", "tid", -1, False),
            ("old", "-", 2, True),
        ]:
            definition = {
                "column_name": column,
                "column_type": data_type,
                "column_number": ordinal,
            }
            flags = {
                "column_not_null": self.pick.random() < 0.3,
                "is_dropped": is_dropped,
            }
            self.rows[model.COLUMNS_TABLE].append(table_key | definition | flags)

    def _road_chain(self, family: model.DatasetFamily, state: str, year: int):
        rng = self.pick
        types = dict(
            field.split() for field in model.TABLE_SCHEMAS[family.name].split(",")[2:]
        )

        def random_value(column):
            return rng.choice(
                CODES if column == "tmc" else VALUES.get(types[column], [self._time()])
            )

        rows = [{column: random_value(column) for column in types} for _ in range(10)]
        columns = set(types) - set(rng.sample(sorted(types), 2))
        for month in sorted(rng.sample(range(1, 13), rng.randrange(1, 8))):
            change_type = rng.choice(
                [
                    "same",
                    "add",
                    "repeat",
                    "remove",
                    "update",
                    "update",
                    "columns",
                    "empty",
                ]
            )
            if change_type == "add":
                rows = [*rows, {column: random_value(column) for column in types}]
            elif change_type == "repeat":
                rows = [*rows, rows[0]]
            elif change_type == "remove":
                rows = rows[1:]
            elif change_type == "update":
                rows = [
                    row | {name: random_value(name) for name in ("road", "miles")}
                    for row in rows
                ]
            elif change_type == "columns":
                columns = set(types) - set(rng.sample(sorted(types), 2))
            separator = rng.choice("tT") if family is model.IDENTIFICATION else ""
            name = f"{family.name}_{year}_v2021{month:02d}01{separator}000000"
            for suffix in rng.choice([[""], [""], ["", "_bak"], ["_restored 100%+/é"]]):
                declared_types = {
                    c: rng.choice(DECLARED_TYPES.get(types[c], ["real"]))
                    for c in sorted(columns)
                }
                self._declare(
                    state, name + suffix, {} if rng.random() < 0.05 else declared_types
                )
                table_key = {"table_schema": state, "table_name": name + suffix}
                snapshot_rows = (
                    [] if change_type == "empty" else rows[len(suffix) // 4 :]
                )
                self.rows[family.name] += [
                    table_key | {c: row[c] for c in columns} for row in snapshot_rows
                ]

    def _small_families(self):
        version_stamps = [
            "",
            "2021",
            "20210101000000",
            "20210101000060",
            "20210230000000",
            "20210301t00000",
        ]
        table_names = [
            f"{family}_2020_v{stamp}"
            for family in ("x", "x_2019_vy", "_")
            for stamp in version_stamps
        ]
        for schema in ["zy", "qq", "NY", "public", "zy\n"]:
            for name in self.pick.sample(
                [*table_names, "plain", "_2020_v1", "x_20_v1"], 12
            ):
                columns = self.pick.sample(COLUMN_NAMES, self.pick.randrange(10))
                declared_types = {
                    column: self.pick.choice(OTHER_TYPES) for column in columns
                }
                self._declare(
                    schema, name, declared_types, listed=self.pick.random() < 0.9
                )

    def _details(self) -> dict:
        return {
            "update_interval": self.pick.choice([None, "DAILY", " month ly*", "never"]),
            "category": self.pick.choice(
                [None, [], [None], ["A"], ["A", None], ["B", "A"]]
            ),
            "description": self.pick.choice(
                [None, "", "Bridge, truck_bridge!", "trucks"]
            ),
        }

    def _catalog(self):
        rng = self.pick
        road_sources = [
            model.SHAPES_SOURCE,
            model.READINGS_SOURCE,
            *(f.source_name for f in model.ROAD_FAMILIES),
        ]
        for i, name in enumerate(road_sources + SOURCE_NAMES[::2]):
            source = {"id": 3 * i, "name": name, "metadata": rng.choice(METADATA_TEXTS)}
            self.rows[model.SOURCES_TABLE].append(source | self._details())
        for i in rng.sample(range(100), 25):
            descriptor = {"descriptor_id": i, "name": rng.choice([*SOURCE_NAMES, None])}
            self.rows[model.DESCRIPTORS_TABLE] += [
                descriptor | self._details()
            ] * rng.choice([1, 2])
        self.rows[model.REMOVALS_TABLE] = [
            {"source_id": i} for i in (None, 3, 3, 15, -7)
        ]

        tables = rng.sample(self.rows[model.LISTING_TABLE], 40)
        for i in range(150):
            name_template = rng.choice(
                ['"{}".{}'] * 4 + ['"{}"."{}"', '"{}".{}.more', '"{1}"', '"{}".', None]
            )
            table = rng.choice(tables)
            start, end = (
                timestamp and timestamp.date()
                for timestamp in (self._time(), self._time())
            )
            self.rows[model.VIEWS_TABLE].append(
                {
                    "id": 2 * i,
                    "source_id": rng.choice([-7, *range(0, 24, 3)]),
                    "geography_version": rng.choice([None, "01"]),
                    "data_table": name_template
                    and name_template.format(
                        table["table_schema"], table["table_name"]
                    ),
                    "start_date": start,
                    "end_date": rng.choice([start, end]),
                    "last_updated": self._time(rng.choice([2024, 2025, 2026])),
                    "statistics": rng.choice(STATISTICS),
                }
            )
        self.rows[model.VIEWS_TABLE] += [
            view | {"id": view["id"] + 1} for view in self.rows[model.VIEWS_TABLE][:30]
        ]
        for geojson_type in GEOJSON_TYPES:
            schema = {
                "geojson_type": geojson_type,
                "json_schema": json.dumps(build_geojson_schema(geojson_type), indent=1),
            }
            self.rows[model.GEOJSON_SCHEMAS_TABLE].append(schema)
        for state in [*STATES, "NY", None]:
            for county in rng.sample(TEXTS, 8):
                codes = {
                    "state_code": rng.choice(["10", "9", None]),
                    "county_code": rng.choice(["1", "01", None]),
                }
                self.rows[model.GEOGRAPHY_TABLE].append(
                    {"state": state, "county": county} | codes
                )

    def _shapes(self):
        rng = self.pick
        for shape_id in range(400):
            geojson_type = rng.choice([*GEOJSON_TYPES, "Feature", "Feature"])
            value = random_geojson(rng, geojson_type)
            text = json.dumps(corrupt_json(rng, value) if rng.random() < 0.3 else value)
            malformed_texts = [
                None,
                text[:-1],
                text + "]",
                text.replace("{", '{"k":1,"k":1,', 1),
            ]
            self.rows[model.SHAPES].append(
                {
                    "shape_id": shape_id,
                    "state": rng.choice([*STATES * 3, "qq", "NY", None]),
                    "data_year": rng.choice([*YEARS * 3, 999, 0, None]),
                    "tmc": rng.choice([*CODES, "unknown"]),
                    "geojson_type": rng.choice(
                        [geojson_type] * 15 + ["Geometry", "Circle", None]
                    ),
                    "geojson": rng.choice([text] * 30 + malformed_texts),
                }
            )

    def _readings(self):
        rng = self.pick
        for _ in range(500):
            year = rng.choice(YEARS)
            reading = {
                "tmc": rng.choice([*CODES[:4], "unknown", None]),
                "state": rng.choice([*STATES, "qq", None]),
                "measured_at": self._time(year),
                "speed": rng.choice(DOUBLES),
                "received_at": self._time(year),
            }
            self.rows[model.READINGS_TABLE] += [reading] * rng.choice([1, 1, 2])
