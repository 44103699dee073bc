"""Lake and catalog table definitions, snapshot dataset families, and change labels."""

from dataclasses import dataclass

LISTING_TABLE = "table_listing"
COLUMNS_TABLE = "table_columns"
SOURCES_TABLE = "catalog_sources"
VIEWS_TABLE = "catalog_views"
DESCRIPTORS_TABLE = "source_descriptors"
REMOVALS_TABLE = "source_removals"
SHAPES = "segment_shapes"
READINGS_TABLE = "travel_times"
GEOGRAPHY_TABLE = "fips_codes"
GEOJSON_SCHEMAS_TABLE = "geojson_schemas"

# DDL schema of each table. JSON is stored as strings, and timestamps have no time zone.
TABLE_SCHEMAS = {
    LISTING_TABLE: "table_schema string, table_name string, listed_at timestamp_ntz",
    COLUMNS_TABLE: """
        table_schema string, table_name string, column_name string, column_type string,
        column_not_null boolean, column_number int, is_dropped boolean""",
    SOURCES_TABLE: """
        id bigint, name string, update_interval string, category array<string>,
        description string, statistics string, metadata string""",
    VIEWS_TABLE: """
        id bigint, source_id bigint, data_type string, interval_version string,
        geography_version string, version string, source_url string, publisher string,
        data_table string, download_url string, tiles_url string, start_date date, end_date date,
        last_updated timestamp_ntz, statistics string""",
    DESCRIPTORS_TABLE: """
        descriptor_id bigint, name string, update_interval string, category array<string>,
        description string, statistics string, submitted_at timestamp_ntz""",
    REMOVALS_TABLE: "source_id bigint, requested_at timestamp_ntz",
    SHAPES: """
        shape_id bigint, state string, data_year int, tmc string, geojson_type string,
        geojson string""",
    READINGS_TABLE: """
        tmc string, state string, measured_at timestamp_ntz, travel_time_seconds double,
        speed double, received_at timestamp_ntz""",
    GEOGRAPHY_TABLE: "state string, state_code string, county_code string, county string",
    GEOJSON_SCHEMAS_TABLE: "geojson_type string, json_schema string",
    "tmc_identification": """
        table_schema string, table_name string, tmc string, road string, direction string,
        cross_street string, county string, zip string, postal_code string, start_lat double,
        start_lon double, end_lat double, end_lon double, miles double, road_order int,
        f_system int, lanes int, aadt int, truck_aadt int, download_timestamp timestamp_ntz""",
    "tmc_metadata": """
        table_schema string, table_name string, tmc string, road string, direction string,
        county string, county_code string, miles double, f_system int, aadt int,
        avg_speed double, is_urban boolean, planning_area string, planning_region string,
        bounding_box array<double>""",
}

TABLE_KEY = ["table_schema", "table_name"]
SNAPSHOT_KEY = ["state", "table_name"]
STATE_YEAR = ["state", "data_year"]

# Labels describing how a snapshot differs from the previous one.
INITIAL_VERSION = "INITIAL_VERSION"
SCHEMA_CHANGED = "SCHEMA_CHANGED"
DATA_CHANGED = "DATA_CHANGED"
UNCHANGED = "UNCHANGED"
CHANGE_LABELS = [SCHEMA_CHANGED, DATA_CHANGED]
# Key of the change label in a view's statistics JSON.
LABEL_MEMBER = "previous_version_comparison"

# Catalog source names of the two road datasets that are not delivered as snapshots.
SHAPES_SOURCE = "ROADS:SHAPES"
READINGS_SOURCE = "ROADS:TRAVEL_TIMES"


@dataclass(frozen=True)
class DatasetFamily:
    """A dataset delivered as tables named ``<state>.<name>_<year>_v<stamp>``.

    Attributes:
        name: Prefix of the snapshot table names, and the name of the table that unions their rows.
        source_name: Catalog source that the snapshots are registered under.
        publisher: Producer of the snapshots.
        url: Download URL, if any.
        ignored: Audit columns excluded from data change detection.
    """

    name: str
    source_name: str
    publisher: str
    url: str | None = None
    ignored: tuple[str, ...] = ()


IDENTIFICATION = DatasetFamily(
    name="tmc_identification",
    source_name="ROADS:TMC_IDENTIFICATION",
    publisher="UPSTREAM",
    url="https://downloads.example/roads/",
    ignored=("download_timestamp",),
)
METADATA = DatasetFamily(
    name="tmc_metadata", source_name="ROADS:TMC_METADATA", publisher="IN_HOUSE"
)
ROAD_FAMILIES = (IDENTIFICATION, METADATA)
