"""State and county code lookups. Ties resolve to the smallest string, so all jobs agree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lower, trim

from milepost.functions.names import is_state
from milepost.operators.joins import join_lookup


def get_state_codes(geography: DataFrame) -> DataFrame:
    """Return each state's catalog code and whether the lookup has multiple codes for it."""
    return geography.groupBy("state").agg(
        F.min("state_code").alias("geography_version"),
        expr("min(state_code) != max(state_code) AS has_several_codes"),
    )


def attach_geography(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Left join ``get_state_codes`` onto snapshots or their rows; null if the state has no code."""
    codes = get_state_codes(
        geography.filter(is_state(col("state")))
    )  # at most 676 states
    return df.join(broadcast(codes), "state", "left")


def attach_counties(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Add ``county_code`` by joining on the state and the trimmed, lowercased ``county``."""
    join_keys = ["state", "county_key"]
    normalized_county = lower(trim("county"))
    counties = geography.withColumn("county_key", normalized_county).groupBy(*join_keys)
    codes = counties.agg(F.min("county_code").alias("county_code"))
    joined = join_lookup(
        df.withColumn("county_key", normalized_county),
        codes,
        join_keys,
        "left",
        costly=True,
    )
    return joined.drop("county_key")
