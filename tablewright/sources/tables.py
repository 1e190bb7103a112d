"""Input tables and their declared schemas.

Every job reads its inputs through :func:`read_table`, which applies the declared schema instead of
trusting whatever a file claims, so a changed upstream type fails at the scan rather than deep inside
a job. Paths come from the caller; a data folder holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _columns(spec: str) -> StructType:
    """A schema from 'name type, name type, ...' with the simple types above; all fields nullable."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "property_sales": _columns(
        "unique_id bigint, parcel_id string, land_use string, property_address string, sale_date string, "
        "sale_price bigint, legal_reference string, sold_as_vacant string, owner_name string, "
        "owner_address string, acreage double, total_value bigint, year_built int, bedrooms int, "
        "full_bath int, half_bath int"
    ),
    "assessor_sales": _columns(
        "property_id bigint, prop_type string, address string, district string, nbhd string, style string, "
        "extwall string, stories double, year_built int, rooms int, finished_sqft string, units int, "
        "bdrms int, fbath int, hbath int, lotsize string, sale_date string, sale_price string"
    ),
    "assessor_overrides": _columns(
        "fix_id int, action string, target_column string, match_address string, match_property_id bigint, "
        "new_value double"
    ),
    "daily_cases": _columns(
        "iso_code string, continent string, location string, date string, population bigint, "
        "total_cases bigint, new_cases bigint, total_deaths bigint, new_deaths bigint, loaded_at timestamp_ntz"
    ),
    "daily_doses": _columns(
        "iso_code string, continent string, location string, date string, new_vaccinations bigint, "
        "total_vaccinations bigint, people_vaccinated bigint, loaded_at timestamp_ntz"
    ),
    "passenger_train": _columns(
        "passenger_id bigint, survived int, pclass int, name string, sex string, age double, sibsp int, "
        "parch int, ticket string, fare double, cabin string, embarked string"
    ),
    "passenger_test": _columns(
        "passenger_id bigint, pclass int, name string, sex string, age double, sibsp int, parch int, "
        "ticket string, fare double, cabin string, embarked string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
