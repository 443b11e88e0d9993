"""The six warehouse tables: declared raw schemas, the conformed column names
the measures use, and a holder that loads them lazily.

Every table is read with a declared schema, so a file whose columns cannot be
read with these types fails the scan instead of producing rows. Loading only
declares the plan; Catalyst prunes the columns each measure needs and pushes
year filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "fact_crash": T.StructType(
        [
            T.StructField("crash_pk", T.LongType()),
            T.StructField("crash_year", T.IntegerType()),
            T.StructField("crash_date", T.DateType()),
            T.StructField("parish_code", T.IntegerType()),
            T.StructField("parish", T.StringType()),
            T.StructField("crash_severity_code", T.StringType()),
            T.StructField("crash_severity_cmv_code", T.StringType()),
            T.StructField("young_driver", T.BooleanType()),
            T.StructField("predicted_alcohol", T.BooleanType()),
            T.StructField("rail_road_train_involved", T.BooleanType()),
            T.StructField("crash_count", T.IntegerType()),
            T.StructField("alcohol_confirmed", T.BooleanType()),
            T.StructField("etl_load_ts", T.TimestampType()),
        ]
    ),
    "fact_person": T.StructType(
        [
            T.StructField("person_pk", T.LongType()),
            T.StructField("crash_sk", T.LongType()),
            T.StructField("vehicle_sk", T.LongType()),
            T.StructField("crash_year", T.IntegerType()),
            T.StructField("parish_code", T.IntegerType()),
            T.StructField("injury_status_code", T.StringType()),
            T.StructField("person_type_code", T.StringType()),
            T.StructField("body_type_code", T.StringType()),
            T.StructField("non_restraint_person", T.BooleanType()),
            T.StructField("etl_load_ts", T.TimestampType()),
        ]
    ),
    "fact_parish_normalized_data": T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("parish_code", T.IntegerType()),
            T.StructField("office_id", T.LongType()),
            T.StructField("licensed_drivers", T.LongType()),
            T.StructField("youth_licensed_drivers", T.LongType()),
        ]
    ),
    "ref_parish": T.StructType(
        [
            T.StructField("parish_code", T.IntegerType()),
            T.StructField("parish_description", T.StringType()),
        ]
    ),
    "fact_state_stats": T.StructType(
        [
            T.StructField("report_year", T.IntegerType()),
            T.StructField("fatality_cost", T.DecimalType(18, 2)),
            T.StructField("injury_cost", T.DecimalType(18, 2)),
            T.StructField("no_injury_cost", T.DecimalType(18, 2)),
            T.StructField("pdo_cost", T.DecimalType(18, 2)),
        ]
    ),
    "fact_resident_population": T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("parish_code", T.IntegerType()),
            T.StructField("tract_id", T.LongType()),
            T.StructField("residents", T.LongType()),
        ]
    ),
    "fact_dwi_arrest": T.StructType(
        [
            T.StructField("arrest_pk", T.LongType()),
            T.StructField("arrest_year", T.IntegerType()),
            T.StructField("parish", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("dwi_code", T.StringType()),
            T.StructField("refused_test", T.BooleanType()),
            T.StructField("etl_load_ts", T.TimestampType()),
        ]
    ),
}

# Conformed name -> raw column, per table. The measures only see these names.
CONFORMED: dict[str, tuple[str, dict[str, str]]] = {
    "crash": (
        "fact_crash",
        {
            "crash_id": "crash_pk",
            "crash_year": "crash_year",
            "parish_code": "parish_code",
            "parish_name": "parish",
            "severity_code": "crash_severity_code",
            "cmv_severity_code": "crash_severity_cmv_code",
            "young_driver": "young_driver",
            "predicted_alcohol": "predicted_alcohol",
            "train_involved": "rail_road_train_involved",
            "crash_count": "crash_count",
        },
    ),
    "person": (
        "fact_person",
        {
            "person_id": "person_pk",
            "crash_id": "crash_sk",
            "person_year": "crash_year",
            "vehicle_id": "vehicle_sk",
            "injury_code": "injury_status_code",
            "person_type_code": "person_type_code",
            "body_type_code": "body_type_code",
            "unrestrained": "non_restraint_person",
        },
    ),
    "driver_population": (
        "fact_parish_normalized_data",
        {
            "year": "year",
            "parish_code": "parish_code",
            "licensed_drivers": "licensed_drivers",
            "youth_licensed_drivers": "youth_licensed_drivers",
        },
    ),
    "parish": (
        "ref_parish",
        {"parish_code": "parish_code", "parish_name": "parish_description"},
    ),
    "unit_cost": (
        "fact_state_stats",
        {
            "year": "report_year",
            "fatality_cost": "fatality_cost",
            "injury_cost": "injury_cost",
            "no_injury_cost": "no_injury_cost",
            "vehicle_cost": "pdo_cost",
        },
    ),
    "dwi_arrest": (
        "fact_dwi_arrest",
        {"year": "arrest_year", "parish_name": "parish", "age": "age", "dwi_code": "dwi_code"},
    ),
}


def table_path(source: str, table: str) -> str:
    """Location of a raw table under a warehouse folder."""
    return f"{source.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Reads one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(source, table))


def conform(raw: DataFrame, name: str) -> DataFrame:
    """Projects a raw table onto the conformed names; values pass unchanged."""
    _, mapping = CONFORMED[name]
    return raw.select([F.col(src).alias(dst) for dst, src in mapping.items()])


@dataclass(frozen=True)
class Warehouse:
    """The six conformed input tables of one warehouse."""

    crash: DataFrame
    person: DataFrame
    driver_population: DataFrame
    parish: DataFrame
    unit_cost: DataFrame
    dwi_arrest: DataFrame


def load_warehouse(spark: SparkSession, source: str) -> Warehouse:
    """Declares scans of all six raw tables under ``source``, conformed."""
    frames = {
        name: conform(read_raw(spark, source, raw_table), name)
        for name, (raw_table, _) in CONFORMED.items()
    }
    return Warehouse(**frames)


def warehouse_from_frames(**frames: DataFrame) -> Warehouse:
    """Builds a warehouse from already conformed DataFrames (tests, other stores)."""
    return Warehouse(**frames)
