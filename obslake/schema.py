"""The weather observation data model.

One nested ``StructType`` describes a provider reply (``location`` and
``current`` with ``condition`` and ``air_quality`` inside).  Everything else
is derived from it: the 47 flat reply columns, the 48 table columns (the flat
columns plus the collection ``timestamp``), the table DDL and the column list
that the question prompt shows.
"""

from __future__ import annotations

from pyspark.sql import types as T

D, S, I, L = T.DoubleType(), T.StringType(), T.IntegerType(), T.LongType()


def _struct(fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Provider reply, in the order that flattening produces the table columns.
REPLY_SCHEMA = _struct([
    ("location", _struct([
        ("name", S), ("region", S), ("country", S), ("lat", D), ("lon", D), ("tz_id", S),
        ("localtime_epoch", L), ("localtime", S),
    ])),
    ("current", _struct([
        ("last_updated_epoch", L), ("last_updated", S), ("temp_c", D), ("temp_f", D), ("is_day", I),
        ("condition", _struct([("text", S), ("icon", S), ("code", I)])),
        ("wind_mph", D), ("wind_kph", D), ("wind_degree", I), ("wind_dir", S),
        ("pressure_mb", D), ("pressure_in", D), ("precip_mm", D), ("precip_in", D),
        ("humidity", I), ("cloud", I),
        ("feelslike_c", D), ("feelslike_f", D), ("windchill_c", D), ("windchill_f", D),
        ("heatindex_c", D), ("heatindex_f", D), ("dewpoint_c", D), ("dewpoint_f", D),
        ("vis_km", D), ("vis_miles", D), ("uv", D), ("gust_mph", D), ("gust_kph", D),
        ("air_quality", _struct([
            ("co", D), ("no2", D), ("o3", D), ("so2", D), ("pm2_5", D), ("pm10", D),
            ("us_epa_index", I), ("gb_defra_index", I),
        ])),
    ])),
])


def flat_fields(schema: T.StructType, prefix: str = "", sep: str = "_") -> list[T.StructField]:
    """Leaf fields of a nested struct, named by their path joined with ``sep``.

    Only structs recurse; an empty parent name adds no separator.
    """
    out: list[T.StructField] = []
    for field in schema.fields:
        name = f"{prefix}{sep}{field.name}" if prefix else field.name
        if isinstance(field.dataType, T.StructType):
            out.extend(flat_fields(field.dataType, name, sep))
        else:
            out.append(T.StructField(name, field.dataType, True))
    return out


# The 47 typed columns of a flattened reply, in table order.
READING_SCHEMA = T.StructType(flat_fields(REPLY_SCHEMA))
READING_COLUMNS = READING_SCHEMA.fieldNames()

# The stored table: the 47 reading columns plus the collection time as text.
TABLE_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField("timestamp", S, True)])
TABLE_COLUMNS = TABLE_SCHEMA.fieldNames()

# Columns that identify a place.  Names repeat across regions, so all three count.
PLACE = ["location_name", "location_region", "location_country"]
READING_TIME = "current_last_updated_epoch"
POLL_TIME = "location_localtime_epoch"

POLLUTANTS = [
    "current_air_quality_co", "current_air_quality_no2", "current_air_quality_o3",
    "current_air_quality_so2", "current_air_quality_pm2_5", "current_air_quality_pm10",
]

# Envelope of a message-topic record, as the Kafka source presents it.
ENVELOPE_SCHEMA = _struct([
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", T.TimestampType()), ("timestampType", I),
])

DEFAULT_TOPIC = "weather"
DEFAULT_TABLE = "weather"


def table_ddl(name: str, provider: str = "parquet", schema: T.StructType = TABLE_SCHEMA,
              extra: str = "") -> str:
    """``CREATE TABLE IF NOT EXISTS`` text for the table, built from the schema."""
    return f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}{extra}) USING {provider}"
