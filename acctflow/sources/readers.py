"""Reading the raw feeds with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from acctflow.sources.schemas import SOURCE_SCHEMAS

# Values a delivered file gets for a column it leaves out entirely.
# An explicit null in a delivered column is never replaced.
COLUMN_DEFAULTS = {
    "billing_events": {"payment_status": "Paid"},
    "support_logs": {"tickets_opened": 0, "sla_met_flag": 1},
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Give the feed its fixed columns: absent ones take the source default (or null), all are cast."""
    schema = SOURCE_SCHEMAS[table]
    present = set(df.columns)
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def delivery_schema(table: str) -> StructType:
    """The feed's schema with the source defaults, for reading delivered files as a batch or a stream.

    Spark's Parquet reader gives a column's existence default to the rows of files that lack the
    column, file by file; explicit nulls stay null.
    """
    defaults = COLUMN_DEFAULTS.get(table, {})
    return StructType([
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": repr(defaults[f.name])} if f.name in defaults else None)
        for f in SOURCE_SCHEMAS[table].fields])


def without_defaults(df: DataFrame) -> DataFrame:
    """Leave the defaults behind, so that they don't follow the columns into stored tables."""
    return df.select(*[F.col(c).alias(c, metadata={}) for c in df.columns])


def read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw feed in one scan, whatever columns its files were delivered with."""
    return without_defaults(spark.read.schema(delivery_schema(table)).parquet(path))


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw feeds of a data folder, keyed by table name."""
    return {t: read_feed(spark, table_path(data_dir, t), t) for t in SOURCE_SCHEMAS}
