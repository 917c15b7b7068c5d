"""Reading the input tables with their declared schemas.

Columns are bound by name and cast to the declared type, so a file with its
columns in another order still reads correctly, a missing column fails at
analysis time and a value that does not cast fails the job (ANSI casts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachcast import schemas


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the input tables in folder `root`, as `<name>.parquet`."""
    schema = schemas.TABLES[name]
    return bind_schema(spark.read.parquet(table_path(root, name)), schema)


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
