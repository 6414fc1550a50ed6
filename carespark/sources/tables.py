"""Table readers.

Each reader takes the folder that holds the tables (``<root>/<name>.parquet``, a file or a
folder of part files) and applies the declared schema, so a scan never infers types and Catalyst
can push column pruning and filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    if fmt == "csv":
        return reader.option("header", "true").csv(f"{root.rstrip('/')}/{name}.csv")
    if fmt == "json":
        return reader.json(f"{root.rstrip('/')}/{name}.json")
    raise ValueError(f"unsupported format {fmt!r}")


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns, so NULL tests see every missing value."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in present})


def read_claims(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "claims")


def read_participant_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "participant_records")


def read_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "enrollments")


def read_trials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trials")


def read_payers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payers")


def read_risk_model_nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "risk_model_nodes")
