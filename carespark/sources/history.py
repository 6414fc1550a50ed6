"""Change feeds kept as plain Parquet tables that hold every version of every key.

Such a table only grows. A load appends the versions that the table does not hold yet, and readers collapse
copies and take a key's greatest version. The order of loads, a repeated load and one that stopped half-way
therefore all end in the same rows, without a log of what was loaded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stored_versions(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Every row stored at ``target``, copies included; no rows where nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_versions(rows: DataFrame, target: str, key: str, version: str) -> None:
    """Append the rows of ``rows`` whose key and version are not stored at ``target`` yet.

    Only the two columns that tell versions apart are read from the stored table. They are shuffled together
    with the new rows, which therefore move once.
    """
    held = stored_versions(rows.sparkSession, target, rows.schema).select(key, version, F.lit(True).alias("_held"))
    copies = Window.partitionBy(key, version).orderBy(F.col("_held").desc())
    (rows.withColumn("_held", F.lit(False)).unionByName(held, allowMissingColumns=True).withColumn("_copy", F.row_number().over(copies))
     .where("_copy = 1 AND NOT _held").drop("_copy", "_held").write.mode("append").parquet(target))
