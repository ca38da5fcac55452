"""What the corpus jobs need from the cluster: shared tables and this package on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daylog.session import new_work_dir, ship_package

__all__ = ["ship_package", "stored"]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet to a fresh folder under `spark.checkpoint.dir`, and read back.

    This cuts lineage: if an executor is lost, later steps read the table again
    instead of recomputing what led to it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
