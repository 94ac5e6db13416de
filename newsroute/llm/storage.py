"""Intermediate tables in shared storage, and the choice of whole rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsroute.workspace import job_folder

ROW_KEY = "__row_key"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later stages then start from files that outlive any executor, and nothing
    before them is computed twice.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values; nulls and empty strings differ."""
    return F.xxhash64(*(F.struct(F.col(c), F.col(c).isNull()) for c in columns))


def pick_rows(docs: DataFrame, picked: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``docs`` whose key is in ``picked``, once for each of its ``copies``.

    Rows that agree in ``columns`` count as one row.
    """
    keyed = docs.withColumn(ROW_KEY, row_key(*columns)).dropDuplicates([ROW_KEY])
    copies = F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))
    picked = picked.select(F.col("row_key").alias(ROW_KEY), F.col("copies").alias("__copies"))
    return keyed.join(picked, ROW_KEY).withColumn("__copy", copies).select(*docs.columns)
