"""The prediction log: pipe-delimited ``id|text|Prediction|Label`` lines.

Every start of the scorer appends another header line, ``None`` stands for a
missing value and codes are written as doubles (``11.0``).  Reading drops the
repeated headers and turns codes into integers; text is left as logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute.functions.numbers import whole_code, whole_number
from newsroute.sources.corpus import read_delimited

LOG_HEADER = ("id", "text", "Prediction", "Label")
LOG_COLUMNS = ["id", "text", "prediction", "label"]


def is_log_header() -> F.Column:
    return F.coalesce(
        F.col("id").eqNullSafe(LOG_HEADER[0])
        & F.col("text").eqNullSafe(LOG_HEADER[1])
        & F.col("prediction").eqNullSafe(LOG_HEADER[2])
        & F.col("label").eqNullSafe(LOG_HEADER[3]),
        F.lit(False),
    )


def coerce_prediction_log(raw: DataFrame, keep_raw_prediction: bool = False) -> DataFrame:
    """Typed log rows ``id bigint, text string, prediction int, label int``.

    ``None`` and anything that is not a whole number become null in the
    numeric fields; the text field is not touched.  A log that is typed
    already, as the scorer writes it, gives the same rows.
    """
    raw = raw.select(*(F.col(name).cast("string").alias(name) for name in LOG_COLUMNS))
    cols = [
        whole_number("id").alias("id"),
        F.col("text").cast("string").alias("text"),
        whole_code("prediction").alias("prediction"),
        whole_code("label").alias("label"),
    ]
    if keep_raw_prediction:
        cols.append(F.col("prediction").alias("raw_prediction"))
    return raw.where(~is_log_header()).select(*cols)


def read_log_file(spark: SparkSession, path: str) -> DataFrame:
    """Read pipe-delimited log files (first line a header) as typed rows."""
    return coerce_prediction_log(read_delimited(spark, path, ["id", "text", "prediction", "label"]))


def write_typed_log(log: DataFrame, path: str) -> None:
    """Replace the typed log table at ``path`` as a whole (Parquet)."""
    log.select("id", "text", "prediction", "label").write.mode("overwrite").parquet(path)
