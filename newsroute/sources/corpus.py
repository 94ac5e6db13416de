"""The labelled corpus: pipe-delimited ``id|text|label`` with a header line.

Files collected over several runs repeat the header line inside the data and
hold junk ids and labels.  Reading keeps every other row (repeats included)
and nulls values that are not numbers; training then decides what it can use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute.functions.numbers import finite_number, whole_number

HEADER = ("id", "text", "label")

# Delimited files are written as one text column per line through Spark's CSV
# writer, which adds one header line per file; quoting, escaping and the
# trimming of edge spaces are all off, so text goes out byte for byte.
LINE_WRITE_OPTIONS = {
    "header": "true",
    # One column per line, so the field separator never appears in a value;
    # the line feed is chosen because writable rows never hold one.
    "sep": "\n",
    "quote": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_delimited(df: DataFrame, columns: list[str], path: str, sep: str = "|") -> None:
    """Write ``columns`` joined by ``sep``, one line per row, header first in each file."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias(sep.join(columns))
    df.select(line).write.mode("overwrite").options(**LINE_WRITE_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = "|") -> DataFrame:
    """Read delimited lines as string columns, splitting on every ``sep``.

    Read as plain text (not CSV) so that an empty field stays an empty
    string and spaces are kept; header lines come back as data and are
    removed by the caller.  Fields beyond ``columns`` are ignored.
    """
    import re

    parts = F.split(F.col("value"), re.escape(sep), -1)
    return spark.read.text(path).select(*[F.get(parts, i).alias(c) for i, c in enumerate(columns)])


REJECT_NULL_FIELD = "null_field"
REJECT_DELIMITER_IN_TEXT = "delimiter_in_text"


def is_header(id_col: str = "id", text_col: str = "text", label_col: str = "label") -> F.Column:
    """True for a repeated header row ``id|text|label`` read as data."""
    return F.coalesce(
        F.col(id_col).eqNullSafe(HEADER[0])
        & F.col(text_col).eqNullSafe(HEADER[1])
        & F.col(label_col).eqNullSafe(HEADER[2]),
        F.lit(False),
    )


def coerce_training_rows(raw: DataFrame) -> DataFrame:
    """Typed corpus rows ``id bigint, text string, label double``.

    Repeated header rows are dropped; ids must be plain whole numbers and
    labels finite numbers, else they become null.  Text is unchanged.
    """
    return raw.where(~is_header()).select(
        whole_number("id").alias("id"),
        F.col("text").cast("string").alias("text"),
        finite_number("label").alias("label"),
    )


def read_corpus_file(spark: SparkSession, path: str) -> DataFrame:
    """Read pipe-delimited corpus files (header line first) as typed rows."""
    return coerce_training_rows(read_delimited(spark, path, list(HEADER)))


def writable_rows(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into those a delimited file can hold and rejects.

    A row is writable when id, text and label are present and the text holds
    no pipe, carriage return or line feed.  Rejects carry a ``reason``.
    """
    reason = (
        F.when(F.col("id").isNull() | F.col("text").isNull() | F.col("label").isNull(), F.lit(REJECT_NULL_FIELD))
        .when(F.col("text").rlike("[|\r\n]"), F.lit(REJECT_DELIMITER_IN_TEXT))
    )
    tagged = corpus.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def format_label(label: F.Column) -> F.Column:
    """A label as a decimal number: whole values as ``4.0``, others as Spark prints doubles."""
    return label.cast("double").cast("string")


def write_corpus(corpus: DataFrame, path: str, rejects_path: str | None = None) -> DataFrame:
    """Write typed rows as ``id|text|label`` files, each with one header line.

    Rows that can not be written faithfully are written to ``rejects_path``
    (Parquet, with a reason) instead.  Returns the rejected rows.
    """
    good, bad = writable_rows(corpus)
    typed = good.select("id", "text", format_label(F.col("label")).alias("label"))
    write_delimited(typed, list(HEADER), path)
    if rejects_path is not None:
        bad.write.mode("overwrite").parquet(rejects_path)
    return bad
