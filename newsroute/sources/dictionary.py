"""The section dictionary: section name to dense class code.

The dictionary is a small dimension table.  It is validated eagerly (one
aggregate) because a model and a dictionary that disagree name sections
wrongly without any error later on.  Its row count is kept with it so joins
can broadcast it only while it is provably small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsroute.workspace import same_location

DICTIONARY_SCHEMA = "section string, code int"
# Above this many entries the dictionary is joined by shuffle, not broadcast,
# and not inlined into expressions.
BROADCAST_LIMIT = 100_000
INLINE_LIMIT = 10_000

# Options that make Spark's CSV reader and writer round-trip any name:
# RFC 4180 quoting and no trimming of edge spaces.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "encoding": "UTF-8",
}


class DictionaryError(ValueError):
    """The section dictionary has a missing or repeated name or code."""


@dataclass(frozen=True)
class SectionDictionary:
    frame: DataFrame  # section string, code int
    size: int

    def join_side(self) -> DataFrame:
        """The dictionary as the build side of a join: broadcast while small."""
        return F.broadcast(self.frame) if self.size <= BROADCAST_LIMIT else self.frame

    def can_inline(self) -> bool:
        return self.size <= INLINE_LIMIT

    def name_to_code(self) -> Column:
        """A literal ``map<string,int>`` of the dictionary for use inside
        expressions (for example higher-order functions over a page's
        results).  Only for dictionaries within ``INLINE_LIMIT``."""
        if not self.can_inline():
            raise ValueError("dictionary too large to inline; use join_side()")
        rows = self.frame.select("section", "code").collect()
        if not rows:
            return F.create_map().cast("map<string,int>")
        return F.map_from_arrays(
            F.array(*[F.lit(r.section) for r in rows]),
            F.array(*[F.lit(r.code).cast("int") for r in rows]),
        )


def validate_section_codes(df: DataFrame) -> SectionDictionary:
    """Check that names and codes are present and unique; raise otherwise."""
    frame = df.select(F.col("section").cast("string"), F.col("code").cast("int"))
    stats = frame.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("section").alias("names"),
        F.count("code").alias("codes"),
        F.count_distinct("section").alias("distinct_names"),
        F.count_distinct("code").alias("distinct_codes"),
    ).first()
    n = stats["n"]
    if stats["names"] != n or stats["codes"] != n:
        raise DictionaryError("section dictionary has a null name or code")
    if stats["distinct_names"] != n:
        raise DictionaryError("section dictionary repeats a section name")
    if stats["distinct_codes"] != n:
        raise DictionaryError("section dictionary repeats a code")
    return SectionDictionary(frame, n)


def load_section_codes(spark: SparkSession, path: str) -> SectionDictionary:
    """Read a dictionary stored as Parquet (``section``, ``code``) and validate it."""
    return validate_section_codes(spark.read.parquet(path))


def read_section_codes_csv(spark: SparkSession, path: str) -> SectionDictionary:
    """Read headerless ``name,code`` lines (CRLF or LF) and validate them."""
    df = spark.read.schema(DICTIONARY_SCHEMA).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return validate_section_codes(df)


def write_section_codes(dictionary: SectionDictionary, path: str, source_path: str | None = None) -> None:
    """Replace the stored dictionary at ``path`` by ``name,code`` lines in code order.

    The dictionary is bounded and written as one ordered file, so readers see
    line k holding the k-th smallest code.  Writing onto the path the
    dictionary was read from is refused: Spark reads lazily, so an overwrite
    would delete its own input.
    """
    if source_path is not None and same_location(source_path, path):
        raise DictionaryError("refusing to overwrite the dictionary being read")
    (
        dictionary.frame.select("section", "code")
        .orderBy("code")
        .coalesce(1)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .csv(path)
    )


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a written dictionary back as ``line, section, code`` (line from 1).

    Lines are numbered by file name, then by position within the file; the
    writer produces one ordered file, so this is the written order.  The
    numbering window covers the whole dictionary, which is bounded.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("row"),
    )
    parsed = lines.select(
        "file", "row", F.from_csv("value", DICTIONARY_SCHEMA, {"quote": '"', "escape": '"'}).alias("e")
    )
    return parsed.select(
        F.row_number().over(Window.orderBy("file", "row")).cast("int").alias("line"),
        F.col("e.section").alias("section"),
        F.col("e.code").alias("code"),
    )
