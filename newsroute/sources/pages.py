"""Landed search-result pages: one row per fetch, the response body as JSON text.

Pages are parsed against a declared schema (never an inferred one, which
would change with the data and cost a pass).  The page's own fields are read
first and each result is kept as its JSON text, which is then parsed by itself:
a result of an unexpected form costs no other.  Scalars are declared as strings
for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE_FIELDS = T.StructType(
    [
        T.StructField("headline", T.StringType()),
        T.StructField("trailText", T.StringType()),
        T.StructField("bodyText", T.StringType()),
        T.StructField("wordcount", T.StringType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("sectionId", T.StringType()),
        T.StructField("sectionName", T.StringType()),
        T.StructField("webPublicationDate", T.StringType()),
        T.StructField("webTitle", T.StringType()),
        T.StructField("fields", ARTICLE_FIELDS),
    ]
)

#: What jobs on sections and publication times alone read of a result.
HEAD_SCHEMA = T.StructType([f for f in RESULT_SCHEMA if f.name in ("sectionName", "webPublicationDate")])

PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField("status", T.StringType()),
                    T.StructField("total", T.StringType()),
                    T.StructField("startIndex", T.StringType()),
                    T.StructField("pageSize", T.StringType()),
                    T.StructField("currentPage", T.StringType()),
                    T.StructField("orderBy", T.StringType()),
                    T.StructField("results", T.ArrayType(T.StringType())),
                ]
            ),
        )
    ]
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
STATUS_OK = "ok"


#: The parser stops at the end of a first object.  A payload is therefore parsed as a
#: field of a larger object, whose last field is only reached if nothing else follows.
ENVELOPE_SCHEMA = T.StructType([T.StructField("page", PAGE_SCHEMA), T.StructField("end", T.StringType())])


def enveloped(payload: Column) -> Column:
    """The parsed page and an ``end`` that is null unless the payload is one JSON value."""
    return F.from_json(F.concat(F.lit('{"page":'), payload, F.lit(',"end":"."}')), ENVELOPE_SCHEMA, JSON_OPTIONS)


def once(value: Column) -> Column:
    """``value`` as a generator of one row.  Spark copies an expression into every
    filter and projection above it, but never moves them below a generator."""
    return F.explode(F.array(value))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``response``, ``parsed``, ``status`` and ``results`` (array length) to pages."""
    others = [c for c in pages.columns if c != "payload"]
    parsed = pages.select(*others, once(enveloped(F.col("payload"))).alias("whole"))
    parsed = parsed.select(*others, F.when(F.col("whole.end").isNotNull(), F.col("whole.page.response")).alias("response"))
    return parsed.select(
        *others,
        F.col("response"),
        F.col("response").isNotNull().alias("parsed"),
        F.col("response.status").alias("status"),
        F.when(F.col("response.results").isNotNull(), F.size("response.results")).cast("int").alias("results"),
    )


def result_of(text: Column, schema: T.StructType = RESULT_SCHEMA) -> Column:
    """One parsed search result; all fields are null if it is not an object."""
    return F.from_json(text, schema, JSON_OPTIONS)


def usable(parsed_pages: DataFrame) -> Column:
    """Pages whose response says ``ok`` and holds a results array."""
    return F.coalesce(
        (F.col("status") == STATUS_OK) & F.col("response.results").isNotNull(), F.lit(False)
    )


def read_page_files(spark: SparkSession, path: str, streaming: bool = False, max_files: int = 10_000) -> DataFrame:
    """Read raw page bodies saved one JSON document per file.

    Each file becomes one landed page row whose ``payload`` is the file's text.
    ``page_id`` and ``fetched_at`` (microseconds since 1970) are taken from a path
    like ``page_id=7/fetched_at=1767600000000000/body.json``; without them they are a
    stable hash of the path and the time the file was written.  A stream takes at most
    ``max_files`` files at a time.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", str(max_files)) if streaming else spark.read
    raw = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(path)
    file = F.col("_metadata.file_path")

    def named(name: str) -> Column:
        return F.regexp_extract(file, rf"/{name}=(-?\d+)/", 1).try_cast("bigint")

    return raw.select(
        F.coalesce(named("page_id"), F.xxhash64(file)).alias("page_id"),
        F.lit(None).cast("date").alias("from_date"),
        F.lit(None).cast("date").alias("to_date"),
        F.lit(None).cast("int").alias("page_no"),
        F.coalesce(F.timestamp_micros(named("fetched_at")), F.col("_metadata.file_modification_time")).alias("fetched_at"),
        F.col("value").alias("payload"),
    )
