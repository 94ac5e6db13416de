"""Streaming sources: the message topic and folders of landed tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Spark settings naming the broker, the topic and where a new reader starts.
CONF_BROKERS = "spark.newsroute.topic.brokers"
CONF_TOPIC = "spark.newsroute.topic.name"
CONF_STARTING_OFFSETS = "spark.newsroute.topic.startingOffsets"
DEFAULT_TOPIC = "news-articles"


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``kind='kafka'`` subscribes to ``topic`` on ``brokers`` (needs the
    spark-sql-kafka connector on the classpath).  Any other ``kind`` is a file
    format: records are read from files under ``path`` (optionally only
    names matching ``file_filter``) holding the topic columns.
    """

    kind: str = "kafka"
    topic: str = DEFAULT_TOPIC
    brokers: str | None = None
    starting_offsets: str = "earliest"
    path: str | None = None
    file_filter: str | None = None
    options: dict = field(default_factory=dict)


def topic_from_conf(spark: SparkSession, fallback: TopicSource) -> TopicSource:
    """A Kafka source when the session names brokers, else ``fallback``."""
    brokers = spark.conf.get(CONF_BROKERS, None)
    if not brokers:
        return fallback
    return TopicSource(
        kind="kafka",
        topic=spark.conf.get(CONF_TOPIC, DEFAULT_TOPIC),
        brokers=brokers,
        starting_offsets=spark.conf.get(CONF_STARTING_OFFSETS, "earliest"),
    )


def landed_table(spark: SparkSession, folder: str, name: str) -> TopicSource:
    """Topic records kept as ``<folder>/<name>.parquet``, one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return TopicSource(kind="parquet", path=path)
    return TopicSource(kind="parquet", path=folder, file_filter=f"{name}.parquet")


def open_topic(
    spark: SparkSession, source: TopicSource, max_records: int | None = None, max_files: int | None = None
) -> DataFrame:
    """A streaming DataFrame of topic records.

    ``max_records`` bounds the records per micro-batch: Kafka admits that
    many offsets; a file source admits one file per batch, so its files must
    hold at most that many records (``land_topic`` writes them that way).
    ``max_files`` admits more files to each batch.
    """
    if source.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.brokers)
            .option("subscribe", source.topic)
            .option("startingOffsets", source.starting_offsets)
            .options(**source.options)
        )
        if max_records:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records))
        return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(source.kind).options(**source.options)
    if source.file_filter:
        reader = reader.option("pathGlobFilter", source.file_filter)
    if max_records or max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files or 1))
    return reader.load(source.path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def open_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet data of table ``name`` kept as ``<folder>/<name>.parquet``,
    which may be one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def publish(messages: DataFrame, source: TopicSource, path: str | None = None) -> None:
    """Send ``key, value`` rows to the topic: Kafka when ``source`` is Kafka,
    else append them as files of the topic's file format under ``path``.

    Nothing is written for an empty selection.  Spark's Kafka writer is
    at-least-once; the file writer commits whole jobs.
    """
    if messages.isEmpty():
        return
    if source.kind == "kafka":
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", source.brokers)
            .option("topic", source.topic)
            .options(**source.options)
            .save()
        )
        return
    messages.write.mode("append").format(source.kind).save(path or source.path)
