"""A folder of published messages that remembers which pages they came from.

Every run adds a folder of messages, and after it the list of pages it took in.  A run
counts only once that list is complete, so one that broke off is written anew, and a
page that lands late is taken up by the next run.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsroute.workspace import leave_mark, path_exists

PAGE_LIST = "page_id bigint"


class Outbox:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.runs = spark, path.rstrip("/"), 0
        while path_exists(spark, f"{self._pages(self.runs)}/_SUCCESS"):
            self.runs += 1

    def _messages(self, run: int) -> str:
        return f"{self.path}/run={run}"

    def _pages(self, run: int) -> str:
        return f"{self.path}/_pages/{run}"

    def _sent(self, run: int) -> str:
        return f"{self.path}/_sent/{run}"

    def new_pages(self, pages: DataFrame) -> DataFrame:
        """The pages that no run has taken in."""
        if not self.runs:
            return pages
        seen = self.spark.read.schema(PAGE_LIST).parquet(*map(self._pages, range(self.runs)))
        return pages.join(seen, "page_id", "left_anti")

    def add(self, messages: DataFrame, pages: DataFrame) -> None:
        """Stores the messages of a run, and then the ids of its pages."""
        messages.write.mode("overwrite").parquet(self._messages(self.runs))
        pages.select("page_id").write.mode("overwrite").parquet(self._pages(self.runs))
        self.runs += 1

    def messages(self, schema: str) -> DataFrame:
        """All messages of complete runs, with their run counted from 1."""
        if not self.runs:
            return self.spark.createDataFrame([], f"{schema}, run int")
        runs = self.spark.read.schema(f"{schema}, run int").option("basePath", self.path).parquet(*map(self._messages, range(self.runs)))
        return runs.withColumn("run", F.col("run") + 1)

    def unsent(self, schema: str) -> Iterator[DataFrame]:
        """Messages run by run that the topic has not taken; each is marked once the caller is done with it."""
        for run in range(self.runs):
            if not path_exists(self.spark, self._sent(run)):
                yield self.spark.read.schema(schema).parquet(self._messages(run))
                leave_mark(self.spark, self._sent(run))
