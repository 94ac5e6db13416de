"""Train/test splits of the labelled corpus.

The hash split decides each row from its id alone, so it is the same under
any partitioning, on any cluster, on every rerun, and all rows sharing an id
fall on one side.  The random split draws per row, as Spark's
``randomSplit`` does, and is kept for comparison with older runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
DEFAULT_SEED = 12345
DEFAULT_TRAIN_PERCENT = 80


def hash_bucket(id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<id>') (empty id if null)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def hash_side(id_col: Column, seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT) -> Column:
    return F.when(hash_bucket(id_col, seed) < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_by_hash(rows: DataFrame, seed: int = DEFAULT_SEED, train_percent: int = DEFAULT_TRAIN_PERCENT) -> DataFrame:
    """``rows`` with ``side`` 'train' or 'test' from a seeded hash of ``id``."""
    return rows.withColumn("side", hash_side(F.col("id"), seed, train_percent))


def split_at_random(rows: DataFrame, train_weight: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """``rows`` with ``side`` drawn per row with probability ``train_weight`` of 'train'.

    One uniform draw per row, so every row lands on exactly one side.
    """
    return rows.withColumn("side", F.when(F.rand(seed) < train_weight, F.lit(TRAIN)).otherwise(F.lit(TEST)))
