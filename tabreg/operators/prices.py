"""A price table keyed by claim id, merged in place of earlier prices.

Each merge writes a complete new version of the table into its own folder, numbered upwards.
Readers take the newest version that was written to its end, and nothing is ever replaced, so
a merge that stops midway leaves the previous version in force. Merging the same predictions
twice gives the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.sources.tables import names_in

SCHEMA = "id bigint, loss double, settled boolean"


def _versions(spark: SparkSession, table: str) -> tuple[list[str], int]:
    """Complete versions in order, and the highest number that a merge has begun."""
    begun = [n for n in names_in(spark, table) if n.startswith("v-")]
    return [n for n in begun if "_SUCCESS" in names_in(spark, f"{table}/{n}")], max((int(n.split("-")[1]) for n in begun), default=0)


def read_prices(spark: SparkSession, table: str) -> DataFrame:
    """The newest prices; no rows before the first merge."""
    complete, last = _versions(spark, table)
    if complete:
        return spark.read.schema(SCHEMA).parquet(f"{table}/{complete[-1]}")
    if last > 1:
        raise RuntimeError(f"{table} has had {last} merges but holds no complete version")
    return spark.createDataFrame([], SCHEMA)


def merge_prices(spark: SparkSession, table: str, predictions: DataFrame, settled_keys: DataFrame,
                 key: str = "id") -> None:
    """Replace the rows of the ids in ``predictions`` (key, loss), one row per id
    (repeated claims share their price), flag ids found in ``settled_keys``, and
    keep every other id's row unchanged."""
    new = predictions.groupBy(key).agg(F.max("loss").alias("loss"))
    settled = settled_keys.select(key).distinct().withColumn("settled", F.lit(True))
    new = (new.join(settled, key, "left")
           .select(key, "loss", F.coalesce(F.col("settled"), F.lit(False)).alias("settled")))
    old = read_prices(spark, table)
    merged = old.join(new.select(key), key, "left_anti").unionByName(new)
    complete, last = _versions(spark, table)
    number = last + 1 if complete else 1
    merged.write.parquet(f"{table}/v-{number:012d}-{uuid.uuid4().hex}")
