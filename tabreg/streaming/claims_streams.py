"""Structured Streaming jobs over arriving claim files.

Each job reads a folder of Parquet files as a stream with a declared schema, keeps
its progress in a checkpoint folder and drains what has arrived with an
``availableNow`` trigger; started again with the same checkpoint it resumes where
it stopped, so rows are neither lost nor repeated.

- ``ingest_quality``: route each arriving labeled claim to its outcome ('clean' or
  the first reason it is unusable), appended to one table partitioned by outcome
  through the exactly-once file sink.
- ``category_counts``: running counts of every categorical value, kept in the
  state store and written whole to a new folder after each micro-batch.
- ``score_stream``: price arriving open claims with a fitted pipeline, appended
  through the file sink.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.wide import first_problem
from tabreg.operators.models import predict
from tabreg.roles import ColumnRoles
from tabreg.sources.tables import names_in


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def outcome_column(df: DataFrame, roles: ColumnRoles) -> F.Column:
    """'null_label', else 'null_feature', else 'nan_feature', else 'clean'."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    return F.coalesce(F.when(F.col(roles.label).isNull(), F.lit("null_label")),
                      first_problem(roles.features, doubles), F.lit("clean"))


def ingest_quality(stream: DataFrame, roles: ColumnRoles, out_path: str, checkpoint: str) -> None:
    """Append every arriving row under its outcome; returns once drained."""
    routed = stream.withColumn("outcome", outcome_column(stream, roles))
    query = (routed.writeStream.format("parquet").partitionBy("outcome")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))
    query.awaitTermination()


def category_counts(stream: DataFrame, columns: list[str], out_path: str, checkpoint: str) -> None:
    """Keep (column_name, value, rows) counts over all arrivals in the state store
    and write them to a new folder in ``out_path`` after each micro-batch; returns once drained.
    Nothing is replaced, so a stopped write leaves the earlier counts in force."""
    counts = (stream.select(*columns).unpivot([], columns, "column_name", "value")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_path}/batch-{batch_id:012d}-{uuid.uuid4().hex}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete counts that ``category_counts`` has written; no rows before the first."""
    complete = [n for n in names_in(spark, out_path) if "_SUCCESS" in names_in(spark, f"{out_path}/{n}")]
    schema = "column_name string, value string, rows bigint"
    return spark.read.schema(schema).parquet(f"{out_path}/{complete[-1]}") if complete else spark.createDataFrame([], schema)


def score_stream(stream: DataFrame, model: PipelineModel, roles: ColumnRoles, out_path: str,
                 checkpoint: str) -> None:
    """Append (key, loss) for every arriving open claim; unscorable rows get null."""
    scored = predict(model, stream, roles, strict=True, output="loss").select(roles.key, "loss")
    query = (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out_path))
    query.awaitTermination()
