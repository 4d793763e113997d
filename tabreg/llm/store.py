"""Tables written between steps, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabreg.sources.tables import run_dir


#: Spark otherwise keeps the shuffle files of finished steps until the driver happens to collect garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Later steps start from the files, so a lost executor never makes Spark repeat the
    work before them, and each row is settled once even if it came from a shuffle. The
    shuffle files of this step are freed at its end."""
    spark, path = df.sparkSession, f"{run_dir(df.sparkSession, name)}/rows"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
