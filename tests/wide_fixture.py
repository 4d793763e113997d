"""A generated claim-shaped table for tests: made-up rows with the column layout of
the claim tables (id, cat1..cat116, cont1..cont14, loss)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXCLUDED = ("cat109", "cat110", "cat112", "cat113", "cat116")


def wide_table(spark: SparkSession, rows: int = 300, with_loss: bool = True, seed: int = 7) -> DataFrame:
    base = spark.range(1, rows + 1)
    cols = [F.col("id")]
    for i in range(1, 117):
        name = f"cat{i}"
        levels = 40 if name in EXCLUDED else 2 + (i % 19)
        code = F.pmod(F.xxhash64(F.lit(seed), F.lit(i), F.col("id")), F.lit(levels))
        cols.append(F.concat(F.lit("C"), code.cast("string")).alias(name))
    for j in range(1, 15):
        u = F.pmod(F.xxhash64(F.lit(seed), F.lit(1000 + j), F.col("id")), F.lit(1_000_000)) / 1_000_000.0
        cols.append(F.round(u, 6).alias(f"cont{j}"))
    df = base.select(*cols)
    if with_loss:
        noise = F.pmod(F.xxhash64(F.lit(seed), F.lit(9999), F.col("id")), F.lit(100)) - 50
        df = df.withColumn("loss", F.lit(1000.0) + 4000.0 * F.col("cont1")
                           + F.when(F.col("cat1") == "C1", 1500.0).otherwise(0.0) + noise)
    return df
