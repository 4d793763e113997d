"""Running positions within groups, computed without gathering a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a
group to a single task. Dictionaries and cumulative distributions need that
position for groups whose size grows with the data (a categorical column's
distinct values, a target's distinct values), so it is computed in parts:

1. range-partition the rows on (group, order) and sort each partition;
2. take running sums inside each partition (Arrow batches, one pass);
3. cut the lineage with a reliable checkpoint, so partition contents are fixed;
4. sum the per-partition totals of every group into offsets; that table has at
   most (partitions + groups) rows, a proven bound, so it is broadcast back.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.sources.tables import shared_dir


def _local_running(group_cols: list[str]):
    def run(batches):
        pid = TaskContext.get().partitionId()
        prev_key, prev_total = None, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            run_sum = pdf.groupby(group_cols, sort=False, dropna=False)["_w"].cumsum()
            first_key = tuple(pdf[c].iloc[0] for c in group_cols)
            if prev_key is not None and first_key == prev_key:
                same = True
                for c, v in zip(group_cols, first_key):
                    same = same & (pdf[c] == v)
                run_sum = run_sum.where(~same, run_sum + prev_total)
            pdf = pdf.assign(_local=run_sum.astype("int64"), _pid=pid)
            prev_key = tuple(pdf[c].iloc[-1] for c in group_cols)
            prev_total = int(run_sum.iloc[-1])
            yield pdf
    return run


def running_position(df: DataFrame, group_cols: list[str], order: list[Column],
                     weight: Column | None = None, out: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``weight`` (default 1 per row) over
    ``order`` within ``group_cols``. With unit weights and a total order this is
    ``row_number``; with counts as weights it is a cumulative count."""
    spark = df.sparkSession
    shared_dir(spark)
    if not group_cols:
        return running_position(df.withColumn("_g", F.lit(0)), ["_g"], order, weight, out, num_partitions).drop("_g")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc() for g in group_cols] + list(order)
    ranged = (df.withColumn("_w", (weight if weight is not None else F.lit(1)).cast("long"))
              .repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType()),
                                                  T.StructField("_pid", T.IntegerType())])
    local = ranged.mapInPandas(_local_running(group_cols), schema).checkpoint(eager=True)
    totals = local.groupBy("_pid", *group_cols).agg(F.max("_local").alias("_t"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols,
                            F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), ["_pid", *group_cols])
            .withColumn(out, F.col("_local") + F.col("_off"))
            .drop("_pid", "_local", "_off", "_w"))
