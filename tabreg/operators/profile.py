"""Profiles of wide tables: counts, string and continuous statistics, label summary,
approximate sketches and category frequencies.

Statistics of many columns are computed in one aggregation pass per table
(``per_column_stats``); per-value work goes through the (column, value) long
layout, partially aggregated on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.ordering import running_position
from tabreg.functions.wide import long_values, not_nan, per_column_stats, value_counts


def table_column_names(spark: SparkSession, columns: list[str], name_col: str = "col_name") -> DataFrame:
    """A one-column table of column names (schema-sized)."""
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], f"{name_col} string, _ord int")


def string_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per string column: max_length, unique (distinct non-null values, '' included),
    is_empty, is_null, col_name. An empty table still gives one row per column,
    (null, 0, 0, 0, name)."""
    counts = value_counts(df, columns)
    per_col = counts.groupBy("column_name").agg(
        F.max(F.length("value")).cast("int").alias("max_length"),
        F.count("value").alias("unique"),
        F.sum(F.when(F.col("value") == "", F.col("rows")).otherwise(0)).alias("is_empty"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("is_null"),
    )
    names = table_column_names(df.sparkSession, columns)
    return (names.join(F.broadcast(per_col), names.col_name == per_col.column_name, "left")
            .select("max_length",
                    F.coalesce("unique", F.lit(0)).alias("unique"),
                    F.coalesce("is_empty", F.lit(0)).cast("long").alias("is_empty"),
                    F.coalesce("is_null", F.lit(0)).cast("long").alias("is_null"),
                    "col_name"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: nulls, NaN (floating columns), empty strings and blank strings
    (non-empty, white space only). Values are compared in their string form, where
    a floating NaN reads 'NaN'."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    doubles = [c for c, t in types.items() if t in ("double", "float")]
    strings = [c for c, t in types.items() if t == "string"]
    name = F.col("column_name")

    def stats(v):
        return {
            "nulls": F.count_if(v.isNull()),
            "nans": F.count_if(name.isin(doubles) & (v == "NaN")),
            "empties": F.count_if(name.isin(strings) & (v == "")),
            "blanks": F.count_if(name.isin(strings) & (v != "") & v.rlike(r"^\s+$")),
        }

    out = per_column_stats(df, df.columns, stats, cast="string",
                           zero_if_empty=("nulls", "nans", "empties", "blanks"))
    return out.select(F.lit(table_name).alias("table_name"), "*")


def continuous_profile(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Per continuous column: values (non-null, non-NaN), nulls, nans, min, max,
    mean and population standard deviation over the usable values."""
    def stats(v):
        u = not_nan(v)
        return {
            "values": F.count(u), "nulls": F.count_if(v.isNull()), "nans": F.count_if(F.isnan(v)),
            "min_value": F.min(u), "max_value": F.max(u), "mean_value": F.avg(u),
            "stddev_pop": F.stddev_pop(u),
        }

    out = per_column_stats(df, columns, stats, cast="double", zero_if_empty=("values", "nulls", "nans"))
    return out.select(F.lit(table_name).alias("table_name"), "*")


def label_profile(df: DataFrame, label: str) -> DataFrame:
    """rows, null/zero/negative counts, range, mean, spread and the lower median of
    the target. The median comes from a cumulative count over the distinct target
    values, computed without sending all values to one task."""
    y = F.col(label)
    summary = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y.isNull()).alias("null_loss"),
        F.count_if(y == 0).alias("zero_loss"), F.count_if(y < 0).alias("negative_loss"),
        F.min(y).alias("min_loss"), F.max(y).alias("max_loss"), F.avg(y).alias("mean_loss"),
        F.stddev_pop(y).alias("stddev_pop_loss"), F.count(y).alias("_n"),
    )
    n = df.where(y.isNotNull()).count()
    dist = df.where(y.isNotNull()).groupBy(y.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    cum = running_position(dist, [], [F.col("v").asc()], weight=F.col("c"), out="cum")
    median = cum.where(F.col("cum") * 2 >= F.lit(n)).agg(F.min("v")).first()[0]
    return summary.drop("_n").withColumn("median_loss", F.lit(median).cast("double"))


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass."""
    return per_column_stats(df, columns, lambda v: {"approx_distinct": F.approx_count_distinct(v, rsd)},
                            name_col="column_name", zero_if_empty=("approx_distinct",))


def approx_quantiles(df: DataFrame, columns: list[str], probabilities: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, rank error about n/accuracy)
    of every column, nulls and NaN ignored: (col_name, probability, value)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = per_column_stats(df, columns, lambda v: {"q": F.percentile_approx(not_nan(v), probs, accuracy)},
                            cast="double")
    return wide.select("col_name", F.posexplode("q").alias("_i", "value")).select(
        "col_name", F.element_at(probs, F.col("_i") + 1).alias("probability"), "value")


def exact_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-null values per column (strings compared exactly)."""
    return (value_counts(df, columns).where(F.col("value").isNotNull())
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))


def dominant_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: the most frequent non-null value (ties by code-point order), its
    row count and its share of all rows, nulls in the denominator."""
    counts = value_counts(df, columns)
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("rows")).alias("neg"), F.col("value"))))
    return (counts.groupBy("column_name").agg(best.alias("b"), F.sum("rows").alias("all_rows"))
            .select("column_name", F.col("b.value").alias("top_value"),
                    (-F.col("b.neg")).alias("top_rows"),
                    (-F.col("b.neg") / F.col("all_rows")).alias("share")))


def paired_value_counts(left: DataFrame, right: DataFrame, columns: list[str],
                        left_name: str, right_name: str) -> DataFrame:
    """(column_name, value, <left_name>, <right_name>) row counts of every value of
    either table, null as a value. One shuffle: both long layouts are stacked with
    a side flag and grouped once."""
    both = (long_values(left, columns).withColumn("_side", F.lit(0))
            .unionByName(long_values(right, columns).withColumn("_side", F.lit(1))))
    return both.groupBy("column_name", "value").agg(
        F.count_if(F.col("_side") == 0).alias(left_name),
        F.count_if(F.col("_side") == 1).alias(right_name))


def text_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values whose canonical form (trimmed of white space, upper case) is shared by
    another distinct value of the same column, with their row counts."""
    from pyspark.sql import Window

    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    canon = F.upper(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""))
    with_canon = counts.withColumn("canonical", canon)
    # A canonical group holds the spelling variants of one code, a handful of rows.
    w = Window.partitionBy("column_name", "canonical")
    return (with_canon.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
            .select("column_name", "value", "canonical", "rows"))
