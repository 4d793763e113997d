"""How columns depend on each other and on the target."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.wide import long_values, not_nan
from tabreg.operators.dictionary import MODEL_LEVELS, category_dictionary, indexer_from_dictionary
from tabreg.roles import encoded_name


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, rows, correlation) for every pair of ``columns`` in their order.

    A pair counts the rows in which both are non-null and not NaN. The correlation is Pearson's, from
    running means and products of deviations: they merge between tasks and stay exact enough for large
    values that differ little. It is null without rows or if a column has one distinct value in them.
    Each row gives a small row for every pair, which is aggregated at once, before any shuffle."""
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in combinations(range(len(columns)), 2)]
    names = F.array(*map(F.lit, columns))
    values = df.select(F.array(*[not_nan(F.col(c).cast("double")) for c in columns]).alias("v"))
    both = values.select(F.explode(F.array(*pairs)).alias("pair"), "v").select("pair", F.col("v")[F.col("pair.a")].alias("x"),
                                                                              F.col("v")[F.col("pair.b")].alias("y"))
    both = both.select("pair", F.when(F.col("y").isNotNull(), F.col("x")).alias("x"), F.when(F.col("x").isNotNull(), F.col("y")).alias("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = both.groupBy("pair").agg(F.count("x").alias("rows"), r.alias("r"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                                     F.min("y").alias("y0"), F.max("y").alias("y1"))
    return found.select(names[F.col("pair.a")].alias("column_a"), names[F.col("pair.b")].alias("column_b"), "rows",
                        F.when((F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1")), F.col("r")).alias("correlation"))


def target_by_category(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """(column_name, value, rows, mean, spread, ratio) of ``target`` for each value of ``columns``, null
    included, over the rows with a usable target. ``spread`` is the population standard deviation;
    ``ratio`` is the mean divided by that of all rows, or null if that is 0."""
    rows = df.select(*columns, not_nan(F.col(target).cast("double")).alias("_y")).where("_y is not null")
    overall = rows.agg(F.avg("_y")).first()[0]
    found = long_values(rows, columns, keep=["_y"]).groupBy("column_name", "value").agg(
        F.count("_y").alias("rows"), F.avg("_y").alias("mean"), F.stddev_pop("_y").alias("spread"))
    return found.withColumn("ratio", F.col("mean") / F.lit(overall) if overall else F.lit(None).cast("double"))


def _combinations(levels: list[int]):
    """How often each two indexes of two columns meet in a batch; an index of ``levels`` is a null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1).T
            for a in range(len(levels)):
                found = []
                for b in range(a + 1, len(levels)):
                    both = (codes[a] < levels[a]) & (codes[b] < levels[b])
                    met, n = np.unique(codes[a][both] * levels[b] + codes[b][both], return_counts=True)
                    found.append((np.full(len(met), b), met // levels[b], met % levels[b], n))
                if found:
                    b, value_a, value_b, n = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(b), a), b, value_a, value_b, n)],
                                                     names=["a", "b", "value_a", "value_b", "n"])

    return run


def category_associations(df: DataFrame, columns: list[str], max_levels: int = MODEL_LEVELS) -> DataFrame:
    """(column_a, column_b, rows, association) for every pair of ``columns`` in their order.

    ``association`` is Cramer's V over the ``rows`` in which both are non-null: 0 if they are independent,
    1 if one follows from the other. It is null without rows or if a column has one value in them.
    Combinations are counted batch by batch, so what is shuffled depends on their number, not on the
    rows times the pairs. Combinations that never occur need no row of their own: their share is in the
    total, since the squared deviations over expected counts sum to rows * (sum n^2 / (n_a * n_b) - 1)."""
    dictionary = category_dictionary([df], columns).persist()
    known = {r[0] for r in dictionary.select("column_name").distinct().collect()}
    held = [c for c in columns if c in known]
    names = df.sparkSession.createDataFrame(list(combinations(columns, 2)), "column_a string, column_b string")
    if len(held) < 2:
        return names.select("*", F.lit(0).cast("long").alias("rows"), F.lit(None).cast("double").alias("association"))
    indexer = indexer_from_dictionary(dictionary, held, max_levels=max_levels)
    codes = indexer.transform(df.select(*held)).select(F.array(*[F.col(encoded_name(c)).cast("int") for c in held]).alias("codes"))
    met = (codes.mapInArrow(_combinations([len(labels) for labels in indexer.labelsArray]), "a long, b long, value_a long, value_b long, n long")
           .groupBy("a", "b", "value_a", "value_b").agg(F.sum("n").alias("n")))
    in_a, in_b = (F.sum("n").over(Window.partitionBy("a", "b", value)) for value in ("value_a", "value_b"))
    found = (met.select("*", in_a.alias("n_a"), in_b.alias("n_b")).groupBy("a", "b")
             .agg(F.sum("n").alias("rows"), F.sum(F.col("n") / F.col("n_a") * F.col("n") / F.col("n_b")).alias("s"),
                  F.least(F.countDistinct("value_a"), F.countDistinct("value_b")).alias("k")))
    name = F.array(*map(F.lit, held))
    v = F.when(F.col("k") > 1, F.sqrt(F.greatest(F.col("s") - 1, F.lit(0.0)) / (F.col("k") - 1)))
    found = found.select(name[F.col("a").cast("int")].alias("column_a"), name[F.col("b").cast("int")].alias("column_b"), "rows", v.alias("association"))
    return names.join(found, ["column_a", "column_b"], "left").select("column_a", "column_b", F.coalesce("rows", F.lit(0)).alias("rows"), "association")
