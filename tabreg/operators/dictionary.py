"""Category dictionaries and encoding.

A dictionary numbers each column's distinct non-null values from 0, most frequent
first, ties by ascending code-point order; strings compare exactly. It is built as
a table: counts from the (column, value) long layout, partially aggregated on the
map side, then a distributed running position for the index.

For model pipelines the dictionary becomes one multi-column ``StringIndexerModel``
(JVM-side lookups, nominal metadata for trees). Its labels live on the driver,
so the number of a column's entries is checked first and an oversized column is named.
Whole tables are encoded by a join with the dictionary instead, which has no such bound.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.util import Identifiable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.ordering import running_position
from tabreg.functions.wide import long_values
from tabreg.roles import encoded_name
from tabreg.sources.tables import shared_dir

#: Most entries of one column that a model's encoder may hold; a caller can raise it.
MODEL_LEVELS = 100_000


def category_counts(tables: list[DataFrame], columns: list[str]) -> DataFrame:
    """(column_name, value, frequency) over all rows of all tables, nulls ignored."""
    longs = [long_values(t, columns) for t in tables]
    stacked = longs[0]
    for extra in longs[1:]:
        stacked = stacked.unionByName(extra)
    return (stacked.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))


def category_dictionary(tables: list[DataFrame], columns: list[str]) -> DataFrame:
    """(column_name, value, frequency, idx): idx from 0 by descending frequency, ties
    by ascending value, no gaps.

    The counts hold one row per distinct (column, value), far fewer than the input
    rows; they are written once to the shared folder, so the group size check, the
    ranking and every later read of the dictionary skip the wide scan."""
    counts = category_counts(tables, columns)
    shared_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    ranked = running_position(counts, ["column_name"], [F.col("frequency").desc(), F.col("value").asc()],
                              out="_pos")
    return ranked.select("column_name", "value", "frequency", (F.col("_pos") - 1).cast("int").alias("idx"))


def dictionary_labels(dictionary: DataFrame, columns: list[str], max_levels: int = MODEL_LEVELS) -> list[list[str]]:
    """Label arrays in index order, one per column, for a ``StringIndexerModel``. Columns with
    more than ``max_levels`` entries are named before any label is read."""
    wanted = dictionary.where(F.col("column_name").isin(columns))
    sizes = wanted.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    too_big = [r["column_name"] for r in sizes.where(F.col("n") > max_levels).collect()]
    if too_big:
        raise ValueError(f"categorical features with more than {max_levels} values: {too_big}")
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for r in wanted.orderBy("column_name", "idx").select("column_name", "value").toLocalIterator():
        labels[r["column_name"]].append(r["value"])
    return list(labels.values())


def indexer_from_dictionary(dictionary: DataFrame, columns: list[str],
                            handle_invalid: str = "keep", max_levels: int = MODEL_LEVELS) -> StringIndexerModel:
    """A fitted indexer mapping each column to ``idx_<column>`` (double). With
    ``keep``, nulls and unseen values take index = number of entries."""
    labels = dictionary_labels(dictionary, columns, max_levels)
    empty = [c for c, lab in zip(columns, labels) if not lab]
    if empty:
        raise ValueError(f"no dictionary entries for columns {empty}")
    return indexer_from_labels(dictionary.sparkSession, labels, columns, handle_invalid)


def indexer_from_labels(spark, labels: list[list[str]], columns: list[str],
                        handle_invalid: str = "keep") -> StringIndexerModel:
    """Build the model from one label list per column.

    ``StringIndexerModel.from_arrays_of_labels`` pads all lists to the longest,
    which moves the extra index and the nominal metadata of shorter columns; the
    label lists are therefore handed to the JVM as a jagged array."""
    gateway, jvm = spark.sparkContext._gateway, spark._jvm
    outer = gateway.new_array(jvm.java.lang.String, len(labels), 0)
    for i, lab in enumerate(labels):
        inner = gateway.new_array(jvm.java.lang.String, len(lab))
        for j, v in enumerate(lab):
            inner[j] = v
        outer[i] = inner
    java_model = jvm.org.apache.spark.ml.feature.StringIndexerModel(
        Identifiable._randomUID.__func__(StringIndexerModel), outer)
    model = StringIndexerModel(java_model)
    model._transfer_params_from_java()
    return (model.setInputCols(list(columns)).setOutputCols([encoded_name(c) for c in columns])
            .setHandleInvalid(handle_invalid))


def feature_assembler(feature_columns: list[str], handle_invalid: str = "keep") -> VectorAssembler:
    """Packs the encoded features in order into ``features``. ``keep`` turns a
    missing continuous value into NaN instead of failing; such rows are scored null."""
    return VectorAssembler(inputCols=feature_columns, outputCol="features", handleInvalid=handle_invalid)


def encode_long(df: DataFrame, dictionary: DataFrame, columns: list[str], key: str) -> DataFrame:
    """(key, column_name, idx double, unseen) for every row and column, by lookup in
    the dictionary table; a null or absent value takes the column's entry count.

    Adaptive execution chooses the join and splits hot values."""
    long = long_values(df, columns, keep=[key])
    entries = dictionary.select("column_name", "value", F.col("idx").cast("double").alias("_idx"))
    sizes = F.broadcast(dictionary.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("_n")))
    joined = long.join(entries, ["column_name", "value"], "left").join(sizes, "column_name", "left")
    return joined.select(key, "column_name",
                         F.coalesce("_idx", "_n", F.lit(0.0)).alias("idx"),
                         F.col("_idx").isNull().alias("unseen"))
