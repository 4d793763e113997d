"""Building blocks for wide tables: long layouts and per-column statistics.

Two shapes are used throughout:

- ``long_values`` turns each row into one row per listed column
  (``column_name``, ``value``) with a single ``Expand`` inside whole-stage codegen;
  grouping that layout by (column, value) is partially aggregated on the map side,
  so a hot value costs one row per task, not one per input row.
- ``per_column_stats`` computes statistics of many columns in one aggregation
  pass and turns the single result row into one row per column, which avoids the
  116-fold expansion where only scalar statistics are needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None,
                cast: str | None = None) -> DataFrame:
    """One row per input row and listed column: ``keep`` columns, column_name, value.

    Nulls stay as rows with a null value. ``cast`` unifies value types when the
    columns differ (e.g. ``'string'``).

    Spark generates code for a stage and reads Parquet in column batches only while
    a row has at most ``spark.sql.codegen.maxFields`` fields; a wider selection is
    read and evaluated row by row. Wider column lists are therefore unpivoted in
    even chunks under that limit and the chunks unioned. Each chunk's scan reads
    only its own columns, so the input is still read once in total, but ``df`` is
    evaluated once per chunk and must be deterministic."""
    keep = keep or []
    limit = max(1, int(df.sparkSession.conf.get("spark.sql.codegen.maxFields", "100")) - len(keep) - 1)
    chunks = max(1, -(-len(columns) // limit))
    size = max(1, -(-len(columns) // chunks))
    parts = []
    for start in range(0, max(1, len(columns)), size):
        part = columns[start:start + size]
        src = df.select(*keep, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in part])
        parts.append(src.unpivot(keep, part, "column_name", "value"))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def value_counts(df: DataFrame, columns: list[str], cast: str | None = None) -> DataFrame:
    """(column_name, value, rows) for every listed column and value, null included."""
    return (long_values(df, columns, cast=cast)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def per_column_stats(df: DataFrame, columns: list[str],
                     stats: Callable[[Column], dict[str, Column]],
                     name_col: str = "col_name", cast: str | None = None,
                     zero_if_empty: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate ``stats(value)`` (output name to aggregate expression over the
    ``value`` column; ``column_name`` is also in scope) for every listed column.

    Runs as one long layout grouped by column name: a single Expand feeding a
    partial aggregation of one row per column and task, which plans and compiles
    far faster than hundreds of aggregate expressions over a wide row. Every
    listed column gets a row, also for an empty table (``zero_if_empty`` outputs
    are 0 there, the others null)."""
    long = long_values(df, columns, cast=cast)
    exprs = stats(F.col("value"))
    agg = long.groupBy("column_name").agg(*[e.alias(k) for k, e in exprs.items()])
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _ord int")
    out = names.join(F.broadcast(agg), "column_name", "left")
    return out.select(F.col("column_name").alias(name_col),
                      *[(F.coalesce(F.col(k), F.lit(0)).cast("long") if k in zero_if_empty else F.col(k)).alias(k)
                        for k in exprs])


def not_nan(c: str | Column) -> Column:
    """The column with NaN turned into null (non-floating columns pass through)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def usable(columns: list[str], double_columns: set[str]) -> Column:
    """True when every listed column is non-null and, for doubles, not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if c in double_columns:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def first_problem(columns: list[str], double_columns: set[str]) -> Column:
    """'null_feature' if any column is null, else 'nan_feature' if any double is NaN,
    else null."""
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
        if c in double_columns:
            any_nan = any_nan | F.isnan(F.col(c))
    return F.when(any_null, "null_feature").when(any_nan, "nan_feature")


def double_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
