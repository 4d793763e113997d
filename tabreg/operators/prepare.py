"""Preparing labeled rows for training: target renaming, removal of unusable rows,
reproducible train/validation splits and cross-validation folds.

Splits and folds come from a hash of the key and a seed, never from row positions,
so they do not change when the input is repartitioned or reordered, and all rows
of one key land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.wide import double_columns, usable
from tabreg.roles import ColumnRoles

LABEL = "label"
_BUCKETS = 1 << 30


def rename_label(df: DataFrame, target: str, new_name: str = LABEL) -> DataFrame:
    """Rename the target to ``new_name`` as double, in place; fails naming a missing target."""
    if target not in df.columns:
        raise ValueError(f"target column '{target}' is missing from the table")
    return df.select(*[(F.col(c).cast("double").alias(new_name) if c == target else F.col(c))
                       for c in df.columns])


def clean_condition(df: DataFrame, roles: ColumnRoles, label: str | None = None) -> Column:
    """True for rows whose label and every feature are non-null and not NaN.
    Empty strings and spaces are values; excluded columns are not checked."""
    cols = [label or roles.label] + roles.features
    return usable(cols, double_columns(df))


def drop_unusable(df: DataFrame, roles: ColumnRoles, label: str | None = None) -> DataFrame:
    return df.where(clean_condition(df, roles, label))


def drop_report(df: DataFrame, roles: ColumnRoles, label: str | None = None) -> DataFrame:
    """One row: rows_in, rows_removed, rows_out."""
    keep = clean_condition(df, roles, label)
    return df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(~keep).alias("rows_removed")) \
        .withColumn("rows_out", F.col("rows_in") - F.col("rows_removed"))


def unit_hash(key: str, seed: int, salt: str) -> Column:
    """A number in [0, 1) that depends only on the key value, the seed and a salt."""
    h = F.xxhash64(F.lit(salt), F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def split_column(key: str, seed: int = 12345, validation: float = 0.25) -> Column:
    """'validation' for about ``validation`` of the keys, else 'train'."""
    return F.when(unit_hash(key, seed, "split") < validation, "validation").otherwise("train")


def fold_column(key: str, seed: int = 12345, folds: int = 10) -> Column:
    """Fold number in 0..folds-1 from the key hash."""
    return F.floor(unit_hash(key, seed, "fold") * folds).cast("int")


def train_validation_split(df: DataFrame, key: str, seed: int = 12345,
                           validation: float = 0.25) -> tuple[DataFrame, DataFrame]:
    with_split = df.withColumn("_split", split_column(key, seed, validation))
    return (with_split.where(F.col("_split") == "train").drop("_split"),
            with_split.where(F.col("_split") == "validation").drop("_split"))
