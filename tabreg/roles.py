"""Column roles of a wide regression table.

Roles are values, never guessed from types: a key, a target, categorical and
continuous feature columns, and categorical columns excluded from the models.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENCODED_PREFIX = "idx_"


@dataclass(frozen=True)
class ColumnRoles:
    """Which column plays which part, in table order.

    ``categorical`` lists every categorical column (excluded ones included);
    ``excluded`` names those left out of the models, e.g. because they hold more
    distinct values than a tree split can take.
    """

    key: str
    label: str
    categorical: tuple[str, ...]
    continuous: tuple[str, ...]
    excluded: tuple[str, ...] = field(default_factory=tuple)

    @property
    def categorical_features(self) -> list[str]:
        return [c for c in self.categorical if c not in self.excluded]

    @property
    def continuous_features(self) -> list[str]:
        return [c for c in self.continuous if c not in self.excluded]

    @property
    def features(self) -> list[str]:
        """Raw feature columns: kept categorical ones, then continuous ones."""
        return self.categorical_features + self.continuous_features

    @property
    def encoded_features(self) -> list[str]:
        """Feature names as they enter the vector: ``idx_`` for categorical columns."""
        return [encoded_name(c) for c in self.categorical_features] + self.continuous_features

    def with_excluded(self, excluded: list[str] | tuple[str, ...]) -> "ColumnRoles":
        return ColumnRoles(self.key, self.label, self.categorical, self.continuous, tuple(excluded))

    @staticmethod
    def from_role_table(roles: DataFrame) -> "ColumnRoles":
        """Build roles from a (column_name, position, role) table.

        The table describes a schema, one row per column, so it is small by
        construction and is read on the driver.
        """
        rows = roles.select("column_name", "position", "role").orderBy("position").collect()
        by_role: dict[str, list[str]] = {}
        for r in rows:
            by_role.setdefault(r["role"], []).append(r["column_name"])
        keys, labels = by_role.get("key", []), by_role.get("label", [])
        if len(keys) != 1 or len(labels) != 1:
            raise ValueError(f"role table needs exactly one key and one label, got {keys} and {labels}")
        excluded = by_role.get("excluded", [])
        # Excluded columns are categorical columns left out of the models.
        categorical = [r["column_name"] for r in rows if r["role"] in ("categorical", "excluded")]
        return ColumnRoles(keys[0], labels[0], tuple(categorical), tuple(by_role.get("continuous", [])),
                           tuple(excluded))

    @staticmethod
    def from_columns(columns: list[str], key: str = "id", label: str = "loss",
                     categorical_prefix: str = "cat", excluded: tuple[str, ...] = ()) -> "ColumnRoles":
        """Name rule: a name starting with ``categorical_prefix`` is categorical,
        every other column except key and label is continuous."""
        cats = tuple(c for c in columns if c.startswith(categorical_prefix))
        conts = tuple(c for c in columns if c not in cats and c not in (key, label))
        return ColumnRoles(key, label, cats, conts, tuple(excluded))


def encoded_name(column: str) -> str:
    return ENCODED_PREFIX + column


def role_table(spark: SparkSession, roles: ColumnRoles, columns: list[str]) -> DataFrame:
    """The (column_name, position, role) table of ``columns`` under ``roles``."""
    def role_of(c: str) -> str:
        if c == roles.key:
            return "key"
        if c == roles.label:
            return "label"
        if c in roles.excluded:
            return "excluded"
        if c in roles.categorical:
            return "categorical"
        return "continuous"

    rows = [(c, i + 1, role_of(c)) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "column_name string, position int, role string")


def feature_list(roles_table: DataFrame) -> DataFrame:
    """Feature columns in table order, numbered from 1, with their encoded names.

    The role table has one row per column of a schema, so the single ordered
    window here runs over a schema-sized input.
    """
    from pyspark.sql import Window

    feats = roles_table.where(F.col("role").isin("categorical", "continuous"))
    return feats.select(
        F.row_number().over(Window.orderBy("position")).cast("int").alias("position"),
        F.col("column_name"),
        F.when(F.col("role") == "categorical", F.concat(F.lit(ENCODED_PREFIX), F.col("column_name")))
        .otherwise(F.col("column_name")).alias("feature_name"),
    )
