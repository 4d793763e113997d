"""Population stability of features between a reference table and a new table.

For each feature the rows of both tables are put into bins: categorical features
by value (null as its own bin), continuous features by the deciles of the first
table (nulls and NaN in a bin of their own). With shares r and n of the two
tables in a bin, floored at ``floor`` so empty bins stay finite, the index is

    psi = sum over bins of (n - r) * ln(n / r)

Values near 0 mean the same distribution; 0.1 and 0.2 are the usual thresholds
for a moderate and a large shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.wide import long_values, not_nan

FLOOR = 1e-4


def _bin_shares(binned: DataFrame) -> DataFrame:
    """(feature_name, bin, side, rows) -> per bin the floored shares of both sides."""
    counts = binned.groupBy("feature_name", "bin").agg(
        F.count_if(F.col("_side") == 0).alias("ref_rows"), F.count_if(F.col("_side") == 1).alias("new_rows"))
    # Summed from the counts, so that the rows are read once.
    totals = counts.groupBy("feature_name").agg(F.sum("ref_rows").alias("ref_total"), F.sum("new_rows").alias("new_total"))
    return counts.join(F.broadcast(totals), "feature_name")


def _psi(shares: DataFrame, kind: str, floor: float) -> DataFrame:
    r = F.greatest(F.try_divide("ref_rows", "ref_total"), F.lit(floor))
    n = F.greatest(F.try_divide("new_rows", "new_total"), F.lit(floor))
    return shares.groupBy("feature_name").agg(
        F.count(F.lit(1)).cast("int").alias("bins"), F.sum((n - r) * F.log(n / r)).alias("psi")
    ).withColumn("kind", F.lit(kind))


def categorical_bins(reference: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    both = (long_values(reference, columns).withColumn("_side", F.lit(0))
            .unionByName(long_values(new, columns).withColumn("_side", F.lit(1))))
    # A null value is a bin of its own: grouping keeps nulls together.
    return both.select(F.col("column_name").alias("feature_name"), F.col("value").alias("bin"), "_side")


def decile_cuts(reference: DataFrame, columns: list[str], accuracy: int = 10000) -> dict[str, list[float]]:
    """Approximate deciles of each column of the reference table (9 cut points per
    column, a bounded result read on the driver)."""
    probs = F.array(*[F.lit(i / 10) for i in range(1, 10)])
    row = reference.agg(*[F.percentile_approx(not_nan(c), probs, accuracy).alias(c) for c in columns]).first()
    return {c: sorted(set(row[c] or [])) for c in columns}


def _bucket(value: Column, cuts: list[float]) -> Column:
    """Number of cut points at or below the value; -1 for null or NaN."""
    idx = F.lit(0)
    for cut in cuts:
        idx = idx + F.when(value >= F.lit(cut), 1).otherwise(0)
    return F.when(value.isNull() | F.isnan(value), F.lit(-1)).otherwise(idx).cast("string")


def continuous_bins(reference: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    cuts = decile_cuts(reference, columns)
    parts = []
    for side, df in ((0, reference), (1, new)):
        binned = df.select(*[_bucket(F.col(c), cuts[c]).alias(c) for c in columns])
        parts.append(long_values(binned, columns).select(
            F.col("column_name").alias("feature_name"), F.col("value").alias("bin"), F.lit(side).alias("_side")))
    return parts[0].unionByName(parts[1])


def drift_report(reference: DataFrame, new: DataFrame, categorical: list[str], continuous: list[str],
                 floor: float = FLOOR) -> DataFrame:
    """(feature_name, kind, bins, psi, status) for every feature."""
    cat = _psi(_bin_shares(categorical_bins(reference, new, categorical)), "categorical", floor)
    cont = _psi(_bin_shares(continuous_bins(reference, new, continuous)), "continuous", floor)
    out = cat.unionByName(cont)
    status = F.when(F.col("psi") >= 0.2, "shifted").when(F.col("psi") >= 0.1, "moderate").otherwise("stable")
    return out.select("feature_name", "kind", "bins", "psi", status.alias("status"))
