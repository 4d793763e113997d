"""Categories as numbers: the mean target of the other rows that share a value.

A row never learns from rows with its own key, whatever their number, so the encoding of labeled rows
can be trained on. The sums are decimals: taking a key's share from a total leaves exactly the sum of
the others, and a row's own target can't show through rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.wide import long_values

#: Targets are summed with twelve decimals and may have sixteen digits before the point.
AMOUNT = "decimal(28,12)"


def other_row_means(labeled: DataFrame, scoring: DataFrame, columns: list[str], key: str, target: str) -> DataFrame:
    """(source, key, column_name, other_rows, encoded) for every row of both tables and each of ``columns``.

    ``other_rows`` counts the labeled rows with a usable target, another key and the same value; null is
    a value too. ``encoded`` is their mean target, or, if there are none, that of all labeled rows with
    another key. One shuffle by column and key brings a key's rows together, where windows add up its
    own share; a value's totals are grouped before they are shuffled, so a frequent one is no burden."""
    amount = F.when(~F.isnan(target), F.col(target)).cast(AMOUNT)
    known = labeled.select(F.lit("labeled").alias("source"), key, *columns, amount.alias("amount"))
    open_rows = scoring.select(F.lit("scoring").alias("source"), key, *columns, F.lit(None).cast(AMOUNT).alias("amount"))
    rows = long_values(known.unionByName(open_rows), columns, keep=["source", key, "amount"])
    totals = (long_values(known.where("amount is not null"), columns, keep=["amount"]).groupBy("column_name", "value")
              .agg(F.count("amount").alias("rows"), F.sum("amount").alias("total")))
    everything = known.agg(F.count("amount").alias("rows"), F.sum("amount").alias("total")).first()
    same_key = Window.partitionBy("column_name", key)
    same_value = Window.partitionBy("column_name", key, "value")
    own = rows.select("source", key, "column_name", "value",
                      F.count("amount").over(same_key).alias("key_rows"), F.sum("amount").over(same_key).alias("key_total"),
                      F.count("amount").over(same_value).alias("own_rows"), F.sum("amount").over(same_value).alias("own_total"))
    joined = own.join(totals.withColumnsRenamed({"column_name": "_column", "value": "_value"}),
                      (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left")

    def mean(total, rows, share, share_rows):
        rest = (total - F.coalesce(share, F.lit(0).cast(AMOUNT))).cast("double")
        return F.when(rows > share_rows, rest / (rows - share_rows))

    others = F.coalesce(F.col("rows") - F.col("own_rows"), F.lit(0))
    overall = mean(F.lit(everything.total).cast("decimal(38,12)"), F.lit(everything.rows), F.col("key_total"), F.col("key_rows"))
    return joined.select("source", key, "column_name", others.alias("other_rows"),
                         F.coalesce(mean(F.col("total"), F.col("rows"), F.col("own_total"), F.col("own_rows")), overall).alias("encoded"))
