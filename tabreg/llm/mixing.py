"""Mixing sources to target weights by temperature, with built-in functions only.

Each source's share of all tokens is raised to an exponent and normalised. At exponent 1 the
mixture is the corpus as it is, at 0 all sources weigh the same. The exponent is found by
bisection: as near to 0 as a limit on repetition allows, or to meet a given entropy.

The weights become whole documents by block permutations. Documents fall into blocks by hash;
each pass over a source takes its blocks in a new order until the source's budget is spent.
Only the block in which the budget ends is cut, within its own documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.store import written

BLOCKS = 1024
_STEPS = 32


def count_tokens(text: Column | str) -> Column:
    """Words between ASCII white space, and one for the document's end."""
    return F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")).cast("long") + 1


def source_weights(totals: DataFrame, max_repetition: float | None = 2.0, entropy: float | None = None,
                   rounds: int = 6) -> DataFrame:
    """``totals`` (``source_key``, ``tokens``) with ``share``, ``weight`` and ``exponent``.

    Give ``entropy`` (in nats) or ``max_repetition``, the most often that a source may be
    repeated when every source is used once at least. Each round narrows the exponent's
    bracket by a factor of 32 in one aggregation, so the driver sees 33 rows at a time,
    however many sources there are. A target that no exponent from 0 to 1 meets gives the
    nearer end. Sources without tokens weigh nothing."""
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    low, high = 0.0, 1.0
    for _ in range(rounds):
        grid = F.explode(F.expr(f"transform(sequence(0, {_STEPS}), i -> {low!r}D + i * {(high - low) / _STEPS!r}D)"))
        powers = shares.select("share", grid.alias("x")).withColumn("p", F.pow("share", "x"))
        found = (powers.groupBy("x").agg(
            F.sum("p").alias("z"), F.sum(F.col("p") * F.log("p")).alias("plogp"),
            (F.max(F.col("p") / F.col("share")) / F.min(F.col("p") / F.col("share"))).alias("repetition"))
            .withColumn("entropy", F.log("z") - F.col("plogp") / F.col("z")).orderBy("x").collect())
        # Entropy and repetition both fall as the exponent grows.
        value, target = ("repetition", max_repetition) if entropy is None else ("entropy", entropy)
        above = [r.x for r in found if r[value] is not None and r[value] > target]
        low, high = (max(above), min([r.x for r in found if r.x > max(above)], default=1.0)) if above else (low, low)
        if low >= high:
            break
    p = F.pow("share", F.lit(high))
    z = shares.agg(F.sum(p)).first()[0] or 1.0
    return shares.withColumn("weight", p / F.lit(z)).withColumn("exponent", F.lit(high))


def mix_sources(docs: DataFrame, max_repetition: float | None = 2.0, entropy: float | None = None,
                budget: int | None = None, tokens: str | None = None) -> DataFrame:
    """``docs`` in the mixture that ``source_weights`` gives, one row for each use of a document.

    ``budget`` is the number of tokens to place; by default the least that uses every document
    once, so that nothing is lost and no source is repeated beyond the limit. ``tokens`` names a
    column with the documents' token counts, else words are counted. All columns stay, and these
    follow: ``mix_pass`` (from 0), ``mix_block`` (the block's turn in that pass), ``mix_weight``.

    A null source is a source of its own. Null and empty texts hold one token. Repeated rows are
    separate documents. In the last pass of a source the document that crosses the budget is the
    last one used. Columns of the input with the names above are replaced. No rows give no rows."""
    docs = docs.drop("mix_pass", "mix_block", "mix_weight")
    size = F.coalesce(F.col(tokens).cast("long"), F.lit(1)) if tokens else count_tokens(F.coalesce("text", F.lit("")))
    known = [c for c in ("doc_id", "text") if c in docs.columns]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("tokens"), F.xxhash64(*known).alias("h"),
                       F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"))
    rows = rows.withColumn("block", F.pmod("h", F.lit(BLOCKS)))
    # One row for each source and block: at most BLOCKS rows for a source of any size.
    blocks = written(rows.groupBy("source_key", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    weights = written(source_weights(blocks.groupBy("source_key").agg(F.sum("tokens").alias("tokens")),
                                     max_repetition, entropy), "weights")
    if budget is None:
        budget = weights.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0
    passes = (weights.withColumn("passes", F.floor(F.col("weight") * F.lit(float(budget)) / F.col("tokens") + 1e-9))
              .withColumn("rest", F.col("weight") * F.lit(float(budget)) - F.col("passes") * F.col("tokens"))
              .select("source_key", "passes", "rest", F.col("weight").alias("mix_weight"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))).alias("mix_pass")))
    turn = Window.partitionBy("source_key", "mix_pass").orderBy(F.xxhash64("mix_pass", "block"), "block")
    plan = (blocks.join(passes, "source_key")
            .withColumn("mix_block", F.row_number().over(turn))
            .withColumn("before", F.sum("tokens").over(turn) - F.col("tokens"))
            .withColumn("limit", F.when(F.col("mix_pass") == F.col("passes"), F.col("rest")))
            .where("limit is null or before < limit - 0.5")
            .select("source_key", "block", "mix_pass", "mix_block", "mix_weight", "before", "limit"))
    inside = (Window.partitionBy("source_key", "block", "mix_pass").orderBy("h")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(plan, ["source_key", "block"])
            .withColumn("before", F.col("before") + F.sum("tokens").over(inside) - F.col("tokens"))
            .where("limit is null or before < limit - 0.5")
            .select("doc.*", "mix_pass", "mix_block", "mix_weight"))
