"""SimHash fingerprints and the search for near fingerprints, with built-in functions only.

A text's terms are its pairs of neighbouring words. Each term's hash votes on every bit of
the fingerprint, once for each time the term occurs; a bit is set where most votes are for
one. Votes are counted in packed form: a long holds the counters of two bits, 32 bits wide
each. A string has less than 2**31 bytes and so less than 2**30 terms: no counter can spill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANE, WORD_BITS = 32, 63
BITS = 2 * WORD_BITS
_SPACES = "[ \\t\\n\\u000B\\f\\r]+"


def _votes() -> list[Column]:
    """Packed sums over the terms' hashes ``h``. Bit 63 isn't counted."""
    hashes = [F.col("h"), F.xxhash64("h", F.lit(7))]
    return [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(1 | 1 << LANE if i + LANE < WORD_BITS else 1))).alias(f"s{k}_{i}")
            for k, h in enumerate(hashes) for i in range(LANE)]


def _bits(k: int) -> Column:
    """63 bits from 32 packed sums: one where more than half of the ``n`` votes are ones."""
    out = F.lit(0).cast("long")
    for i in range(LANE):
        for bit in range(i, WORD_BITS, LANE):
            ones = F.shiftrightunsigned(f"s{k}_{i}", bit - i).bitwiseAND(F.lit((1 << LANE) - 1))
            out = out.bitwiseOR(F.when(ones * 2 > F.col("n"), F.lit(1 << bit)).otherwise(F.lit(0)))
    return out


def fingerprints(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """(``key``, ``f0``, ``f1``): the 126-bit fingerprint of ``text`` in two longs.

    ``key`` must tell the rows apart. Equal texts have equal fingerprints. A single word
    is paired with nothing; a null text or one without words has 0 in both."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _SPACES), lambda w: w != "")
    terms = (texts.select(*key, words.alias("words"))
             .select(*key, F.explode_outer(F.arrays_zip(F.col("words").alias("w"), F.slice(
                 "words", 2, F.greatest(F.size("words"), F.lit(1))).alias("v"))).alias("term"))
             .select(*key, F.when(F.col("term").isNotNull(), F.xxhash64("term.w", "term.v")).alias("h")))
    votes = terms.groupBy(*key).agg(F.count("h").alias("n"), *_votes())
    return votes.select(*key, *(F.when(F.col("n") > 0, _bits(k)).otherwise(F.lit(0)).alias(f"f{k}") for k in (0, 1)))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Share of equal bits."""
    apart = F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))
    return 1 - apart / BITS


def as_text(f0: Column, f1: Column) -> Column:
    return F.concat(F.lpad(F.lower(F.hex(f0)), 16, "0"), F.lpad(F.lower(F.hex(f1)), 16, "0"))


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (``query``, ``id``, ``distance``) of fingerprints at most ``radius`` bits apart.

    Both tables hold ``id``, ``f0``, ``f1``. The bits are cut into ``radius + 1`` blocks, and
    each table of the search puts another block in front: two fingerprints within the radius
    agree on one block at least, so they meet in that block's table. Equal fingerprints are
    searched once. Null ids and fingerprints take no part; a row doesn't find its own id."""
    blocks = radius + 1
    width = -(-WORD_BITS * 2 // blocks)
    if not 1 <= radius < WORD_BITS or width > WORD_BITS:
        raise ValueError("radius must be 1 to 62")

    def front(b: int) -> Column:
        """Bits ``b * width`` up to the next block, over both longs."""
        at, mask = b * width, F.lit((1 << width) - 1)
        if at >= WORD_BITS:
            return F.shiftrightunsigned("f1", at - WORD_BITS).bitwiseAND(mask)
        low = F.shiftrightunsigned("f0", at)
        return (low if at + width <= WORD_BITS else low.bitwiseOR(F.shiftleft("f1", WORD_BITS - at))).bitwiseAND(mask)

    def keyed(df: DataFrame, a: str, b: str) -> DataFrame:
        one_each = df.where("id is not null and f0 is not null and f1 is not null").select("f0", "f1").distinct()
        tables = F.explode(F.array(*(F.struct(F.lit(i).alias("table"), front(i).alias("block")) for i in range(blocks))))
        return one_each.select(F.col("f0").alias(a), F.col("f1").alias(b), tables.alias("k")).select("k.*", a, b)

    apart = F.bit_count(F.col("a0").bitwiseXOR(F.col("b0"))) + F.bit_count(F.col("a1").bitwiseXOR(F.col("b1")))
    near = (keyed(queries, "a0", "a1").join(keyed(prints, "b0", "b1"), ["table", "block"])
            .withColumn("distance", apart).where(F.col("distance") <= radius)
            .select("a0", "a1", "b0", "b1", "distance").distinct())
    asked = queries.select(F.col("id").alias("query"), F.col("f0").alias("a0"), F.col("f1").alias("a1"))
    held = prints.select("id", F.col("f0").alias("b0"), F.col("f1").alias("b1"))
    return (near.join(asked, ["a0", "a1"]).join(held, ["b0", "b1"]).where("id <> query")
            .select("query", "id", "distance"))


def in_descending_order(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``next_text``, the text of the next row by
    descending id (for the last row the first), and the row's key (``bucket``, ``place``).

    Ids are cut into ranges of about equal numbers of rows. The first document of each range
    is also lent to the range before it in the order, so that each row finds its neighbour in
    its own range; lent copies stay in the result with ``lent`` above 0. Null ids come last,
    rows with the same id in an order given by their texts."""
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc = F.coalesce("doc_id", F.lit(-2**63))
    cuts = docs.agg(F.percentile_approx(doc, [i / n for i in range(1, n)] + [1.0], 100 * n)).first()[0]
    top = docs.agg(F.max(doc)).first()[0]
    cuts = sorted({*(cuts or []), -2**63 if top is None else top})
    # A look-up in two steps: first the group of ranges, then the range.
    step = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i:i + step] for i in range(0, len(cuts), step)]

    def listed(values: list[int]) -> str:
        return "array(" + ",".join(f"cast('{v}' as bigint)" for v in values) + ")"

    def spot(bucket: Column, lent: int) -> Column:
        return F.struct(bucket.alias("bucket"), F.lit(lent).alias("lent"))

    group = F.size(F.filter(F.expr(listed([g[-1] for g in groups])), lambda c: c < F.col("doc")))
    members = F.element_at(F.expr("array(" + ",".join(map(listed, groups)) + ")"), F.col("group") + 1)
    within = F.size(F.filter(F.col("members"), lambda c: c < F.col("doc")))
    is_head = F.element_at("members", F.col("within") + 1) == F.col("doc")
    own = F.col("group") * step + F.col("within")
    spots = F.array_compact(F.array(
        spot(own, 0), F.when(is_head & (own < len(cuts) - 1), spot(own + 1, 1)),
        F.when(is_head & (own == len(cuts) - 1), spot(F.lit(0), 2))))
    order = Window.partitionBy("bucket").orderBy(F.col("lent") == 2, F.desc("doc"), F.xxhash64("text"), "lent")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), doc.alias("doc"))
            .withColumn("group", group).withColumn("members", members).withColumn("within", within)
            .select("doc_id", "doc", "text", F.explode(spots).alias("spot")).select("doc_id", "doc", "text", "spot.*")
            .withColumn("next_text", F.lead("text").over(order)).withColumn("place", F.row_number().over(order))
            .drop("doc"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well do fingerprints tell an edited text from another one?

    The edit replaces the last third of a text's characters by the first as many of the next
    document, by descending id. Returns per row ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness
    to the edited text and to the next document. A null text is empty. Rows that share an id
    (also a null one) are separate documents. Other columns are ignored. No rows give no rows."""
    rows = in_descending_order(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.expr("left(text, char_length(text) - int(floor(char_length(text) / 3)))"),
                                              F.substring("next_text", F.lit(1), third)))
    both = rows.select("bucket", "place", F.explode(F.array_compact(F.array(
        F.struct(F.lit(0).alias("variant"), F.col("text")),
        F.when(F.col("lent") == 0, F.struct(F.lit(1).alias("variant"), F.col("edited").alias("text")))))).alias("v"))
    prints = fingerprints(both.select("bucket", "place", "v.*"), ["bucket", "place", "variant"])

    def pick(variant: int, half: str) -> Column:
        return F.max(F.when(F.col("variant") == variant, F.col(half)))

    order = Window.partitionBy("bucket").orderBy("place")
    wide = (prints.groupBy("bucket", "place")
            .agg(pick(0, "f0").alias("f0"), pick(0, "f1").alias("f1"), pick(1, "f0").alias("e0"), pick(1, "f1").alias("e1"))
            .withColumn("n0", F.lead("f0").over(order)).withColumn("n1", F.lead("f1").over(order)))
    facts = rows.where("lent = 0").select("bucket", "place", "doc_id", F.char_length("text").cast("long").alias("n_chars"),
                                          F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    f, e, n = ((F.col(f"{x}0"), F.col(f"{x}1")) for x in "fen")
    return (facts.join(wide, ["bucket", "place"])
            .select("doc_id", "n_chars", "edited_sha256", as_text(*f).alias("fingerprint"),
                    as_text(*e).alias("edited_fingerprint"), likeness(f, e).alias("near_edited"),
                    likeness(f, n).alias("near_next")))
