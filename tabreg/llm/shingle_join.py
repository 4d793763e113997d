"""Exact Jaccard similarity join over word shingles, as groups of near-copies.

Two sets with a similarity of at least ``t`` share all but a few elements. In any fixed
order of elements, their first ``n - ceil(t * n) + k`` elements share at least ``k``
(an extended prefix); of the smaller set, its first ``n - ceil(2t / (1 + t) * n) + k`` are enough.
The join uses this in classes:

* elements common across the corpus are found first and sorted last, so that texts with a
  common line don't meet through it;
* prefix elements found in only one set are dropped, which leaves few rows;
* sets first meet the smallest set they share elements with. Verified links join them into
  groups, and elements whose sets are all in one group have done their work;
* sets that share ``k`` elements with very many others (a crowd) are mostly edits of one text. They
  are compared by their differences from a typical set of the crowd, which edits of different
  places don't share;
* of what is left, an element in few sets (a rare class) is an index key by itself. Two sets
  that share no rare one share at least ``k`` frequent ones, so frequent elements are indexed
  as combinations of ``k``.

A candidate is first judged by sketches, which say how many elements two sets share at most.
Those that pass are verified with their whole shingle sets, read from the texts again. Equal
sets are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm.components import connected
from tabreg.llm.store import written
from tabreg.llm.texthash import mix, shingles_of, texts_of

COMMON_SHARE = 0.001
RARE_SETS = 32
STAR_ROUNDS = 2
CROWD_SETS = 128


def _node(shingles: np.ndarray) -> int:
    """A name for the whole set; equal sets have equal names. An empty set has 0."""
    if not len(shingles):
        return 0
    with np.errstate(over="ignore"):
        low, high = np.bitwise_xor.reduce(shingles), np.sum(mix(shingles))
    return int(mix(np.array([low ^ mix(np.array([high]))[0]], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """How many elements lie in each of equal parts of the range of hashes; two to four on average."""
    bits = max(len(shingles).bit_length() - 2, 0)
    counts = np.bincount((shingles >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def _may_be_similar(x: bytes, y: bytes, percent: int) -> bool:
    """Whether two sets can be similar, as they share at most the smaller count of each part."""
    if not x or not y:
        return True
    few, many = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    many = many.reshape(len(few), -1).sum(1)
    both = int(np.minimum(few, many).sum())
    return 100 * both >= percent * (int(few.sum()) + int(many.sum()) - both)


def _are_similar(x: bytes, y: bytes, percent: int) -> bool:
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    for texts in texts_of(batch.column("text")):
        yield from shingles_of(texts, words)


def _common_in_batch(words: int, share: float):
    """Shingles that hold at least ``share`` of a batch's texts, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            every = np.concatenate([np.zeros(0, np.uint64), *_shingle_sets(batch, words)])
            every.sort()
            # Equal shingles are neighbours now. This takes far less memory than counts of all shingles.
            often = max(2, math.ceil(share * batch.num_rows))
            begin = every[:max(len(every) - often + 1, 0)]
            token = np.unique(begin[begin == every[often - 1:]])
            count = np.searchsorted(every, token, "right") - np.searchsorted(every, token)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(count)], names=["token", "n"])

    return run


def _prefixes(words: int, percent: int, k: int, common):
    """Per text: id, set size, node, sketch, and the extended prefix in the global order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = common.value
        for batch in batches:
            sizes, nodes, sketches, prefixes, bounds = [], [], [], [], [0]
            for s in _shingle_sets(batch, words):
                n = len(s)
                take = min(n, n - -(-percent * n // 100) + k)
                if len(late) and n:
                    at = np.minimum(np.searchsorted(late, s), len(late) - 1)
                    is_late = late[at] == s
                    s_sorted = np.concatenate([s[~is_late], s[is_late]])
                else:
                    s_sorted = s
                sizes.append(n)
                nodes.append(_node(s))
                sketches.append(_sketch(s))
                prefixes.append(s_sorted[:take].copy())  # a view would keep the whole set in memory
                bounds.append(bounds[-1] + take)
            flat = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))],
                names=["doc_id", "n_shingles", "node", "sketch", "prefix"])

    return run


def _whole_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                sets = shingles_of(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.large_binary()).cast(pa.binary())],
                    names=["node", "shingles"])

    return run


def _filtered(pairs: DataFrame, sets: DataFrame, column: str, test, percent: int) -> DataFrame:
    """The pairs (a, b) for which ``test`` holds, given ``column`` of both sets."""

    @F.pandas_udf("boolean")
    def holds(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([test(x, y, percent) for x, y in zip(left, right)], dtype=bool)

    left = sets.select(F.col("node").alias("a"), F.col(column).alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col(column).alias("y"))
    return pairs.join(left, "a").join(right, "b").where(holds("x", "y")).select("a", "b")


def _sets_of(nodes: DataFrame, source: DataFrame, sketches: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of ``nodes``. Only their texts are read again."""
    # Written, so that Spark knows the size of this list when it plans the join with all texts.
    ids = written(sketches.select("node", "id").join(nodes, "node"), "verify")
    return written(source.join(ids.select("id").distinct(), "id", "left_semi").select("text")
                   .mapInArrow(_whole_sets(words), "node long, shingles binary")
                   .join(ids.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")


def _verified(pairs: DataFrame, source: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough. Only texts of pairs whose sketches
    allow it are read again."""
    likely = written(_filtered(pairs, sketches, "sketch", _may_be_similar, percent), "likely")
    sets = _sets_of(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), source, sketches, words)
    return _filtered(likely, sets, "shingles", _are_similar, percent)


def _near_sizes(percent: int):
    """Sets whose sizes differ too much can't be similar."""
    return ((F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent))


def _with_roots(entries: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected(links)
    joined = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (joined.groupBy("token").agg(F.min("root").alias("lo"), F.max("root").alias("hi"),
                                         F.count(F.lit(1)).alias("sets"))
             .where("lo <> hi").select("token", "sets"))
    return joined.join(mixed, "token")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _elements(shingles: pd.Series) -> pd.Series:
    return shingles.map(lambda x: np.frombuffer(x, np.int64))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _difference(shingles: pd.Series, others: pd.Series) -> pd.Series:
    """The elements that only one of both sets has."""
    return pd.Series([np.setxor1d(np.frombuffer(x, np.int64), y, assume_unique=True) for x, y in zip(shingles, others)], dtype=object)


def _crowd_links(entries: DataFrame, source: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the sets that share an element of ``entries``: all between different roots, or
    others that lead from one set to the other.

    Of each crowd, the pivot is the set nearest to what most members have. Sets near to the pivot are
    linked with it. Take a set ``i`` far from it, and any set ``j``, with ``x_i`` and ``x_j`` elements of
    difference from the pivot. If they are similar, few elements tell them apart, so they have at least
    ``(x_i + x_j - few) / 2`` of these differences in common: more than about half of ``x_j``. So they meet
    in the rarest half of them."""
    apart, both = 100 - percent, 100 + percent
    first = entries.groupBy("token").agg(F.min(F.struct(F.xxhash64("node"), "node")).alias("first")).select("token", F.col("first.node").alias("crowd"))
    members = written(entries.join(first, "token").select("crowd", "node", "n", "root").distinct(), "members")
    sets = _sets_of(members.select("node").distinct(), source, sketches, words)
    whole = members.join(sets, "node")
    sizes = members.groupBy("crowd").agg(F.count(F.lit(1)).alias("size"))
    usual = written(whole.select("crowd", F.explode(_elements("shingles")).alias("token")).groupBy("crowd", "token").count()
                    .join(sizes, "crowd").where("2 * count > size").groupBy("crowd").agg(F.collect_list("token").alias("usual")), "usual")
    # A crowd whose members have little in common has no usual elements; its smallest set is as good as any.
    distance = F.size(_difference("shingles", F.coalesce("usual", F.array().cast("array<long>"))))
    pivots = (whole.join(usual, "crowd", "left").select("crowd", "node", "n", distance.alias("distance"))
              .groupBy("crowd").agg(F.min(F.struct("distance", "node", "n")).alias("pivot"))
              .select("crowd", F.col("pivot.node").alias("pivot"), F.col("pivot.n").alias("n_pivot")))
    pivots = written(pivots.join(sets.select(F.col("node").alias("pivot"), _elements("shingles").alias("pivot_set")), "pivot"), "pivots")
    rows = written(whole.join(pivots, "crowd").select("crowd", "node", "n", "root", "pivot", "n_pivot", _difference("shingles", "pivot_set").alias("tokens"))
                   .withColumn("x", F.size("tokens").cast("long")).withColumn("far", F.expr(f"x * {both} > (n + n_pivot) * {apart}")), "differences")
    near = rows.where("not far and node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))

    # How many of its rarest differences a set needs to meet each similar one: as ``j`` above, where of two
    # far sets it is the one with fewer differences, and as ``i``.
    as_j = f"x - (x * {both} + (n_pivot - n) * {apart}) div {2 * both}"
    as_j = F.expr(f"if(far, least({as_j}, n * {apart} div {2 * percent} + 1), {as_j})")
    as_i = F.expr(f"if(far, n * {apart} div {percent} + 1, 0)")
    each = rows.select("crowd", "node", "n", "root", "x", "far", as_j.alias("as_j"), as_i.alias("as_i"), F.explode("tokens").alias("token"))
    counts = each.where("far").groupBy("crowd", "token").agg(F.count(F.lit(1)).alias("sets"))
    place = F.row_number().over(Window.partitionBy("crowd", "node").orderBy("sets", "token"))
    placed = written(each.join(counts, ["crowd", "token"], "left").withColumn("sets", F.coalesce("sets", F.lit(0)))
                     .withColumn("place", place).where("place <= greatest(as_i, as_j) and sets > 0"), "placed")
    j = placed.where("place <= as_j").select("crowd", "token", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("root").alias("root_a"),
                                             F.col("x").alias("x_a"), F.col("far").alias("far_a"))
    i = placed.where("place <= as_i").select("crowd", "token", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("root").alias("root_b"),
                                             F.col("x").alias("x_b"))
    pairs = written(j.join(i, ["crowd", "token"]).where("root_a <> root_b and (not far_a or x_a <= x_b)").where(_near_sizes(percent))
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    return near.unionByName(_filtered(pairs, sets, "shingles", _are_similar, percent))


def near_copy_groups(docs: DataFrame, words: int = 4, percent: int = 85, k: int = 2,
                     common_share: float = COMMON_SHARE, rare_sets: int = RARE_SETS, crowd_sets: int = CROWD_SETS) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) that are linked by near-copies.

    A-Z are lower-cased; words are runs of anything but ASCII white space; a text is its
    set of distinct ``words``-word shingles. Two texts link when their sets have a Jaccard
    similarity of at least ``percent`` hundredths.

    Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links. A text with fewer words is one shingle; one without words, or a
    null, is empty and linked with nothing. Rows with the same id are linked only by their
    texts. A null id stays null and gives its group no name unless all its ids are null.
    Other columns are ignored. No rows give no rows."""
    spark = docs.sparkSession
    if k not in (1, 2) or not 67 <= percent <= 100:
        raise ValueError("k must be 1 or 2 and percent 67 to 100: smaller sets could link by fewer than k elements")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = source.count()
    often = (source.select("text").mapInArrow(_common_in_batch(words, common_share), "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= max(rare_sets, common_share * total)))
    # At most (mean set size / common_share) shingles can be in so large a share of texts.
    common = np.sort(np.array([r.token for r in often.select("token").toLocalIterator()], np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(common)
    found = written(source.mapInArrow(_prefixes(words, percent, k, shared),
                                      "doc_id long, n_shingles long, node long, sketch binary, prefix array<long>"), "prefixes")
    each = found.where("n_shingles > 0").select("node", "n_shingles", F.posexplode("prefix").alias("place", "token"))
    # Of two similar sets the smaller one already meets the other with fewer of its elements.
    short = F.col("place") < F.expr(f"n_shingles - ({2 * percent} * n_shingles + {99 + percent}) div {100 + percent} + {k}")
    met = (each.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
           .where("lo <> hi").select("token"))
    entries = written(each.withColumn("short", short).join(met, "token").groupBy("token", "node")
                      .agg(F.first("n_shingles").alias("n"), F.first("short").alias("short")), "entries")
    # Two similar sets share at least k elements of their prefixes, so other sets have no partner.
    # (A set with fewer than k elements is similar only to its equal, which is the same node.)
    wanted = entries.groupBy("node").count().where(F.col("count") >= k).select("node")
    known = F.coalesce("doc_id", F.lit(-2**63)).alias("id")
    sketches = written(found.select("node", known, "sketch").join(wanted, "node").dropDuplicates(["node"]), "sketches")
    texts = source.select(known, "text")

    links = None
    left = entries.withColumn("root", F.col("node"))
    for turn in range(STAR_ROUNDS):
        rank = F.struct(F.xxhash64(F.lit(turn), "node").alias("h"), F.col("node").alias("b"),
                        F.col("n").alias("n_b"), F.col("root").alias("root_b"))
        heads = left.groupBy("token").agg(F.min(rank).alias("head")).select("token", "head.*")
        seen = (left.join(heads, "token").where("root <> root_b")
                .withColumnsRenamed({"node": "a", "n": "n_a"}).where(_near_sizes(percent))
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("met")))
        best = seen.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))
        new = _verified(best, texts, sketches, words, percent)
        links = written(new if links is None else links.unionByName(new), "links")
        left = written(_with_roots(entries, links), "entries")

    def combined(rows: DataFrame, least: int) -> DataFrame:
        frequent = (rows.where(F.col("sets") > least).groupBy("node", "n", "root")
                    .agg(F.sort_array(F.collect_list("token")).alias("tokens")).where(F.size("tokens") >= k))
        return frequent.mapInPandas(_combined(k), "node long, n long, root long, key array<long>")

    # Many sets share some element by chance, but only edits of one text share k of them.
    together = written(combined(left, max(crowd_sets, rare_sets)), "together")
    crowds = written(together.groupBy("key").count().where(F.col("count") > crowd_sets).select("key"), "crowds")
    crowded = written(together.join(crowds, "key").select("node", "n", "root", F.col("key")[0].alias("token")).distinct(), "crowded")
    links = written(links.unionByName(_crowd_links(crowded, texts, sketches, words, percent)), "links")
    left = written(_with_roots(entries, links), "entries")

    def keys(rows: DataFrame, name: str) -> DataFrame:
        alone = rows.where(F.col("sets") <= rare_sets).select("node", "n", "root", F.array("token").alias("key"))
        others = combined(rows, rare_sets).join(crowds, "key", "left_anti").select("node", "n", "root", "key")
        return alone.unionByName(others).withColumnsRenamed({"node": name, "n": f"n_{name}", "root": f"root_{name}"})

    pairs = written(keys(left.where("short"), "a").join(keys(left, "b"), "key").where("n_a <= n_b and root_a <> root_b")
                    .where(_near_sizes(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    links = links.unionByName(written(_verified(pairs, texts, sketches, words, percent), "links"))
    roots = connected(links)
    named = found.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (named.join(names, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _combined(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for node, n, root, tokens in pdf.itertuples(index=False):
                keys = combinations(tokens.tolist(), k)
                while part := [list(x) for _, x in zip(range(10_000), keys)]:
                    yield pd.DataFrame({"node": node, "n": n, "root": root, "key": part})

    return run


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-copies, the one with the smallest id.

    All columns stay. Texts without words are near-copies of nothing and all stay. Rows without
    an id are told apart by their texts, and stay only if no row of their group has an id. Of
    rows that are equal in id and text one stays."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 1))
    groups = near_copy_groups(docs.select(key.alias("doc_id"), "text"), words, percent)
    kept = written(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id"))
                   .agg(F.count(F.lit(1)).alias("kept_rows")), "kept")
    # Both branches below read the same columns, so that Spark shuffles the texts once.
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("kept_id"))
    once = rows.join(kept.where("kept_rows = 1").select("kept_id"), "kept_id", "left_semi")
    repeated = (rows.join(kept.where("kept_rows > 1").select("kept_id"), "kept_id", "left_semi")
                .withColumn("text_hash", F.xxhash64("row.text")).dropDuplicates(["kept_id", "text_hash"]).drop("text_hash"))
    return once.unionByName(repeated).select("row.*")
