"""Spelling variants: words that differ by one letter from a much more frequent word.

Two words that differ by one inserted, deleted or replaced letter are equal outside one third of
the longer word. So each word is listed under what is left of it without its first, second or last
third, both as the longer word and as the shorter one, and only words listed together are compared.

The comparison works on matrices of code points, padded at the end and at the beginning. A block of
words is compared with the same block moved on by one, two and more places: the common beginning and
the common end of two words together reach the longer length less one exactly if a single edit lies
between them. Long lists are cut into blocks, and every two blocks of a list are a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import written

WORD_PATTERN = "[A-Za-z\\u00C0-\\u00FF]+"
BLOCK = 2048
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every word of every text of ``docs``: runs of Latin letters, A-Z in lower
    case. A null text has none."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD_PATTERN), F.lit(0))
    return docs.select("doc_id", F.explode(words).alias("word"))


def _matrix(words: list[str], sizes: np.ndarray, at_end: bool) -> np.ndarray:
    """Code points of each word in a row, with zeros behind or before them."""
    width = int(sizes.max())
    place = np.arange(width)
    out = np.zeros((len(words), width), np.uint32)
    inside = place >= width - sizes[:, None] if at_end else place < sizes[:, None]
    out[inside] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return out


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many columns from the left on two rows agree."""
    same = a == b
    return np.where(same.all(1), a.shape[1], same.argmin(1))


def _pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose words are one edit apart. Rows of a list (``list_id``, ``tile``) are neighbours."""
    words, size = rows["word"].tolist(), rows["size"].to_numpy()
    begin, end = _matrix(words, size, False), _matrix(words, size, True)[:, ::-1]
    longer, block, third = rows["longer"].to_numpy(), rows["block"].to_numpy(), rows["third"].to_numpy()
    group = rows.groupby(["list_id", "tile"], sort=False).ngroup().to_numpy()
    across = rows["tile_across"].to_numpy()
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, int(np.bincount(group).max())):
        a = np.flatnonzero(group[:-step] == group[step:])
        b = a + step
        # In a tile of two blocks only pairs across them are new; shorter pairs have their own list.
        wanted = (np.maximum(size[a], size[b]) == longer[a]) & (~across[a] | (block[a] != block[b]))
        a, b = a[wanted], b[wanted]
        shared = np.minimum(_agreeing(begin[a], begin[b]), np.minimum(size[a], size[b]))
        ending = np.minimum(_agreeing(end[a], end[b]), np.minimum(size[a], size[b]))
        # The edit lies in one third of the longer word, so each pair counts in one list only.
        near = (shared + ending >= longer[a] - 1) & (shared * 3 // longer[a] == third[a])
        left.append(a[near])
        right.append(b[near])
    a, b = np.concatenate(left), np.concatenate(right)
    return np.concatenate([a, b]), np.concatenate([b, a])


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word the number of near words in its lists, and the most frequent of them."""

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        word, near = _pairs(rows)
        pairs = pd.DataFrame({"word": rows["word"].to_numpy()[word], "form": rows["word"].to_numpy()[near],
                              "form_n": rows["n"].to_numpy()[near]})
        pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
        best = pairs.drop_duplicates("word")
        return best.assign(n_near=pairs.groupby("word", sort=True).size().to_numpy())[["word", "n_near", "form_n", "form"]]

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        # The last list may go on in the next batch.
        last = (rows["list_id"] == rows["list_id"].iloc[-1]) & (rows["tile"] == rows["tile"].iloc[-1])
        rest = rows[last].reset_index(drop=True)
        if not last.all():
            yield found(rows[~last].reset_index(drop=True))
    if rest is not None:
        yield found(rest)


def _lists(words: DataFrame) -> DataFrame:
    """Each word under what is left of it without one third; lists of one word are left out.

    Thirds are those of the longer word of a pair, ``longer``: the word itself or one letter more."""
    thirds = words.select("word", "n", F.char_length("word").alias("size"))
    thirds = thirds.select("*", F.explode(F.array(F.col("size"), F.col("size") + 1)).alias("longer"))
    thirds = thirds.select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("third"))
    # Place p of the longer word lies in third p * 3 // longer.
    rest = F.concat(F.expr("left(word, int(ceil(third * longer / 3)))"),
                    F.expr("right(word, longer - int(ceil((third + 1) * longer / 3)))"))
    listed = thirds.withColumn("list_id", F.concat_ws(" ", "longer", "third", rest))
    sizes = listed.groupBy("list_id").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    blocks = F.ceil(F.col("words") / BLOCK).cast("int")
    listed = listed.join(sizes, "list_id").withColumn("blocks", blocks)
    listed = listed.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    tiles = listed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return tiles.select("list_id", (low * F.col("blocks") + high).alias("tile"), (low != high).alias("tile_across"),
                        "longer", "third", "block", "size", "word", "n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where ``forms`` (word, form) lead to in the end. Each round doubles the steps
    taken, and a form is several times as frequent as its word, so there are few."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        if joined.where("moved").isEmpty():
            return joined.select("word", "root")
        roots = joined.select("word", "root")


def spelling_forms(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of a corpus by spelling. ``words`` has a row with ``word`` for each occurrence.

    Takes part: every word of at least ``least_length`` code points and ``least_count`` occurrences.
    Near words differ by one inserted, deleted or replaced code point. Returns per word ``form``, its
    most frequent near word (ties: the first in code-point order) if that is at least ``times`` as
    frequent, else null; ``root``, where following forms ends (the word itself without a form); ``n``,
    its occurrences; ``n_near``, the number of near words; ``form_n``, the occurrences of ``form``.

    Null words are ignored, as are other columns. No words give no rows."""
    if least_length < 3 or times < 2:
        raise ValueError("words need at least three letters, and forms must be more frequent than their variants")
    counted = written(words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                      .where((F.col("n") >= least_count) & (F.char_length("word") >= least_length)), "words")
    lists = _lists(counted).repartition("list_id", "tile").sortWithinPartitions("list_id", "tile")
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best")
    near = (lists.mapInPandas(_near_words, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best))
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    found = written(counted.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n")), "spelling")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
