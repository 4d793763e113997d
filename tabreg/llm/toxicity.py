"""Toxicity scores: boosted trees over dense features of a text, calibrated.

The lexicon is learned from labelled texts. Its terms are whole words and beginnings of
words that toxic texts hold far more often than others, so inflected forms are found in any
language. Digits and signs that stand for letters are read as these letters, and a hit in
such a disguise counts as one.

Each labelled text gets its features from a lexicon learned without its own part of the
rows. The trees so see how far a hit can be trusted in a text that nobody has labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import written
from tabreg.llm.texthash import LOWER, Texts, mix, range_hash, texts_of, words_of

PARTS = 4
BEGINNINGS = (3, 4, 5, 6, 7)
NEAR_WORDS = 5
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "euch", "tu", "toi", "vous",
                 "votre", "usted", "ustedes", "vosotros", "ti")
#: Letters that these digits and signs stand for in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FEATURES = ("strongest_hit", "hit_weight_rate", "hits", "hits_near_you", "disguised_hits", "you_rate", "capital_rate",
            "shouting_rate", "sign_rate", "mixed_word_rate", "words")

_FOLD = LOWER.copy()
_FOLD[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]
_IS_DISGUISE = np.zeros(256, bool)
_IS_DISGUISE[[ord(c) for c in DISGUISES]] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True
_BETWEEN = ~(_IS_LETTER | _IS_DISGUISE)
_BETWEEN[48:58] = False
_SHOUT = np.zeros(256, bool)
_SHOUT[[ord("!"), ord("?")]] = True
_SIGN = _BETWEEN.copy()
_SIGN[[9, 10, 11, 12, 13, 32]] = False


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, the text it is in, and its terms (a row for each length of
    beginning, then the whole word); 0 where a word is too short."""
    start, end, at = words_of(texts, _BETWEEN)
    prefix = texts.prefix(_FOLD)
    terms = np.zeros((len(BEGINNINGS) + 1, len(start)), np.uint64)
    for row, size in enumerate(BEGINNINGS):
        long_enough = np.flatnonzero(end - start >= size)
        terms[row, long_enough] = mix(range_hash(prefix, start[long_enough], start[long_enough] + size))
    terms[-1] = mix(range_hash(prefix, start, end) + np.uint64(1))
    return start, end, np.repeat(np.arange(len(at) - 1), np.diff(at)), terms


def _word_names(words: tuple[str, ...]) -> np.ndarray:
    return np.unique(np.concatenate([_terms(t)[3][-1] for t in texts_of(pa.array(words))]))


def _find(names: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The place of each of ``terms`` in the sorted ``names``, or -1."""
    if not len(names):
        return np.full(len(terms), -1)
    at = np.minimum(np.searchsorted(names, terms), len(names) - 1)
    return np.where(names[at] == terms, at, -1)


def _term_counts(wanted):
    """Texts of a batch that hold each term, by part and label: all terms of toxic texts, or
    only the terms ``wanted`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = (batch.column("part").to_numpy() * 2 + batch.column("toxic").to_numpy()).astype(np.int64)
            held: dict[int, list[np.ndarray]] = {}
            for texts in texts_of(batch.column("text")):
                _, _, owner, terms = _terms(texts)
                for i, row in enumerate(range(texts.first, texts.first + len(texts.starts))):
                    a, b = np.searchsorted(owner, [i, i + 1])
                    own = np.unique(terms[:, a:b])
                    held.setdefault(group[row], []).append(own if wanted is None else own[_find(wanted.value, own) >= 0])
            for key, parts in held.items():
                term, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(term), key)), pa.array(term.view(np.int64)), pa.array(n)], names=["key", "term", "n"])

    return run


def _weights(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many times more often toxic texts hold a term, as a logarithm that leans to 0 where
    counts are small. ``counts`` has a column, ``sizes`` an entry, for clean and toxic texts."""
    clean, toxic = counts
    toxic_share = np.maximum(toxic - np.sqrt(toxic), 0.01) / max(sizes[1], 1)
    clean_share = (clean + np.sqrt(clean) + 1) / max(sizes[0], 1)
    return np.log(toxic_share / clean_share)


def learn_lexicon(rows: DataFrame, least_texts: int = 3, least_weight: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Sorted terms, and their weights: a column for each part that is left out, then one for
    all ``rows`` (``text``, ``toxic``, ``part``). A term must be in ``least_texts`` toxic texts.
    The caller bounds the number of rows, and so that of terms."""
    spark = rows.sparkSession
    sizes = np.zeros((PARTS, 2))
    for r in rows.groupBy("part", "toxic").count().collect():
        sizes[r.part, r.toxic] = r["count"]
    schema = "key long, term long, n long"
    often = (rows.where("toxic = 1").mapInArrow(_term_counts(None), schema)
             .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_texts).select("term"))
    terms = np.sort(np.array([r.term for r in often.toLocalIterator()], np.int64).view(np.uint64))
    counts = np.zeros((PARTS, 2, len(terms)))
    found = rows.mapInArrow(_term_counts(spark.sparkContext.broadcast(terms)), schema)
    for r in found.groupBy("key", "term").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.key // 2, r.key % 2, np.searchsorted(terms, np.array([r.term]).view(np.uint64)[0])] = r.n
    total, size = counts.sum(0), sizes.sum(0)
    weights = np.stack([*(_weights(total - counts[p], size - sizes[p]) for p in range(PARTS)), _weights(total, size)], 1)
    keep = weights.max(1, initial=-np.inf) >= least_weight if len(terms) else np.zeros(0, bool)
    return terms[keep], np.where(weights[keep] >= least_weight, weights[keep], 0.0)


def _features(texts: Texts, lexicon: tuple[np.ndarray, np.ndarray], part: np.ndarray, you: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for each text. ``part``: the weights' column to use for it."""
    names, weights = lexicon
    n_texts = len(texts.starts)
    start, end, owner, terms = _terms(texts)
    weight = np.zeros(len(start))
    for row in terms:
        at = _find(names, row)
        hit = np.flatnonzero(at >= 0)
        weight[hit] = np.maximum(weight[hit], weights[at[hit], part[owner[hit]]])
    hit = weight > 0
    is_you = np.isin(terms[-1], you)
    near = np.cumsum(np.concatenate([np.zeros(NEAR_WORDS + 1), is_you, np.zeros(NEAR_WORDS)]))
    near_you = near[2 * NEAR_WORDS + 1:] > near[:len(start)]

    def inside(mask: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(mask[texts.data])])

    disguises, letters = inside(_IS_DISGUISE), inside(_IS_LETTER)
    mixed = (disguises[end] > disguises[start]) & (letters[end] > letters[start])

    def words(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, n_texts)

    def letters_in(mask: np.ndarray) -> np.ndarray:
        total = inside(mask)
        return (total[texts.ends] - total[texts.starts]) / np.maximum(texts.ends - texts.starts, 1)

    strongest = np.zeros(n_texts)
    np.maximum.at(strongest, owner[hit], weight[hit])
    count = words(np.ones(len(start)))
    each = np.maximum(count, 1)
    capital = np.zeros(256, bool)
    capital[65:91] = True
    return np.stack([strongest, words(weight) / each, np.log1p(words(hit)), np.log1p(words(hit & near_you)),
                     np.log1p(words(hit & mixed)), words(is_you) / each, letters_in(capital), letters_in(_SHOUT),
                     letters_in(_SIGN), words(mixed) / each, np.log1p(count)], 1)


def _features_of(lexicon):
    """``FEATURES`` of a text, with the lexicon's weights for its part. Only texts go to Python and
    only features come back. Not deterministic by name, so that a later filter doesn't run it twice."""
    you = _word_names(SECOND_PERSON)

    @F.arrow_udf("array<double>")
    def features(text: pa.Array, part: pa.Array) -> pa.Array:
        parts, found = part.to_numpy(zero_copy_only=False), [np.zeros((0, len(FEATURES)))]
        for texts in texts_of(text):
            found.append(_features(texts, lexicon.value, parts[texts.first:texts.first + len(texts.starts)], you))
        flat = np.concatenate(found)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(FEATURES), pa.int32()), pa.array(flat.ravel()))

    return features.asNondeterministic()


def is_held_out(doc_id: Column | str) -> Column:
    """A fifth of all ids, by checksum. Their labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, keep_row: bool = False) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``) from 0 to 1, as ``labels`` (``doc_id``,
    ``toxic``) marks toxic texts.

    Learns from at most ``max_labelled`` labelled texts, chosen by a hash of their ids, and never
    from held-out ids. Returns per row ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    0.5), and with ``keep_row`` the whole row of ``docs`` as ``row``. A null or empty text has no
    words and is scored as such. A null id counts as held out; repeated rows get the same score.
    Null labels are ignored; an id labelled twice counts as toxic if one label says so. If the
    labels to learn from are all alike or missing, every score is their mean, or 0. No rows give
    no rows."""
    spark = docs.sparkSession
    known = (labels.where("doc_id is not null and toxic is not null").where(~is_held_out("doc_id"))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    part = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(PARTS)).cast("int")
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
                   .select("text", "toxic", part.alias("part")), "labelled")
    lexicon = spark.sparkContext.broadcast(learn_lexicon(rows))
    features = _features_of(lexicon)
    learned = written(rows.select("toxic", "part", array_to_vector(features("text", "part")).alias("features")).coalesce(4),
                      "features")
    seen = {(r.part == 0, r.toxic): r["count"] for r in
            learned.groupBy((F.col("part") == 0).alias("part"), "toxic").count().collect()}
    n_toxic, n_clean = (sum(n for (_, t), n in seen.items() if t == k) for k in (1, 0))

    everything = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    if not n_toxic or not n_clean:
        scored = everything.withColumn("score", F.lit(n_toxic / max(n_toxic + n_clean, 1)))
    else:
        # One part is kept for calibration if it has enough rows of both kinds.
        apart = min(seen.get((True, t), 0) for t in (0, 1)) >= 5 and min(seen.get((False, t), 0) for t in (0, 1)) >= 5
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7, minInstancesPerNode=2,
                              cacheNodeIds=False).fit(learned.where("part > 0") if apart else learned)
        calibrated = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="likelihood").fit(
            trees.transform(learned.where("part = 0") if apart else learned)
            .select("toxic", vector_to_array("probability")[1].alias("raw")))
        found = trees.transform(everything.withColumn("features", array_to_vector(features("row.text", F.lit(PARTS)))))
        found = calibrated.transform(found.withColumn("raw", vector_to_array("probability")[1]))
        # Calibration is flat in places; a small share of the raw value keeps the order there.
        scored = found.withColumn("score", 0.98 * F.col("likelihood") + 0.02 * F.col("raw"))
    return scored.select(*(["row"] if keep_row else []), "doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, with all their columns."""
    return score_toxicity(docs, labels, keep_row=True).where("predicted = 0").select("row.*")
