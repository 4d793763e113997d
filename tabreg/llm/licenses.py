"""Licence notices in texts, found paragraph by paragraph with a trained linear classifier.

Features are the words, word pairs and word triples that occur in templates of known notices.
The classifier (multinomial logistic regression) learns from varied templates, from notices of
other licences as the unknown class, and from ordinary paragraphs of the corpus. Its
probabilities are calibrated on varied templates it hasn't seen. A family is named only if its
calibrated probability says so and one of its templates resembles the paragraph. A paragraph that
resembles no template at all isn't a notice.

Some licences differ from another in a single word, such as Affero or NonCommercial. A family is
only named if its templates hold the same words of this kind as the paragraph. A tag that gives
a licence's short identifier is taken at its word.

A paragraph is a line, or several neighbouring lines over which a notice is wrapped.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.license_templates import IDENTIFIERS, OTHER_NOTICES, TEMPLATES
from tabreg.llm.texthash import BASE, LOWER, Texts, mix, range_hash, texts_of, words_of

NONE, UNKNOWN = "none", "unknown"
SURELY_NONE = 0.8  # below it, the templates decide whether a paragraph is a notice
CLASSES = [NONE, UNKNOWN, *TEMPLATES]
_DECIDING = re.compile(r"(?P<affero>affero|agpl)|(?P<lesser>lesser|lgpl|library general public)|(?P<nc>non-?commercial|(?<=-)nc\b)"
                       r"|(?P<sa>share-?alike|(?<=-)sa\b)|(?P<nd>no-?deriv|(?<=-)nd\b)", re.IGNORECASE)
_TAG = re.compile(r"SPDX-License-Identifier:\s*\(?([\w.+-]+)(?!.*\b(?:AND|OR|WITH)\b)", re.IGNORECASE)
_BETWEEN = np.ones(256, bool)
_BETWEEN[48:58] = _BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False


@dataclass
class Paragraphs:
    """Lines of a run of texts: bounds in bytes, owning text, number of words, and the n-grams
    with the line each is in. Also the line of each word, and all pairs of neighbouring words,
    those that span a line break included."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    size: np.ndarray
    grams: np.ndarray
    line: np.ndarray
    word_line: np.ndarray
    pairs: np.ndarray


def paragraphs_of(texts: Texts) -> Paragraphs:
    breaks = np.flatnonzero(texts.data == 10)
    start, end, at = words_of(texts, _BETWEEN)
    words = mix(range_hash(texts.prefix(LOWER), start, end))
    before = np.searchsorted(breaks, start)
    line = before + np.repeat(np.arange(len(at) - 1), np.diff(at))
    count = len(breaks) + len(texts.starts)
    grams, lines, joined, pairs = [words], [line], words, words[:0]
    for n in (1, 2):
        joined = mix(joined[:-1] * np.uint64(BASE) + words[n:])
        pairs = joined if n == 1 else pairs
        whole = line[n:] == line[:-n]
        grams.append(joined[whole])
        lines.append(line[n:][whole])
    owner = np.repeat(np.arange(len(texts.starts)), np.diff(np.searchsorted(breaks, np.append(texts.starts, len(texts.data)))) + 1)
    return Paragraphs(np.sort(np.append(texts.starts, breaks + 1)), np.sort(np.append(texts.ends, breaks)), owner,
                      np.bincount(line, minlength=count), np.concatenate(grams), np.concatenate(lines), line, pairs)


def _lines(lines: list[str]) -> Paragraphs:
    """Each of ``lines`` as one paragraph."""
    return paragraphs_of(next(texts_of(pa.array(["\n".join(x.replace("\n", " ") for x in lines)]))))


def _word_pairs(text: str) -> set[int]:
    """Names of the pairs of neighbouring words in a single line."""
    n = _lines([text])
    return set(n.grams[n.size[0]:2 * n.size[0] - 1].tolist() or n.grams.tolist())


@lru_cache
def _template_pairs(family: str) -> list[set[int]]:
    return [_word_pairs(t.replace("{}", "")) for t in (OTHER_NOTICES if family == UNKNOWN else TEMPLATES[family])]


def template_likeness(text: str, *families: str) -> float:
    """The largest share of a template's word pairs that the text holds."""
    own = _word_pairs(text)
    return max(len(own & pairs) / len(pairs) for family in families for pairs in _template_pairs(family))


@lru_cache
def _template_index() -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted word pairs of all templates, and for each template which of them it holds."""
    sets = [np.array(sorted(pairs), np.uint64) for family in CLASSES[1:] for pairs in _template_pairs(family)]
    known = np.unique(np.concatenate(sets))
    return known, [np.isin(known, pairs) for pairs in sets]


def wrapped_paragraphs(found: Paragraphs) -> list[tuple[int, int]]:
    """First and last line of all places where neighbouring lines together hold half of a
    template's word pairs close to each other. Blank lines end a paragraph."""
    known, templates = _template_index()
    new = found.size == 0
    new[1:] |= found.text[1:] != found.text[:-1]
    block, line = np.cumsum(new), found.word_line
    at = np.minimum(np.searchsorted(known, found.pairs), len(known) - 1)
    hits = np.flatnonzero((known[at] == found.pairs) & (block[line[1:]] == block[line[:-1]]))
    places = set()
    for holds in templates:
        place, size = hits[holds[at[hits]]], int(holds.sum())
        half = (size + 1) // 2
        first, last = place[:max(len(place) - half + 1, 0)], place[half - 1:] + 1
        near = (last - first <= 2 * size + 4) & (block[line[first]] == block[line[last]])
        first, last = first[near], last[near]
        if len(first):
            apart = first[1:] > last[:-1]
            a, b = line[first[np.append(True, apart)]], line[last[np.append(apart, True)]]
            places.update(zip(a[a < b].tolist(), b[a < b].tolist()))
    return sorted(places)


def _text(texts: Texts, found: Paragraphs, first: int, last: int) -> str:
    return texts.data[found.start[first]:found.end[last]].tobytes().decode()


def _ordinary_lines(column: pa.Array) -> set[str]:
    """Lines that aren't blank or a part of a wrapped notice."""
    out = set()
    for texts in texts_of(column):
        found = paragraphs_of(texts)
        usual = found.size > 0
        for a, b in wrapped_paragraphs(found):
            if template_likeness(_text(texts, found, a, b), *TEMPLATES) >= 0.5:
                usual[a:b + 1] = False
        out.update(_text(texts, found, i, i) for i in np.flatnonzero(usual).tolist())
    return out


def _pairs_held(text: str, family: str) -> int:
    """The largest number of a template's word pairs that the text holds."""
    own = _word_pairs(text)
    return max(len(own & pairs) for pairs in _template_pairs(family))


def _varied(notice: str, prose: list[str], rng: random.Random) -> str:
    """The notice with some words left out, and at times with ordinary words around it. Ordinary
    words also stand for names."""
    names = rng.choice(prose).split() if prose else ["Own"]
    notice = notice.replace("{}", " ".join(names[:rng.randrange(1, 3)]))
    words = [w for w in notice.split() if rng.random() > rng.choice((0, 0, 0.1, 0.2))]
    for side in (0, len(words)):
        if prose and rng.random() < 0.3:
            extra = rng.choice(prose).split()[:rng.randrange(1, 12)]
            words[side:side] = extra
    return " ".join(words)


@dataclass
class Classifier:
    """Sorted n-grams, a row of weights for each, and the classes' intercepts."""

    grams: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def hits(self, found: Paragraphs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, feature and value of each known n-gram. Other words weaken a line's features."""
        at = np.minimum(np.searchsorted(self.grams, found.grams), len(self.grams) - 1)
        known = np.flatnonzero(self.grams[at] == found.grams)
        line = found.line[known]
        return line, at[known], 1 / np.sqrt(found.size[line])

    def probabilities(self, found: Paragraphs) -> np.ndarray:
        line, feature, value = self.hits(found)
        logits = np.stack([np.bincount(line, self.weights[feature, c] * value, len(found.start)) + self.intercepts[c]
                           for c in range(len(self.intercepts))], 1)
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train(docs: DataFrame, sample_docs: int = 300, sample_lines: int = 3000, variants: int = 40, seed: int = 11) -> Classifier:
    """Fit on variants of all templates, and on at most ``sample_lines`` paragraphs of at most
    ``sample_docs`` documents, chosen by a hash of their ids. Paragraphs of the sample that
    resemble a template aren't used as ordinary text."""
    spark, rng = docs.sparkSession, random.Random(seed)
    ids = [r.doc_id for r in docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
           .limit(sample_docs).collect()]
    texts = docs.where(F.col("doc_id").isin(ids)).select("text").limit(2 * sample_docs).collect() if ids else []
    prose = sorted(_ordinary_lines(pa.array([r.text for r in texts], pa.string())))
    rng.shuffle(prose)
    prose = [p for p in prose[:sample_lines] if template_likeness(p, *TEMPLATES) < 0.5]
    rows = [(CLASSES.index(f), _varied(t, prose, rng)) for f, ts in TEMPLATES.items() for t in ts for _ in range(variants)]
    rows += [(CLASSES.index(UNKNOWN), _varied(t, prose, rng)) for t in OTHER_NOTICES for _ in range(variants)]
    rows += [(CLASSES.index(NONE), p) for p in ["", *prose]]
    rng.shuffle(rows)

    known = [t for ts in TEMPLATES.values() for t in ts] + OTHER_NOTICES
    grams = np.unique(_lines(known).grams)
    labels, cut = np.array([label for label, _ in rows]), len(rows) * 3 // 4
    line, feature, value = Classifier(grams, np.zeros(0), np.zeros(0)).hits(_lines([t for _, t in rows[:cut]]))
    features: list[dict[int, float]] = [{} for _ in range(cut)]
    for i, f, v in zip(line.tolist(), feature.tolist(), value.tolist()):
        features[i][f] = v
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(spark.createDataFrame(
        [(float(y), Vectors.sparse(len(grams), x)) for y, x in zip(labels, features)], ["label", "features"]).coalesce(2))
    weights, intercepts = model.coefficientMatrix.toArray().T, model.interceptVector.toArray()

    # Calibration: the temperature with the least loss on the rows held back.
    held = _lines([t for _, t in rows[cut:]])

    def loss(scale: float) -> float:
        likely = Classifier(grams, weights * scale, intercepts * scale).probabilities(held)
        return -np.log(likely[np.arange(len(likely)), labels[cut:]] + 1e-12).sum()

    scale = min((0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.4, 2.0), key=loss)
    return Classifier(grams, weights * scale, intercepts * scale)


def _deciding(text: str) -> frozenset[str]:
    return frozenset(m.lastgroup for m in _DECIDING.finditer(text))


@lru_cache
def _families_with(deciding: frozenset[str]) -> list[int]:
    """Classes of the families with templates that hold just these deciding words."""
    return [i for i, family in enumerate(CLASSES) if i > 1 and deciding in map(_deciding, TEMPLATES[family])]


def _tagged_family(text: str) -> str | None:
    """The family that a tag in the text names; unknown for another one or for several."""
    if "spdx-license-identifier" not in text.lower():
        return None
    tag = _TAG.search(text)
    return next((family for family, start in IDENTIFIERS.items() if tag and re.fullmatch(start, tag[1], re.IGNORECASE)), UNKNOWN)


def _judged(likely: np.ndarray, text: str) -> tuple[str, float, float] | None:
    """Family, probability and likeness of a paragraph, if it is a notice."""
    best = 2 + int(likely[2:].argmax())
    if tagged := _tagged_family(text):
        return tagged, float(likely[CLASSES.index(tagged)]), template_likeness(text, tagged)
    if likely[0] >= SURELY_NONE:
        return None
    if possible := _families_with(_deciding(text)):
        best = max(possible, key=likely.__getitem__)
        likely = likely / (likely[:2].sum() + likely[possible].sum())
    likeness = template_likeness(text, CLASSES[best])
    named = bool(possible) and likely[best] >= 0.5 and likeness >= 0.5
    if not named and template_likeness(text, CLASSES[best], UNKNOWN) < 0.5:
        return None
    return CLASSES[best] if named else UNKNOWN, float(likely[best]), likeness


def _notices(classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tag = classifier.value, np.uint64(min(_word_pairs("SPDX License")))
        for batch in batches:
            docs, rows = batch.column("doc_id").to_pylist(), []
            for texts in texts_of(batch.column("text")):
                found = paragraphs_of(texts)
                likely = model.probabilities(found)
                first = np.searchsorted(found.text, np.arange(len(texts.starts)))
                is_place = (likely[:, 0] < SURELY_NONE) & (found.size > 0)
                is_place[found.word_line[1:][found.pairs == tag]] = True
                places = [(i, i) for i in np.flatnonzero(is_place).tolist()]
                odds = [likely[i] for i, _ in places]
                if wrapped := wrapped_paragraphs(found):
                    odds += [*model.probabilities(_lines([_text(texts, found, a, b) for a, b in wrapped]))]
                notices = []
                for (a, b), p in zip(places + wrapped, odds):
                    text = _text(texts, found, a, b)
                    if verdict := _judged(p, text):
                        held = _pairs_held(text, verdict[0])
                        # A notice in one line isn't widened for a chance pair in the next.
                        if a == b or max(_pairs_held(x, verdict[0]) for x in text.split("\n")) < 0.75 * held:
                            notices.append((-held, b - a, a, text, verdict))
                # Of places that overlap, the one that holds most of a template is the notice.
                taken = np.zeros(len(found.start), bool)
                for _, more, a, text, verdict in sorted(notices):
                    if not taken[a:a + more + 1].any():
                        taken[a:a + more + 1] = True
                        rows.append((docs[texts.first + found.text[a]], a - int(first[found.text[a]]), text, *verdict))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                                             names=["doc_id", "paragraph", "text", "family", "probability", "likeness"])

    return run


def license_notices(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``docs`` (``doc_id``, ``text``) that state a licence.

    Returns per notice ``doc_id``, ``paragraph`` (number of its first line, from 0), its ``text``, the
    ``family``, and the calibrated ``probability`` and template ``likeness`` of the nearest family.
    A notice of which no family is sure has the family ``unknown``. A null or empty text has no
    notices. Repeated rows give theirs each; ids may be null. Other columns are ignored. No rows
    give no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_notices(docs.sparkSession.sparkContext.broadcast(train(docs))),
                           "doc_id long, paragraph long, text string, family string, probability double, likeness double")
