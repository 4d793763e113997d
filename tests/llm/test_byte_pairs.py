import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabreg.llm import byte_pairs
from tabreg.llm.byte_pairs import TOKENIZER_FILE, BytePairEncoder, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
SIGNS = [*map(chr, range(0x180)), "'s", "'LL", "'re", "'ll", "'ve", "'", "'", " ", " ", " ", "\n", "\n", "ab", "the", " of",
         "<|endoftext|>", "<|endof", "text|>", "é", "中文", "한", " ", "　", "\u0085", "😀", "٣", "½", "é"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(PATH)


def ids_of(encoder, texts):
    return [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(pa.array(texts, pa.string()))]


def test_ids_equal_the_library_s(library, encoder):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(6000)]
    texts += ["".join(rng.choices("abt'sdS.! \n", k=60)) for _ in range(4000)]
    texts += ["x" * 500, "-" * 3000, "abcde" * 900, "été" * 200, " " * 999, "", None]
    expected = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert ids_of(encoder, texts) == expected
    assert [encoder.decode(x) for x in encoder.encode(pa.array(texts))] == [
        library.decode(x, skip_special_tokens=False) for x in expected]


def test_every_character_is_split_as_by_the_library(library, encoder):
    points = [*range(1, 0xD800), *range(0xE000, 0x110000)]
    texts = [" ".join(f"a{chr(p)}{chr(p)} 1{chr(p)}" for p in points[i:i + 500]) for i in range(0, len(points), 500)]
    assert ids_of(encoder, texts) == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_long_and_short_words_are_merged_alike(encoder):
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshr .-=é", k=rng.randrange(1, 45))).encode() for _ in range(2000)]
    assert encoder.encode_short(words) == [encoder.encode_long(w) for w in words]


def test_long_texts_are_cut_without_effect(encoder, monkeypatch):
    rng = random.Random(4)
    text = [" ".join(rng.choices(["It's", "\n", "", "42", "one", "<|endoftext|>", "é."], k=60_000))]
    whole = ids_of(encoder, text)
    monkeypatch.setattr(byte_pairs, "_LONG_TEXT", 5000)
    assert ids_of(encoder, text) == whole


def test_unknown_ids_and_broken_characters(library, encoder):
    ids = [50256, 50300, 2**32 - 1, *library.encode("é😀").ids[:-1]]
    assert encoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_a_table(spark):
    rows = [(1, "It's one"), (1, "It's one"), (2, None), (3, ""), (None, "lone row"), (4, "long text, " * 20000)]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, ids int").repartition(3)
    back = encode(docs, decoded=True).collect()
    assert sorted(back, key=str) == sorted(decode(encode(docs)).collect(), key=str)
    assert sorted(((r.doc_id, r.text) for r in back), key=str) == sorted(((d, t or "") for d, t in rows), key=str)
    assert decode(encode(docs.limit(0))).count() == 0
