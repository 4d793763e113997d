import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabreg.llm.packing import TOKENIZER_FILE, WordEncoder, pack
from tabreg.llm.texthash import texts_of

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def ids_of(text):
    return [*Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids, 2]


def test_word_encoder_equals_the_tokenizer():
    rng = random.Random(1)
    signs = [*map(chr, range(0x250)), "'s", "'LL", "'re", "ab", "é", " ", "\n", "<|endoftext|>", "İ", "Σ", "中", "é"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(rng.choices("ab'S.!9 é²\n", k=60)) for _ in range(3000)]
    encoder = WordEncoder(PATH)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for limit in (1 << 20, 500):  # all texts in one run, and in many
        found = [encoder.encode(run) for run in texts_of(pa.array(texts), limit)]
        assert [x.tolist() for ids, sizes in found for x in np.split(ids, np.cumsum(sizes)[:-1])] == [x.ids for x in whole]


def test_round_trip(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["one", "It's", "été", "42", "..."], k=rng.randrange(200)))) for i in range(80)]
    rows += [(100, None), (101, ""), (None, "lone row"), (7, "again"), (200, "long text " * 900)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, ids int").repartition(6)
    pieces = sorted(pack(df, length=256).collect(), key=lambda r: (r.sequence_id, r.offset))
    place, docs = 0, []
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(place, 256) and p.length > 0 and p.offset + p.length <= 256
        place += p.length
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        if p.start == 0:
            docs.append((p.doc_id, b""))
        assert len(docs[-1][1]) == 4 * p.start
        docs[-1] = (docs[-1][0], docs[-1][1] + p.ids)
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((d, np.frombuffer(x, np.uint32).tolist()) for d, x in docs), key=key) == sorted(
        ((d, ids_of(t)) for d, t in rows), key=key)
    assert pack(df.limit(0)).count() == 0
