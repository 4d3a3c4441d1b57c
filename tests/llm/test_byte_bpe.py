import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlens.llm.byte_bpe import Encoder, MergeList, WordCache, decode, encode_texts, parts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Fragments that meet at every kind of border; the texts are made up.
FRAGMENTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "'s", "'re", "'", "é", "1", "23", "!", "###", "<|endoftext|>",
             "<|", "|>", "\x85", "日本", "😀", " \n"]


def test_equals_the_library_whatever_the_block_size():
    merges, library = MergeList(PATH), Tokenizer.from_file(PATH)
    words, rng = WordCache(merges), random.Random(5)
    texts = ["".join(rng.choice(FRAGMENTS) * rng.choice([1, 1, 9]) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += ["a" * 5000, "".join(rng.choices("theinagor", k=9000)), " " * 3000 + "x", "=-" * 2000]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        for block, step in ((1 << 15, 1 << 17), (8, 5)):
            encoder = Encoder(merges, words, block)
            out = [p for part in parts(text, step) for p in encoder.feed(part)] + [*encoder.finish()]
            assert np.frombuffer(b"".join(out), "<u4").tolist() == want, text
        assert "".join(decode(merges, out)) == library.decode(want, skip_special_tokens=False)


def test_rows(spark):
    rows = [(1, "over the sea", "x"), (1, "over the sea", "y"), (2, "", None), (3, None, None), (None, "ä", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    out = encode_texts(docs, PATH).orderBy("doc_id", "n_tokens").collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [r.decoded for r in out] == ["ä", "over the sea", "over the sea", "", ""]
    assert [r.n_tokens for r in out[-2:]] == [0, 0] and {r.ids_sha256 for r in out[-2:]} == {empty}
    assert out[1].tokens == Tokenizer.from_file(PATH).encode("over the sea").ids
    assert encode_texts(docs.where(F.lit(False)), PATH).count() == 0
