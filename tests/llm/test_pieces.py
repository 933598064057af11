"""Piece ids against the sentencepiece library, whole and in parts."""

import os
import random

import pytest

from tests.llm.rows import ODD_TEXTS, WORDS, documents, prose
from tillsight.llm.pieces import Pieces, combine, decode_pieces, encode_pieces, ends_of_parts


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model_file):
    with open(model_file, "rb") as f:
        return Pieces(f.read())


def odd_text(r):
    parts = [*WORDS, " ", "  ", "     ", "\n", "\t", "é", "中文", "🙂", "aaaaaaa", "thethethe", "Ñ!!", "1234567", "----", "ing", "er", "tion", "\x00"]
    return "".join(r.choice(parts) for _ in range(r.randrange(60)))


def test_parts_of_any_length_give_the_library_ids(pieces):
    r = random.Random(4)
    for k in range(300):
        text = odd_text(r) or "x"
        assert pieces.packed(text) == b"".join(i.to_bytes(4, "little") for i in pieces.library.encode(text))
        line, n = "▁" + text.replace(" ", "▁"), r.choice([1, 2, 3, 7, 20, 50])
        reach = 2 * pieces.longest
        cuts = [(line[max(0, i - reach) : i], line[i : i + n], line[i + n : i + n + reach]) for i in range(0, len(line), n)]
        matrices = [pieces.transfer(*c) for c in cuts]
        ids = [i for c, (a, b) in zip(cuts, ends_of_parts(matrices)) for i in pieces.trace(*c, a, b)]
        assert ids == pieces.library.encode(text), (text, n)
        if len(matrices) > 2:
            a, b, c = matrices[:3]
            assert combine(combine(a, b), c) == combine(a, combine(b, c))


def test_encoding_and_round_trip(spark, pieces, model_file):
    texts = [*ODD_TEXTS, prose(1, 900), "  two  blanks \n and ▁ end  "]
    for part_chars in (50_000, 333):
        encoded = encode_pieces(documents(spark, texts), model_file, part_chars)
        rows = sorted(decode_pieces(encoded, model_file).collect())
        for i, text in enumerate(texts):
            own = [r for r in rows if r.doc_id == i]
            assert [r.part for r in own] == list(range(len(own))) and own
            assert [x for r in own for x in r.ids] == pieces.library.encode(text or "")
            assert "".join(r.text for r in own) == (text or "").replace("▁", " ")


def test_empty_and_repeated_tables(spark, model_file):
    docs = documents(spark, ["one two", "three " * 30])
    assert encode_pieces(docs.where("doc_id < 0"), model_file).count() == 0
    assert encode_pieces(docs.union(docs), model_file, 100).count() == 6
    ids = spark.createDataFrame([(1, 0, None), (2, 0, []), (3, 1, [9038])], "doc_id long, part int, ids array<int>")
    assert [r.text for r in sorted(decode_pieces(ids, model_file).collect())][:2] == [None, ""]
