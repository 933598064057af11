"""Token counts against the tokenizers library itself."""

import os

import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillsight.llm.token_counts import count_tokens

TEXTS = [
    *ODD_TEXTS,
    prose(1, 900),
    "it's we'll 'S ''s  two   spaces\n\n end \n",
    "ünï çødé 12³ ½ 中文字 かな 한국어  x  \x1c\x1f \x85",
    "new letters Ᲊ Ɤ 𝒳 𐵀",
    "a <|endoftext|><|endoftext|> b <|endoftext",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    for cached in (0, 1000):
        got = {r.doc_id: r for r in count_tokens(documents(spark, TEXTS), tokenizer_file, cached=cached).collect()}
        assert len(got) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
            assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 512), text


def test_empty_table_and_repeated_ids(spark, tokenizer_file):
    docs = documents(spark, ["one two", "three"])
    assert count_tokens(docs.where("doc_id < 0"), tokenizer_file).count() == 0
    assert count_tokens(docs.union(docs), tokenizer_file).count() == 4


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, ["a"]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
