"""Token counts of whole documents without moving a word between machines.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then encodes each on its
own, so a document's count is the sum over its pre-tokens. Lengths come from two tiers:

1. a broadcast table of frequent pre-tokens: the tokenizer's own vocabulary, which lists
   the most frequent strings in order. Its size is that of the vocabulary, not of the data;
2. a cache in each Python worker, filled by encoding every missing pre-token once.
"""

from __future__ import annotations

import json

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import map_texts, text_or_empty

# The split pattern of byte-level BPE tokenizers.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Code points that every Unicode version puts in the same class. A text with any other
# code point is encoded by the tokenizer itself.
SETTLED = r"\x00-՗‐-‧‰-⁞₠-₿ぁ-ゖァ-ヺ一-龥가-힣"

CACHED_LENGTH = 64  # longer pre-tokens are rare; encoding them again bounds the cache's memory


class PreTokenLengths(dict):
    """Tokens per pre-token: the broadcast table, then what this worker had to encode."""

    def __init__(self, frequent: dict[str, int], tokenizer, cached: int):
        super().__init__(frequent)
        self.frequent, self.tokenizer, self.room = frequent, tokenizer, len(frequent) + cached

    def __missing__(self, pre_token: str) -> int:
        n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        if len(pre_token) <= CACHED_LENGTH:
            if len(self) >= self.room:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = n
        return n


def frequent_lengths(tokenizer) -> dict[str, int]:
    """Tokens of each vocabulary entry that is one whole pre-token."""
    whole = regex.compile(PRE_TOKENS)
    texts = {tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())}
    kept = [t for t in texts if "�" not in t and len(t) <= CACHED_LENGTH and whole.fullmatch(t)]
    return {t: len(e.ids) for t, e in zip(kept, tokenizer.encode_batch(kept, add_special_tokens=False))}


def count_tokens(
    df: DataFrame,
    tokenizer_file: str,
    limit: int = 512,
    cached: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``df``.

    ``tokenizer_file`` is a byte-level BPE ``.json`` file; other kinds raise ValueError.
    Counts equal those of the tokenizers library without added special tokens; a special
    token's text inside a document counts as that one token. Null and empty texts have
    0 bytes and 0 tokens. Rows with the same id each give a row; other columns are ignored.
    ``cached`` bounds the pre-tokens that one worker remembers.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    spec = json.loads(source)
    splitter = spec.get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("count_tokens needs a byte-level BPE tokenizer without a normalizer")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = "|".join(regex.escape(t["content"]) for t in spec.get("added_tokens", []))
    shared = df.sparkSession.sparkContext.broadcast((tokenizer.to_str(), frequent_lengths(tokenizer)))
    whole = rf"[^{SETTLED}]" + (f"|{added}" if added else "")

    def counts(ids: list, texts: list[str]):
        lengths, pieces, by_library = _worker_state(shared, cached, whole)
        for i, text in zip(ids, texts):
            if by_library(text):
                yield i, len(lengths.tokenizer.encode(text, add_special_tokens=False).ids)
            else:
                yield i, sum(map(lengths.__getitem__, pieces(text)))

    id_type = df.select(id_col).schema[0].dataType.simpleString()
    sized = df.select(
        F.struct(F.col(id_col).alias("id"), F.octet_length(text_or_empty(text_col)).cast("long").alias("n")).alias("of"),
        F.col(text_col).alias("text"),
    )
    schema = f"of struct<id:{id_type},n:bigint>, n_tokens bigint"
    return map_texts(sized, schema, counts, "of", "text", as_bytes=False).select(
        F.col("of.id").alias("doc_id"),
        F.col("of.n").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


_STATE: dict = {}


def _worker_state(shared, cached: int, whole: str):
    """The lengths of this Python worker, kept from task to task."""
    key = (shared.value[0], cached)
    if _STATE.get("key") != key:
        from tokenizers import Tokenizer

        lengths = PreTokenLengths(shared.value[1], Tokenizer.from_str(shared.value[0]), cached)
        _STATE.update(key=key, state=(lengths, regex.compile(PRE_TOKENS).findall, regex.compile(whole).search))
    return _STATE["state"]
