"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are those the ``tiktoken`` library gives without special tokens.
Long texts are encoded in parts, cut only where the split pattern cuts too,
so memory and the regex engine's stack stay bounded and the ids stay the same.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsieve.llm.tables import hand_over_texts

#: How the rank files expect a text to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 200_000

# Unicode white space, as the split pattern's \s has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_END = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")
_LONG_GAP = re.compile(f"[{_SPACE}]{{{PART_CHARS},}}")


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a long text before white space that follows a word, where a match
    of the split pattern always ends. A very long run of white space comes by
    itself, marked True: it is one match, but for its last character if a word
    follows, which is matched with or before that word."""
    at = 0
    while at < len(text):
        gap = _LONG_GAP.search(text, at) if len(text) - at > PART_CHARS else None
        stop = gap.start() if gap else len(text)
        while at < stop:
            cut = _WORD_END.search(text, at + PART_CHARS, stop) if stop - at > PART_CHARS else None
            end = cut.start() if cut else stop
            yield text[at:end], False
            at = end
        if gap:
            at = gap.end() - (gap.end() < len(text))
            yield text[gap.start() : at], True


def encode_text(text: str | None, bpe: tiktoken.Encoding) -> np.ndarray:
    if not text:
        return np.zeros(0, dtype=np.int32)
    if len(text) <= PART_CHARS:
        return bpe.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
    ids = [bpe._encode_single_piece(part) if whole else bpe.encode_to_numpy(part, disallowed_special=()) for part, whole in parts(text)]
    return np.concatenate([np.asarray(x, dtype=np.int32) for x in ids])


def encode(docs: DataFrame, rank_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array, empty for a null or empty
    text. The rank file is read here and sent to the executors."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    hand_over_texts(docs)
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        bpe = encoding(ranks.value)
        return pd.Series([encode_text(t, bpe) for t in texts], dtype=object)

    return docs.withColumn(to, ids(F.col(text)))


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for. They need not be
    valid UTF-8, as a token can end inside a character. Null ids give null."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    hand_over_texts(docs)
    @F.pandas_udf("binary")
    def raw(tokens: pd.Series) -> pd.Series:
        bpe = encoding(ranks.value)
        return pd.Series([None if t is None else bpe.decode_bytes(t.tolist()) for t in tokens], dtype=object)

    return docs.withColumn(to, raw(F.col(ids)))
