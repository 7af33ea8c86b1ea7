"""Number of BPE tokens of every text, without building token lists."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.bpe import merge_table

#: How byte-level BPE vocabularies cut a text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces whose counts a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
#: Characters cut into pieces at once, if no single text is longer.
CHUNK = 500_000


class TokenCounter:
    """Counts tokens of texts with one byte-level BPE file.

    No token crosses a single space that stands between two other characters, so a text is
    cut there and the counts of its pieces add up; counts of seen pieces are remembered.
    A text with a run of spaces is counted as one piece.  Strings of special tokens inside
    a text count as that one token, as the tokenizers library has it.
    """

    def __init__(self, path: str):
        self.table = merge_table(path)
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)) or r"(?!)")
        self.after_space: dict[str, int] = {}

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        words: list[bytes] = []
        ends, specials = [0], []
        for piece in pieces:
            parts = self.special.split(piece) if any(s in piece for s in self.table.special) else [piece]
            for part in parts:
                words.extend(word.encode() for word in PRE_TOKEN.findall(part))
            ends.append(len(words))
            specials.append(len(parts) - 1)
        sizes = self.table.merge(words)[1]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return (np.diff(before[ends]) + specials).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; only some texts are in pieces at a time."""
        chunk = np.cumsum([len(text) for text in texts]) // CHUNK
        cuts = [*np.flatnonzero(np.diff(chunk, prepend=-1)).tolist(), len(texts)]
        return [n for a, b in pairwise(cuts) for n in self._count(texts[a:b])]

    def _count(self, texts: list[str]) -> list[int]:
        cut = [[text] if "  " in text else text.split(" ") for text in texts]
        totals = self._count_pieces([pieces[0] for pieces in cut])
        if len(self.after_space) > REMEMBERED_PIECES:
            self.after_space.clear()
        new = list(set().union(*[pieces[1:] for pieces in cut]).difference(self.after_space))
        self.after_space.update(zip(new, self._count_pieces([" " + piece for piece in new]), strict=True))
        known = self.after_space.__getitem__
        return [total + sum(map(known, pieces[1:])) for total, pieces in zip(totals, cut, strict=True)]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(df: DataFrame, tokenizer_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of column ``text``; a null text has none.

    ``tokenizer_path`` names a byte-level BPE file in tokenizers format that every executor
    can read.  Begin and end tokens are not counted and nothing is truncated.
    """
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(tokenizer_path).count(texts.fillna("").tolist()), dtype="int64")

    return df.withColumn(into, tokens(F.col(text)))
