"""Packing of tokenised documents into as few fixed-size sequences as possible.

Lengths are whole numbers up to the sequence size, so a corpus of any size is described by
how many pieces there are of each length.  That table is solved by linear grouping: large
pieces that can share a sequence are grouped into classes of equal cardinality and rounded up
to their class's longest piece, the best mixes of these few sizes are found by column
generation, the actual pieces take the places of the rounded ones, and everything left is
placed best-fit, longest first.
Each step works on runs of equal sequences, never on single pieces.  Spark then deals the
pieces into the places planned for their length.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.bpe import merge_table
from tallyspark.llm.own_columns import set_aside
from tallyspark.llm.scratch import save

#: Shares of a sequence from which pieces are planned by size class, tried in turn; shorter ones fill gaps.
LARGE_SHARES = (1 / 4, 1 / 3, 0.4, 0.45)
#: Size classes of the linear grouping.
SIZE_CLASSES = 128
#: A mix joins the plan if it gains at least this share of a sequence under the current prices.
PRICE_GAIN = 1e-3
#: Parts in which pieces of one length are numbered, so that a frequent length is not one task.
RANK_PARTS = 128
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

#: Lines that are one lower-case word of Latin letters.
_LATIN_WORD = re.compile(r"^[a-zß-öø-ÿā-ɏ]+$", re.MULTILINE)
#: A stop behind one of these never joins it in a token; behind others it may.
_BEFORE_STOP = "a-z0-9ß-öø-ÿā-ɏ"
_OTHER_STOP = re.compile(rf"(?<![{_BEFORE_STOP} ])[.,]")
_STOP_AFTER_WORD = re.compile(rf"(?<=[{_BEFORE_STOP}])(?=[.,])")


class WordTokenizer:
    """Token ids of texts under a BPE file that drops white space and ends words with a suffix.

    Words are encoded once and remembered.  New words of Latin letters are merged together
    in one batch; every other new word goes through the tokenizers library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.table = merge_table(path)
        self.ids: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        plain = _LATIN_WORD.findall("\n".join(words))
        symbols, sizes = self.table.merge([word.encode() for word in plain])
        data, ends = symbols.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
        self.ids.update((word, data[a:b]) for word, a, b in zip(plain, [0, *ends], ends, strict=False))
        others = list(words.difference(plain))
        for word, encoded in zip(others, self.library.encode_batch(others, add_special_tokens=False), strict=True):
            self.ids[word] = np.array(encoded.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [_words(text) for text in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids = {"": b""}
        new = set().union(*split).difference(self.ids)
        if new:
            self._learn(new)
        known = self.ids.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def forget(self) -> None:
        """Release the memory of remembered words."""
        self.ids = {"": b""}
        pa.default_memory_pool().release_unused()


def _words(text: str) -> list[str]:
    """The text in lower case, cut where no token can cross: at spaces, line ends and stops after a word."""
    text = text.replace("Σ", "σ").lower().replace("\n", " ")  # the vocabulary has no final form for a capital sigma
    if _OTHER_STOP.search(text):
        return _STOP_AFTER_WORD.sub(" ", text).split(" ")
    return text.replace(".", " .").replace(",", " ,").split(" ")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    ``end_id`` follows each document, also an empty or null one, so every document has a
    piece.  Only documents longer than ``capacity`` are cut.  Columns: the key, piece,
    start, length, token_ids (little-endian unsigned 32-bit numbers).
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.iloc[at:at + 250]
                rows = [
                    (doc, start // capacity, start, min(capacity, len(ids) // 4 - start),
                     ids[4 * start:4 * (start + capacity)])
                    for doc, ids in zip(part[key], (x + end for x in _tokenizer(tokenizer_path).encode(
                        part[text].fillna("").tolist())), strict=True)
                    for start in range(0, len(ids) // 4, capacity)]
                yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "token_ids"])
        _tokenizer(tokenizer_path).forget()  # Spark keeps the Python worker for other work

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("token_ids", T.BinaryType())])
    return docs.select(key, text).mapInPandas(cut, schema)


def _richest_mix(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size fit into one sequence at the highest total price."""
    value = np.zeros(capacity + 1)
    choices = []
    for _ in range(capacity // int(sizes.min())):
        better, choice = value.copy(), np.full(capacity + 1, -1)
        for k, size in enumerate(sizes.tolist()):
            gain = value[:capacity + 1 - size] + prices[k]
            at = np.flatnonzero(gain > better[size:] + 1e-12) + size
            better[at], choice[at] = gain[at - size], k
        value = better
        choices.append(choice)
    mix, room = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            mix[choice[room]] += 1
            room -= sizes[choice[room]]
    return mix


def best_mixes(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Mixes of few sizes and how many sequences to fill with each, covering at most the demand.

    Solves the relaxed cutting-stock problem by column generation: a basis of mixes is
    improved with the most valuable mix under the current prices until none gains, then the
    counts are rounded down.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    amount = demand / np.diag(basis)
    for _ in range(40 * n):
        prices = np.linalg.solve(basis.T, np.ones(n))
        mix = _richest_mix(sizes, prices, capacity)
        if mix @ prices <= 1 + PRICE_GAIN:
            break
        step = np.linalg.solve(basis, mix)
        ratios = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratios))
        amount = np.maximum(amount - ratios[out] * step, 0)
        basis[:, out], amount[out] = mix, ratios[out]
    return [(basis[:, j].astype(int), int(amount[j] + 1e-9)) for j in range(n) if amount[j] >= 1]


def plan_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: the best plan by size classes over what counts as large.

    The rows are those of ``place_by_classes``.
    """
    # A share that leaves no piece to the classes would be no plan by classes.
    shares = [share for share in LARGE_SHARES if any(share * capacity <= length <= (1 - share) * capacity for length in counts)]
    plans = [place_by_classes(counts, capacity, share * capacity) for share in shares or LARGE_SHARES[:1]]
    return min(plans, key=lambda places: int((places[:, 5] == 0) @ -(-places[:, 2] // places[:, 3])))


def place_by_classes(counts: dict[int, int], capacity: int, large_from: float) -> np.ndarray:
    """Places for all pieces, the large ones planned by size class.

    Large are pieces of at least ``large_from`` tokens that leave room for another such piece.
    ``counts`` has the number of pieces by length.  Each row of the result places pieces of
    one length that follow one another in rank: length, first rank, number, how many go into
    one sequence, first sequence, first offset.  Rows are in order of length and rank.
    """
    places: list[tuple[int, int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free room: first sequence, number of sequences
    n_sequences = 0

    def put(length: int, number: int, per: int, first: int, room: int) -> None:
        places.append((length, used[length], number, per, first, capacity - room))
        used[length] += number

    large = sorted((length for length in counts if large_from <= length <= capacity - large_from), reverse=True)
    total = sum(counts[length] for length in large)
    if total:
        # Classes of equal cardinality, from the longest pieces down; a length stays in one class.
        share = -(-total // SIZE_CLASSES)
        classes: list[list[int]] = []
        filled = share
        for length in large:
            if filled >= share:
                classes.append([])
                filled = 0
            classes[-1].append(length)
            filled += counts[length]
        demand = np.array([sum(counts[length] for length in c) for c in classes])
        queue = [[[length, counts[length]] for length in c] for c in classes]
        for mix, number in best_mixes(np.array([c[0] for c in classes]), demand.astype(float), capacity):
            runs = [(n_sequences, number, capacity)]
            n_sequences += number
            for k in np.repeat(np.arange(len(mix)), mix):
                placed = []
                for first, size, room in runs:
                    while size and queue[k]:
                        length, left = queue[k][0]
                        take = min(size, left)
                        put(length, take, 1, first, room)
                        placed.append((first, take, room - length))
                        first, size = first + take, size - take
                        queue[k][0][1] -= take
                        if left == take:
                            queue[k].pop(0)
                    if size:
                        placed.append((first, size, room))
                runs = placed
            for first, size, room in runs:
                open_[room].append((first, size))
    for length in sorted(counts, reverse=True):
        left = counts[length] - used[length]
        rooms = iter(sorted(room for room in open_ if room >= length and open_[room]))
        while left:
            room = next(rooms, None)
            if room is None:
                per = capacity // length
                size = -(-left // per)
                open_[capacity].append((n_sequences, size))
                n_sequences += size
                rooms = iter([capacity])
                continue
            runs, per = open_.pop(room), room // length
            while runs and left:
                first, size = runs.pop()
                full = min(size, left // per)
                if full:
                    put(length, full * per, per, first, room)
                    open_[room - per * length].append((first, full))
                    left -= full * per
                    first, size = first + full, size - full
                if size and left:
                    put(length, left, left, first, room)
                    open_[room - left * length].append((first, 1))
                    first, size, left = first + 1, size - 1, 0
                if size:
                    runs.append((first, size))
            open_[room].extend(runs)
    return np.array(sorted(places), np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """``pieces`` with the sequence and the offset of each, in as few sequences as possible.

    Needs columns ``length`` (1 to ``capacity``), ``piece`` and the key; all others are kept.
    Repeated rows are packed as often as they occur.  Only the number of pieces by length and
    part, at most ``capacity`` * ``RANK_PARTS`` numbers, reaches the driver.
    """
    pieces, back = set_aside(pieces.drop("sequence_id", "offset"), "_part", "_number", "_place")
    pieces = save(pieces.withColumn("_part", F.pmod(F.xxhash64(key, "piece"), F.lit(RANK_PARTS)).cast("int")), "pieces")
    table = pieces.groupBy("length", "_part").count().toPandas().sort_values(["length", "_part"])
    lengths = table["length"].to_numpy(np.int64)
    counts = table.groupby("length")["count"].sum()
    places = plan_places({int(k): int(v) for k, v in counts.items()}, capacity)
    before = (table.groupby("length")["count"].cumsum() - table["count"]).to_numpy(np.int64)
    parts = lengths * RANK_PARTS + table["_part"].to_numpy(np.int64)
    # Lengths and ranks in one number, for one search over all places.
    place_keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        size = length.to_numpy(np.int64)
        rank = before[np.searchsorted(parts, size * RANK_PARTS + part.to_numpy(np.int64))] + number.to_numpy(np.int64) - 1
        row = places[np.searchsorted(place_keys, size << 48 | rank, side="right") - 1]
        nth = rank - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 4] + nth // row[:, 3],
                             "offset": row[:, 5] + nth % row[:, 3] * size})

    order = Window.partitionBy("length", "_part").orderBy(key, "piece")
    placed = pieces.withColumn("_number", F.row_number().over(order))
    placed = placed.withColumn("_place", place("length", "_part", "_number"))
    return back(placed.select("*", "_place.*").drop("_part", "_number", "_place"))
