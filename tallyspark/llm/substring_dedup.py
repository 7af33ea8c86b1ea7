"""Removal of word sequences that occur earlier in the corpus, by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the lowest hash among
the short word groups in it, so equal windows have equal minimisers and neighbouring windows
mostly share one.  Consecutive windows with one minimiser travel as one packed string to the
minimiser's bucket, where sorting the windows shows which occurred before.  Repeats within
one slice of the input are found before anything travels, so a passage that many documents
share reaches its bucket once for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.words import CHUNK_BYTES, Words, chunks, mix, rolling, split_words

#: Words in the groups that minimisers are chosen from.
GROUP_WORDS = 3
#: Buckets for each shuffle partition; one bucket is sorted at a time.
BUCKETS_PER_PARTITION = 4

_SCHEMA = "bucket int, heads binary, n_heads int, strings binary, n_bytes int"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    low, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        low = np.minimum(low[:len(low) - step], low[step:])
        covered += step
    return low


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Numbers of the words at which a whole window begins."""
    n = max(len(words.start) - window + 1, 0)
    return np.flatnonzero(words.text[:n] == words.text[window - 1:n + window - 1])


def _repeats(hashes: list[np.ndarray], keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows equal one that starts earlier, by key and then by place."""
    order = np.lexsort((places, keys, *hashes))
    same = np.ones(max(len(order) - 1, 0), bool)
    for values in hashes:
        ordered = values[order]
        same &= ordered[1:] == ordered[:-1]
    found = np.zeros(len(order), bool)
    found[order[1:][same]] = True
    return found


def _ranges(keys: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """Word ranges (key, from, to) that windows cover, neighbouring ones joined."""
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (places[1:] > places[:-1] + window)
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(keys))[:len(at)] - 1
    return np.stack([keys[at], places[at], places[last] + window], axis=1) if len(at) else np.zeros((0, 3), np.int64)


def _compress(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _send(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, window: int, buckets: int) -> Iterator[tuple]:
    """Packed strings of one slice of the input by bucket; bucket -1 has ranges already known to repeat."""
    words = split_words(data, offsets)
    starts = _window_starts(words, window)
    if not len(starts):
        return
    key = keys[words.text[starts]]
    place = starts - words.first[words.text[starts]]
    known = _repeats([rolling(words.hash, starts, starts + window)], key, place)
    if known.any():
        ranges = _ranges(key[known], place[known], window)
        yield -1, _compress(ranges.tobytes()), len(ranges), b"", 0
    at = np.arange(len(words.hash) - GROUP_WORDS + 1)
    lowest = _window_minimum(rolling(words.hash, at, at + GROUP_WORDS), window - GROUP_WORDS + 1)
    starts, key, place = starts[~known], key[~known], place[~known]
    low = lowest[starts]
    first = np.ones(len(starts), bool)
    first[1:] = (low[1:] != low[:-1]) | (starts[1:] != starts[:-1] + 1)
    head = np.flatnonzero(first)
    last = np.append(head[1:], len(starts)) - 1
    bucket = (mix(low[head]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    begin, end = words.start[starts[head]][order].tolist(), words.end[starts[last] + window - 1][order].tolist()
    heads = np.stack([key[head], place[head]], axis=1)[order]
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
    text = data.tobytes()
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
        strings = b"\0".join([text[x:y] for x, y in zip(begin[a:b], end[a:b], strict=True)])
        # The lengths stand behind keys and places.
        lengths = np.array([end[k] - begin[k] for k in range(a, b)], np.int64)
        packed = np.concatenate([heads[a:b].ravel(), lengths]).tobytes()
        yield int(bucket[order[a]]), _compress(packed), b - a, _compress(strings), len(strings)


def _unpack(rows: list, window: int) -> tuple[np.ndarray, ...]:
    """Two hashes, key and place of every window in some rows of packed strings."""
    heads, offsets, strings, size = [], [np.zeros(1, np.int64)], [], 0
    for row in rows:
        numbers = np.frombuffer(pa.decompress(row.heads, row.n_heads * 24, "zstd"), np.int64)
        heads.append(numbers[:2 * row.n_heads].reshape(-1, 2))
        offsets.append(size + np.cumsum(numbers[2 * row.n_heads:] + 1))
        strings.append(pa.decompress(row.strings, row.n_bytes, "zstd", asbytes=True))
        size += row.n_bytes + 1
    # The byte between two strings belongs to the first; it becomes a space.
    data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).copy()
    offsets, heads = np.concatenate(offsets), np.concatenate(heads)
    data[offsets[1:] - 1] = 0x20
    words = split_words(data, offsets)
    starts = _window_starts(words, window)
    key = heads[words.text[starts], 0]
    place = heads[words.text[starts], 1] + starts - words.first[words.text[starts]]
    return *[rolling(h, starts, starts + window) for h in (words.hash, mix(words.hash + np.uint64(1)))], key, place


def _repeats_in_bucket(rows: pd.DataFrame, window: int) -> np.ndarray:
    """Word ranges of windows that occur earlier, among all packed strings of a bucket.

    Only a few rows are unpacked at a time, since hashing needs many times the memory of the text.
    """
    slices = (np.cumsum(rows["n_bytes"].to_numpy(np.int64)) // CHUNK_BYTES).tolist()
    numbered = zip(slices, rows.itertuples(), strict=True)
    parts = [_unpack([row for _, row in part], window) for _, part in groupby(numbered, key=itemgetter(0))]
    *hashes, key, place = map(np.concatenate, zip(*parts, strict=True))
    found = _repeats(hashes, key, place)
    return _ranges(key[found], place[found], window)


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Word ranges covered by windows that start earlier in the corpus: the key, from_word, to_word.

    Ranges of a document may overlap.  ``key`` is a unique whole number and gives the order of
    documents.  Texts that are null or shorter than a window have none.
    """
    if window < GROUP_WORDS:
        raise ValueError(f"a window has at least {GROUP_WORDS} words")
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _SCHEMA.split(", ")]
        types = [pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.int32()]
        for batch in batches:
            keys = batch.column(0).cast(pa.int64()).to_numpy(zero_copy_only=False)
            for start, end, data, offsets in chunks(batch.column(1)):
                rows = list(_send(data, offsets, keys[start:end], window, buckets))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            found = np.concatenate([np.frombuffer(pa.decompress(r.heads, r.n_heads * 24, "zstd"), np.int64)
                                    for r in rows.itertuples()]).reshape(-1, 3)
        else:
            found = _repeats_in_bucket(rows, window)
        return pd.DataFrame(found, columns=[key, "from_word", "to_word"])

    sent = docs.select(key, text).mapInArrow(send, _SCHEMA)
    # Known ranges need no comparison; they are dealt out so that no task gets them all.
    group = F.when(F.col("bucket") < 0, F.pmod(F.xxhash64("heads"), F.lit(buckets)).cast("int")).otherwise(F.col("bucket"))
    ranges = sent.groupBy((F.col("bucket") < 0).alias("known"), group.alias("group")).applyInPandas(
        compare, f"`{key}` long, from_word long, to_word long")
    return ranges


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Every document without the words that repeated windows cover: the key, n_words, n_removed, text.

    The words that stay are joined by single spaces.  A null text is empty.
    """
    ranges = repeated_ranges(docs, key, text, window).groupBy(key).agg(
        F.collect_list("from_word").alias("from_words"), F.collect_list("to_word").alias("to_words"))
    joined = docs.select(F.col(key), F.col(text).alias("text")).join(ranges, key, "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content, starts, ends in batch.itertuples(index=False):
                words = (content or "").encode().split()
                n = len(words)
                if starts is not None and n:
                    cover = np.zeros(n + 1, np.int64)
                    np.add.at(cover, np.asarray(starts), 1)
                    np.add.at(cover, np.asarray(ends), -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(cover[:n]) == 0)]
                rows.append((name, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=[key, "n_words", "n_removed", "text"])

    schema = T.StructType([docs.schema[key], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])
    return joined.mapInPandas(remove, schema)
