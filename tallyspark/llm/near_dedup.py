"""Groups of near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each document is reduced to minima of its word shingles under many hash functions.
   Documents with equal sets are one from here on.
2. Documents that agree in a band of minima are candidates.  Each links to the first and
   the last document of its band if the low bits of all minima, packed and compared by
   bit counts, do not rule out that they belong together.  These few links give families.
3. Families are compared on full sets, in blocks of bounded size.  All blocks of a family first
   meet one of them, which links most of its texts to one group; only texts outside that
   group then meet all others.  A meeting returns only as many links as connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.components import connected_components
from tallyspark.llm.scratch import save
from tallyspark.llm.words import chunks, mix, rolling, split_words

#: Minima in a band, and bands.  Two documents of similarity 0.8 miss all bands once in 300,000 times.
BAND_ROWS = 4
BANDS = 24
#: Low bits kept of each minimum; 32 minima fill a 64-bit number.
BITS = 2
#: Estimated similarity to a band's first or last document below which a document is no relative of it.
FAMILY_SIMILARITY = 0.3
#: Documents and shingles in a block of full comparisons; two blocks meet in one task.
BLOCK = 1000
BLOCK_SHINGLES = 1_000_000
#: Hash buckets that tell which texts are read again; never more rows than this are broadcast for it.
MEMBER_BUCKETS = 1 << 20
#: Shingles compared in one matrix product.
_COLUMNS = 2048

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LANES = 0x5555555555555555


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's begin.

    A text with fewer than ``size`` words has one shingle of all of them, or none.
    """
    words = split_words(_LOWER[data], offsets)
    count = np.diff(words.first)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), number)
    before = np.cumsum(number) - number
    start = words.first[:-1][text] + np.arange(len(text)) - before[text]
    end = np.minimum(start + size, words.first[1:][text])
    hashes = rolling(words.hash, start, end)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Of each document: number of shingles, two hashes of its set, a hash for each band, packed low bits."""
    schema = T.StructType([docs.schema[key], *[T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")],
                           T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("bits", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column(1)):
                hashes, first = shingles(data, offsets, size)
                count = np.diff(first)
                full = np.flatnonzero(count)
                sums = [np.zeros(end - start, np.uint64) for _ in range(2)]
                minima = np.zeros((end - start, len(_FACTORS)), np.uint64)
                if len(full):
                    for total, values in zip(sums, (hashes, mix(hashes)), strict=True):
                        total[full] = np.add.reduceat(values, first[full])
                    for k, factor in enumerate(_FACTORS):
                        minima[full, k] = np.minimum.reduceat(hashes * factor, first[full])
                bands = np.full((end - start, BANDS), 0, np.uint64)
                for k in range(BAND_ROWS):
                    bands = mix(bands + minima[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                low = (minima >> np.uint64(7) & np.uint64(3)).reshape(end - start, -1, 64 // BITS)
                packed = np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel().view(np.int64)), x.shape[1]).cast(pa.list_(pa.int64()))
                         for x in (bands, packed)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(count.astype(np.int64)),
                     *[pa.array(x.view(np.int64)) for x in sums], *lists],
                    names=schema.names)

    return docs.select(key, text).mapInArrow(sign, schema)


def estimated_similarity(a: str | Column, b: str | Column) -> Column:
    """Similarity of two sets from their packed low bits, corrected for bits that agree by chance."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, d: n + F.bit_count(
        d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(_LANES))))
    chance = 2.0 ** -BITS
    return (1 - differing / (BANDS * BAND_ROWS) - chance) / (1 - chance)


def _families(sets: DataFrame) -> DataFrame:
    """Components of distinct sets (node, bands, bits) that could contain linked ones."""
    members = sets.select("node", F.explode("bands").alias("band"))
    ends = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = members.join(ends, "band").select("node", F.explode(F.array("low", "high")).alias("other"))
    pairs = pairs.where("node != other").select(
        F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
    bits = sets.select("node", "bits")
    pairs = pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
    return connected_components(pairs.where(estimated_similarity("bits_a", "bits_b") >= FAMILY_SIMILARITY).select("a", "b"))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar ones connect; at most one less than there are sets.

    Two sets are similar if their intersection has ``percent`` percent of their union or more.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingle, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set are in no intersection.
    shared = often > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    n_shared = int(shared.sum())
    for start in range(0, n_shared, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, n_shared - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    links, open_ = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        front = [root] if open_[root] else []
        open_[root] = False
        while front:
            at = front.pop()
            # One row at a time, as whole numbers for all pairs would take several times the memory of the matrix.
            both = common[at].astype(np.int64)
            found = np.flatnonzero((100 * both >= percent * (sizes[at] + sizes - both)) & open_)
            open_[found] = False
            front += found.tolist()
            links += [(at, int(x)) for x in found]
    return links


def _n_blocks(sets: str | Column = "n_shingles") -> Column:
    """Blocks for sets of these sizes; a null size is no set."""
    return F.ceil(F.greatest(F.count(sets) / BLOCK, F.sum(sets) / BLOCK_SHINGLES)).cast("int")


def _with(other: Column | int, block: str = "block") -> Column:
    """The meeting of two blocks."""
    other = F.lit(other) if isinstance(other, int) else other
    return F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j"))


def _compared(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the ``members`` (node, family, meetings) that meet, on the full sets of ``texts`` (node, text)."""
    # Most texts have no relatives, and nearly all of those stay where they are.
    bucket = F.pmod(F.xxhash64("node"), F.lit(MEMBER_BUCKETS)).cast("int").alias("bucket")
    texts = texts.withColumn("bucket", bucket).join(F.broadcast(members.select(bucket).distinct()), "bucket", "left_semi").drop("bucket")
    texts = texts.join(members, "node").select("node", "family", "meetings", "text")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column("text")):
                hashes, first = shingles(data, offsets, shingle_words)
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary())
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in ("node", "family", "meetings")] + [sets],
                                                 names=["node", "family", "meetings", "shingles"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        found = spanning_links([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame({"a": nodes[[a for a, _ in found]], "b": nodes[[b for _, b in found]]})

    schema = T.StructType([*texts.schema.fields[:3], T.StructField("shingles", T.BinaryType())])
    compared = texts.mapInArrow(full_sets, schema).withColumn("meeting", F.explode("meetings")).drop("meetings")
    pair = T.StructType([T.StructField(c, texts.schema["node"].dataType) for c in ("a", "b")])
    return compared.groupBy("family", "meeting").applyInPandas(link, pair)


def _linked(texts: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Components (node, component) of the similar sets within ``families`` (node, family, n_shingles)."""
    members = families.join(families.groupBy("family").agg(_n_blocks().alias("blocks")), "family")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # The first block meets every other one, or itself if it is the only one.
    meetings = F.when((F.col("block") > 0) | (F.col("blocks") == 1), F.array(_with(0))).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1))), _with))
    links = save(_compared(texts, members.select("node", "family", meetings.alias("meetings")), shingle_words, percent), "links")
    components = connected_components(links)

    # In families of several blocks, texts outside the largest group have not met all others.
    parts = members.where("blocks > 1").join(components, "node", "left").select(
        "node", "family", "n_shingles", F.coalesce("component", "node").alias("part"))
    largest = parts.groupBy("family", "part").count().groupBy("family").agg(F.max_by("part", F.struct("count", "part")).alias("part"))
    parts = parts.join(largest.withColumnRenamed("part", "largest"), "family").withColumn("outside", F.col("part") != F.col("largest"))
    inner, outer = (F.when(side, F.col("n_shingles")) for side in (~F.col("outside"), F.col("outside")))
    blocks = parts.groupBy("family").agg(_n_blocks(inner).alias("inner"), _n_blocks(outer).alias("outer")).where("outer > 0")
    open_ = save(parts.join(blocks, "family"), "open-families")
    if open_.isEmpty():
        return components
    # Blocks of texts outside come first; they meet all blocks, the others only them.
    place = F.xxhash64("node")
    open_ = open_.withColumn("block", F.when(F.col("outside"), F.pmod(place, F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(place, F.col("inner"))).cast("int"))
    others = F.sequence(F.lit(0), F.when(F.col("outside"), F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)
    meetings = F.transform(F.filter(others, lambda other: other != F.col("block")), _with)
    more = _compared(texts, open_.select("node", "family", meetings.alias("meetings")), shingle_words, percent)
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: the key, n_shingles, component_id.

    Documents whose sets of word shingles (A-Z in lower case) have at least ``percent``
    percent of their union in common are linked; a group is all that links connect and
    bears the lowest key in it.  A document without words is alone.  Keys must be unique
    and not null.  The work on a family of different texts grows with its size times the
    number of its texts outside its largest group; equal texts cost nothing more.
    """
    signed = save(_signatures(docs, key, text, shingle_words), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(F.min(key).alias("node"))
    representative = signed.where("n_shingles > 0").select(F.col(key).alias("node"), "bands", "bits").join(sets.select("node"), "node")
    families = _families(representative).withColumnRenamed("component", "family")
    families = save(families.join(sets.select("node", "n_shingles"), "node"), "families")
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    components = _linked(texts, families, shingle_words, percent)
    groups = sets.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    found = signed.select(key, *same).join(groups, same, "left")
    return found.select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
