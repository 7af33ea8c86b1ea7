import numpy as np
import pyarrow as pa

from tallyspark.llm.near_dedup import near_duplicates
from tallyspark.llm.substring_dedup import remove_repeats
from tallyspark.llm.words import chunks, split_words


def alternating(n, first, second):
    """A word of 2**n letters that hashes like its mirror image in arithmetic modulo a power of two."""
    word = first
    for _ in range(n):
        word += word.translate(str.maketrans(first + second, second + first))
    return word


def hashes(text):
    return [h for _, _, data, offsets in chunks(pa.array([text])) for h in split_words(data, offsets).hash.tolist()]


def test_different_words_have_different_hashes():
    a, b = alternating(10, "a", "b"), alternating(10, "b", "a")
    assert len(set(hashes(f"{a} {b} {a}"))) == 2


def test_equal_words_have_equal_hashes_anywhere():
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abü"), size=rng.integers(1, 5))) for _ in range(20_000)]
    found = hashes(" ".join(words))
    assert len(set(zip(words, found, strict=True))) == len(set(words)) == len(set(found))


def test_texts_of_look_alike_words_are_no_copies(spark):
    a, b = (" ".join([alternating(10, *letters)] * 20) for letters in ("ab", "ba"))
    docs = spark.createDataFrame([(1, a), (2, b), (3, a)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 20}
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
