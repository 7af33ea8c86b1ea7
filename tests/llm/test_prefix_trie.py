import hashlib
import random

import pytest

from tallyspark.llm import prefix_trie as PT


def by_hand(convs):
    """Every node of a trie of lists of (role, text)."""
    members = {}
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    found = {}
    for start in sorted(members, key=len, reverse=True):
        below = [found[s] for s in members if len(s) == len(start) + 1 and s[:-1] == start]
        saved = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        ends = ",".join(str(c) for c in sorted(members[start]) if len(convs[c]) == len(start))
        found[start] = (min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]), len(below),
                        sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return set(found.values())


def trie_of(spark, convs):
    rows = [(c, k, role, text) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = PT.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = PT.prefix_trie(spark.createDataFrame([(c,) for c in convs], "conv_id long"), turns).collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


# Chats made up for the test: random beginnings, a long chain, many copies, one without turns.
def chats():
    draw = random.Random(5)
    convs = {c: [(draw.choice(["user", "bot"]), draw.choice(["", "äh", "well"])) for _ in range(draw.randrange(1, 6))] for c in range(60)}
    convs |= {c: [("user", "hello")] * (100 - c) for c in range(70, 75)}
    convs |= {c: [("user", "same"), ("bot", "answer")] for c in range(100, 160)}
    convs[200] = []
    convs[-3] = [("user", "hello"), ("bot", "bye")]
    return convs


@pytest.mark.parametrize("size", [50_000, 20])
def test_matches_plain_counting(spark, monkeypatch, size):
    monkeypatch.setattr(PT, "COMPONENT_TURNS", size)
    assert trie_of(spark, chats()) == by_hand(chats())


def test_only_silent_conversations(spark):
    assert trie_of(spark, {4: [], 2: []}) == by_hand({4: [], 2: []})


def test_no_conversations(spark):
    assert trie_of(spark, {}) == set()


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 2, "bot", None), (1, 2, "bot", None)]
    turns = PT.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("position").collect()
    assert [(r["position"], r["n_bytes"]) for r in turns] == [(1, 1), (2, 1), (3, 0), (4, 0)]
    assert turns[2]["turn"] == turns[3]["turn"] == hashlib.sha256(b"3:bot").hexdigest()
