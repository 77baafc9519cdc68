from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from citypulse.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth STRING"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            node = tuple(turns[:d])
            members[node].append(i)
            if d:
                children[node[:-1]].add(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    def words(node):
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    found = set()
    for node, own in members.items():
        subtree = list(below(node))
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        found.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
            sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * words(n) for n in subtree),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: many share beginnings, one group is equal, one is 40 turns long."""
    chance = random.Random(5)
    found = {i: [(chance.choice(["user", ""]), chance.choice(["hi  there", "", "a b c"])) for _ in range(chance.randint(1, 7))]
             for i in range(150)}
    found |= {i: found[3] for i in range(150, 220)}
    found[400] = [("user", f"turn {k}") for k in range(40)]
    found[401] = [*found[400][:30], ("user", "other")]
    return found


def rows_of(conversations):
    rows = [(i, k if k else None, role or None, text or None, "x")
            for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(6).shuffle(rows)
    return [*rows, (None, 1, "user", "of no conversation", "x")]


def test_every_node_as_brute_force_finds_it(spark, conversations, monkeypatch):
    monkeypatch.setattr("citypulse.llm.conversation_trie.JOINED_IDS", 7)
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    found = conversation_trie(turns)
    assert {tuple(r) for r in found.collect()} == brute_force(conversations)


def test_conversations_without_turns_end_at_the_root(spark, conversations):
    few = {i: conversations[i] for i in range(20)} | {700: [], 701: []}
    ids = spark.createDataFrame([(i,) for i in few] + [(None,)], "conv_id BIGINT")
    found = conversation_trie(spark.createDataFrame(rows_of(few), SCHEMA), ids)
    assert {tuple(r) for r in found.collect()} == brute_force(few)


def test_turns_that_share_a_number_have_one_order(spark):
    rows = [(1, 0, "b", "x", None), (1, 0, "a", "y", None), (2, 0, "a", "y", None), (2, 0, "b", "x", None)]
    for given in (rows, rows[::-1]):
        found = conversation_trie(spark.createDataFrame(given, SCHEMA)).collect()
        assert {(r.conv_id, r.depth, r.n_convs) for r in found} == {(1, 0, 2), (1, 1, 2), (1, 2, 2)}


def test_no_rows(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
