import hashlib
import random
from collections import defaultdict

import pytest

from rowgate.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, parent_conv_id string, depth string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _plain(conversations):
    """The same report by walking every prefix of every conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(set)
    for node, own in members.items():
        if node:
            children[node[:-1]].add(node)
        is_leaf = all(len(conversations[c]) == len(node) for c in own)
        for d in range(len(node) + 1):
            leaves[node[:d]] += is_leaf
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, own in members.items())


@pytest.mark.parametrize("seed, n, words", [(1, 60, "ab"), (2, 200, "abcdefgh"), (3, 1, "a"), (4, 90, ["", "é"])])
def test_trie_matches_a_walk_over_all_prefixes(spark, seed, n, words):
    rnd = random.Random(seed)
    # Made-up conversations: shared beginnings, whole copies, none or many turns, null roles and texts, negative ids.
    conversations = {c: tuple((rnd.choice(["user", ""]), rnd.choice(words)) for _ in range(rnd.choice([0, 1, 2, 3, 9])))
                     for c in rnd.sample(range(-50, 900), n)}
    for c in list(conversations)[::3]:
        conversations[c] = conversations[min(conversations)]
    rows = [(c, None if k == 0 else k, r or None, t or None, "clash", "clash") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    got = conversation_trie(spark.createDataFrame(rows + [(None, 1, "user", "x", None, None)], TURNS).repartition(4),
                            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert got.columns == list(COLUMNS)
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in got.collect()) == _plain(conversations)


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], TURNS)
    assert conversation_trie(turns, turns.select("conv_id")).count() == 0
