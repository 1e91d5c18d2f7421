import hashlib
import random
from collections import defaultdict

from viewpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _trie(spark, turns, ids):
    return prefix_trie(spark.createDataFrame([(*t, "mine") for t in turns], SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))


def _walk(conversations):
    """Builds the trie node by node."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    for node, convs in members.items():
        ends = sorted(c for c in convs if conversations[c] == node)
        spared = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
               sum(not children[n] for n in below(node)), spared, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


def test_trie_equals_one_built_node_by_node(spark):
    rng = random.Random(9)
    # Made-up turns from a few short texts, so that many conversations begin alike.
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["", "é", "abc"])) for _ in range(rng.randrange(0, 5)))
                     for c in range(-5, 120)}
    conversations |= {c: (("user", "hot"),) * 3 for c in range(200, 260)}
    conversations |= {300: tuple(("user", str(i % 7)) for i in range(700))}
    turns = [(c, i if i else None, role or None, text or None) for c, seq in conversations.items() for i, (role, text) in enumerate(seq)]
    rng.shuffle(turns)
    got = [tuple(r) for r in _trie(spark, turns + [(None, 1, "user", "nobody")], [*conversations, None, 3]).collect()]
    order = lambda row: row[:2]
    assert sorted(got, key=order) == sorted(_walk(conversations), key=order)


def test_equal_turn_numbers_and_no_conversations(spark):
    one = _trie(spark, [(1, 0, "b", "y"), (1, 0, "a", "z"), (1, 0, "a", "x"), (1, 0, "a", "x")], [1])
    two = _trie(spark, [(1, 0, "a", "x"), (1, 1, "a", "x"), (1, 2, "a", "z"), (1, 3, "b", "y")], [1])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect())) and one.count() == 5
    assert _trie(spark, [], []).count() == 0
    assert [tuple(r)[:7] for r in _trie(spark, [], [4, 5]).collect()] == [(4, 0, None, 2, 0, 1, 0)]
