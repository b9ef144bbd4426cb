"""The conversation trie against one that is walked node by node."""

import random
from collections import defaultdict

from alertlens.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, first long"


def walked(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     sorted(c for c in convs if len(conversations[c]) == len(node))))
    return sorted(rows, key=repr)


def rows_of(trie):
    ends = defaultdict(list)
    for r in sorted(trie.ends.collect(), key=lambda r: r.part):
        ends[r.node] += r.conv_ids
    return sorted(((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ends[r.node])
                   for r in trie.nodes.collect()), key=repr)


def test_nodes_against_a_walked_trie(spark):
    # Made-up chat turns.
    draw, said = random.Random(2), ["", "yes", "no thanks", "tell me  more\nplease"]
    conversations = {c: tuple((draw.choice(["user", ""]), draw.choice(said)) for _ in range(draw.choice([0, 1, 2, 3, 3, 9])))
                     for c in range(-20, 300)}
    conversations |= {c: (("user", "hot"),) * 3 for c in range(9000, 9400)} | {700: (("user", "hot"),) * 150}
    conversations[9400] = (("userh", "ot"),)
    rows = [(c, None if i == 0 else i, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1)], TURNS).repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (9000,)], "conv_id long")
    assert rows_of(prefix_trie(frame, ids)) == walked(conversations)


def test_tied_turns_and_no_turns(spark):
    tied = [(1, 1, "a", "x"), (1, 1, "b", "y"), (2, 1, "b", "y"), (2, 1, "a", "x"), (2, 1, "a", "x")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in tied], TURNS)
    nodes = prefix_trie(frame).nodes.collect()
    assert sum(r.depth == 3 for r in nodes) == 1 and max(r.n_convs for r in nodes if r.depth == 1) == 2
    assert prefix_trie(frame.limit(0)).nodes.count() == 0
