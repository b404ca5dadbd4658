"""The conversation trie against one built of dictionaries."""

import random
from collections import defaultdict
from hashlib import sha256

from scorebook.llm.prefix_trie import prefix_trie

LOWEST = -(1 << 63)


def plain_trie(conversations):
    """Rows of the trie, sorted, from (id, turns) pairs."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations:
        key = LOWEST if key is None else key
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(key)
        ends[path].append(key)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[child][0] for child in children[node]) or 1
        words = len(node[-1][1].replace("\v", " ").split()) if node else 0
        below[node] = leaves, sum(below[child][1] for child in children[node]) + (len(members[node]) - 1) * words
    return sorted(
        (
            min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), len(children[node]), *below[node],
            sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, keys in members.items()
    )


def test_trie_equals_a_plain_one(spark):
    """Conversations made up for the test: shared first turns, copies, one inside another, none, very long ones."""
    pick = random.Random(3)
    common = [("user", "hello there"), ("assistant", "how can I help?"), ("user", "a  b\nc")]
    table = [(k, common[: pick.randint(0, 3)] + [("user", f"q {pick.randint(0, 9)}") for _ in range(pick.randint(0, 4))]) for k in range(300)]
    table += [(400 + k, [("user", "same"), ("assistant", "again")]) for k in range(120)]
    table += [(k, [("user", f"step {j}") for j in range(n)]) for k, n in ((600, 500), (601, 480), (602, 0))]
    table += [(603, None), (None, [("user", "no id")]), (7, [("user", "hello there")]), (7, [("user", "hello there")])]
    table += [(604, [(None, None)]), (605, [("", "")]), (606, [("us", "er")]), (607, [("user", "")])]
    df = spark.createDataFrame([(*row, "x", 1) for row in table], "id long, said array<struct<role:string,text:string>>, path string, depth int")
    found = prefix_trie(df.repartition(5), "id", "said").collect()
    assert sorted(map(tuple, found), key=lambda row: (row[:2], row[2:])) == sorted(plain_trie(table), key=lambda row: (row[:2], row[2:]))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert prefix_trie(empty).count() == 0
