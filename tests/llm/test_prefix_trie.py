import hashlib
import random
from collections import defaultdict

from gapmart.llm.prefix_trie import conversation_trie

# Made-up chat turns.
SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected_nodes(conversations):
    """Node by node, from the whole list of (role, text) of each conversation."""
    members = defaultdict(list)
    for conv, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals(child) for child in children[node]]
        return max(1, sum(n for n, _ in below)), own + sum(saved for _, saved in below)

    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((convs[0], len(node), parent, len(convs), len(children[node]), *totals(node),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _table(spark, conversations, partitions):
    rows = [(c, t, role, text, "x") for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def test_nodes_equal_those_of_all_prefixes(spark):
    rnd = random.Random(2)
    conversations = {c: [(rnd.choice(["user", "bot"]), rnd.choice(["", "é", "yes", "no"])) for _ in range(rnd.randint(1, 6))]
                     for c in rnd.sample(range(-20, 9000), 120)}
    conversations |= {9001: [], 9002: []}
    convs = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = [tuple(r) for r in conversation_trie(_table(spark, conversations, 5), convs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_nodes(conversations)


def test_long_conversations_cross_several_bands(spark):
    base = [("user", f"{i % 7}") for i in range(400)]
    conversations = {1: base, 2: base[:70] + [("bot", "off")] * 3, 5: base[:33], 6: base[:32], 7: base[:31], 8: [("user", "x")] * 65,
                     9: base[:200] + [("bot", "end")] * 100}
    found = [tuple(r) for r in conversation_trie(_table(spark, conversations, 3)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_nodes(conversations)


def test_null_and_repeated_turns(spark):
    rows = [(1, None, None, "first", ""), (1, 0, "user", None, ""), (1, 2, "user", "again", ""), (1, 2, "user", "again", ""), (None, 1, "user", "lost", "")]
    found = {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected_nodes({1: [("", "first"), ("user", ""), ("user", "again"), ("user", "again")]})


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
