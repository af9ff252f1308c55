import hashlib
from collections import defaultdict

from pipewright.llm.prefix_trie import number_turns, prefix_trie
from pipewright.llm.queries import conversation_prefixes

TURNS = "conv_id long, turn long, role string, text string"


def conversations(spark, texts):
    """Chat turns made up for the test: a list of texts per conversation id."""
    return spark.createDataFrame([(c, t, "user", text) for c, said in texts.items() for t, text in enumerate(said)], TURNS)


def expected(sequences):
    """The digests of every prefix by plain loops over all prefixes."""
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(sequences):
        for k in range(len(sequences[c]) + 1):
            members[tuple(sequences[c][:k])].append(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in own if len(sequences[c]) == len(node))
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), sum(not children[n] for n in below),
                  sum((len(members[n]) - 1) * len(n[-1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_match_plain_loops_over_several_blocks(spark):
    long = [f"turn {k}" for k in range(30)]
    texts = {0: long, 1: long[:17], 2: long[:17] + ["other"], 3: long[:8], 4: long[:8], 5: ["hello"], 6: ["hello", "", "日本語"], 7: long[:20] + ["end"] * 9, 9: long}
    got = {tuple(r) for r in conversation_prefixes(number_turns(conversations(spark, texts))).collect()}
    assert got == expected(texts)


def test_short_spans_give_the_same_nodes(spark):
    texts = {c: [f"turn {k}" for k in range(33 - c)] + [f"own {c}"] * c for c in range(6)}
    turns = number_turns(conversations(spark, texts))
    columns = ["conversation", "depth", "parent_conversation", "n_convs", "n_children", "n_leaves", "saved_chars"]
    one, many = ({tuple(r) for r in prefix_trie(turns, span=s).nodes.select(columns).collect()} for s in (1, 1024))
    assert one == many == {r[:7] for r in expected(texts)}


def test_odd_turns_have_defined_places(spark):
    rows = spark.createDataFrame([(1, 2, "user", "b"), (1, None, "user", None), (1, 2, "user", "b"), (2, None, None, ""), (None, 1, "user", "lost")], TURNS)
    steps = {(r["conversation"], r["step"], r["said"]["chars"]) for r in number_turns(rows.withColumn("said", rows["text"])).collect()}
    assert steps == {(1, 1, 0), (1, 2, 1), (1, 3, 1), (2, 1, 0)}


def test_one_conversation_spreads_over_partitions(spark):
    rows = spark.range(3000).selectExpr("7L AS conv_id", "2999 - id AS turn", "'user' AS role", "repeat('x', CAST(2999 - id AS INT)) AS text")
    steps = number_turns(rows).selectExpr("step", "said.chars AS chars").collect()
    assert sorted((r["step"], r["chars"]) for r in steps) == [(k + 1, k) for k in range(3000)]


def test_no_turns_give_no_nodes(spark):
    assert conversation_prefixes(number_turns(conversations(spark, {}))).collect() == []


def test_conversation_without_turns_ends_at_the_root(spark):
    turns = number_turns(conversations(spark, {3: ["hello"]}))
    empty = spark.createDataFrame([(2, 0, None)], turns.schema)
    got = {tuple(r) for r in conversation_prefixes(turns.unionByName(empty)).collect()}
    assert got == expected({2: [], 3: ["hello"]})
