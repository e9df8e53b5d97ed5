"""Toxicity scores, filter interactions and conversation tries on small made-up tables."""

import hashlib
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docflow.llm import interactions, toxicity, trie

TURNS = "conv_id long, turn long, role string, text string"


def trie_by_hand(conversations):
    """Nodes and ends of a trie from ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv_id in sorted(conversations):
        said = tuple(conversations[conv_id])
        ends[said].append(conv_id)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
    for said in members:
        if said:
            children[said[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for said, found in members.items():
        for depth in range(len(said) + 1):
            leaves[said[:depth]] += not children[said]
            saved[said[:depth]] += (len(found) - 1) * (len(said[-1][1]) if said else 0)
    nodes = {(found[0], len(said), members[said[:-1]][0] if said else None, len(found), children[said], leaves[said], saved[said])
             for said, found in members.items()}
    return nodes, {(members[said][0], len(said), one) for said, found in ends.items() for one in found}


def check_trie(spark, conversations, rows):
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(one,) for one in conversations], "conv_id long")
    nodes, ends = trie.build(turns, ids)
    want_nodes, want_ends = trie_by_hand(conversations)
    got = [tuple(row) for row in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved").collect()]
    assert len(got) == len(want_nodes) and set(got) == want_nodes
    got = [tuple(row) for row in ends.select("conv_id", "depth", "member").collect()]
    assert len(got) == len(want_ends) and set(got) == want_ends
    return ends


def test_trie_of_odd_conversations(spark):
    r = random.Random(3)
    said = [("user", "a"), ("user", "b" * 50), ("assistant", "a"), ("", ""), ("user", "é🙂")]
    conversations = {one: [r.choice(said[:r.randint(1, 5)]) for _ in range(r.randint(0, 6))] for one in range(-5, 120)}
    conversations |= {one: [said[0], said[1]] for one in range(1000, 1400)}  # a crowd of copies
    conversations[2000] = []  # no turns
    rows = [(one, None if not at else at, role or None, text or None) for one, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    ends = check_trie(spark, conversations, [*rows, (None, 0, "user", "nobody's")])
    digests = {(row["conv_id"], row["depth"]): row["ends_sha256"] for row in trie.member_digests(ends).collect()}
    by_node = defaultdict(list)
    for row in ends.collect():
        by_node[row["conv_id"], row["depth"]].append(row["member"])
    assert digests == {node: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for node, ids in by_node.items()}


def test_trie_with_one_conversation_that_holds_most_turns(spark):
    """Its chain is far longer than any range of rows, and others leave it midway."""
    long = [("user", str(i % 7)) for i in range(600)]
    conversations = {5: long, 6: long[:300], 7: [*long[:300], ("user", "other")], 9: [("user", "x")]}
    check_trie(spark, conversations, [(one, at, *turn) for one, turns in conversations.items() for at, turn in enumerate(turns)])


def test_trie_of_nothing(spark):
    nodes, ends = trie.build(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long"))
    assert nodes.count() == 0 and ends.count() == 0 and trie.member_digests(ends).count() == 0


def test_digests_of_more_ids_than_one_run_holds(spark):
    ends = spark.range(0, 30_000, 3).select(F.lit(0).cast("long").alias("conv_id"), F.lit(1).cast("long").alias("depth"), F.col("id").alias("member"))
    found = trie.member_digests(ends).collect()
    assert [row["ends_sha256"] for row in found] == [hashlib.sha256(",".join(map(str, range(0, 30_000, 3))).encode()).hexdigest()]


def test_filter_orders_agree_with_running_the_filters(spark):
    r = random.Random(4)
    docs = [(i, r.choice(["x", "x", "y", ""]), r.randint(0, 1)) for i in range(300)]
    fails = {name: {i for i, _, _ in docs if r.random() < share} for name, share in zip("ABC", (0.5, 0.2, 0.0))}
    table = spark.createDataFrame(docs, "id long, part string, lost int")
    ids = {name: spark.createDataFrame([(i,) for i in found], "id long") for name, found in fails.items()}
    want, shapley = [], defaultdict(int)
    for part in ("x", "y", ""):
        for order in permutations("ABC"):
            left = {i: lost for i, p, lost in docs if p == part}
            everyone = set(left)
            for step, name in enumerate(order):
                gone = {i: left.pop(i) for i in list(left) if i in fails[name]}
                alone = fails[name] - set().union(*(fails[other] for other in fails if other != name))
                shapley[part, name] += len(gone)
                want.append((part, "".join(order), step + 1, name, len(left), len(gone), len(fails[name] & everyone) - len(gone), len(alone & everyone), sum(gone.values())))
    got = interactions.orders(table, ids, ["lost"]).collect()
    assert sorted(tuple(row) for row in got) == sorted((*row, shapley[row[0], row[3]]) for row in want)
    assert interactions.orders(table.limit(0), ids, ["lost"]).count() == 0


def test_failing_ids_of_odd_documents(spark):
    words = " ".join(f"w{i}" for i in range(200))
    rows = [
        (1, words, ""), (2, words, "E"), (None, words, "E"), (3, None, "A"), (4, "", "AE"), (5, "a\x0ba b", "A"), (6, "a a a", "AB"),
        (7, "Ab" * 3, "AC"), (8, words.replace(" ", " "), "A"), (9, words + " 5%", "D"), (10, "one", "A"), (10, words, "E"), (10, "one", "A"),
    ]
    docs, failing = interactions.failing_ids(spark.createDataFrame(rows, "doc_id long, text string, part string"))
    found = {row["id"]: "" for row in docs.collect()}
    assert len(found) == len(rows)
    for name, ids in failing.items():
        for row in ids.collect():
            found[row["id"]] += name
    wanted = {row["id"]: row["part"] for row in docs.collect()}  # each made-up row carries what it should fail as its part
    assert found == wanted


def test_word_forms_follow_words_and_their_beginnings():
    forms = toxicity.word_forms("Stupid, STUPID! stupidity stupor été")
    assert (forms[0] == forms[1]).all() and forms.shape == (5, 1 + len(toxicity.BEGINNINGS))
    assert forms[0, 1] == forms[2, 1] != forms[3, 1]
    assert forms[0, 0] != forms[2, 0]
    assert (toxicity.word_forms("x " * 1000 + "stupid")[-1] == forms[0]).all()
    assert len(toxicity.word_forms("")) == len(toxicity.word_forms("12 ... \n")) == 0


def test_scores_of_long_texts_equal_a_plain_convolution():
    random_numbers = np.random.RandomState(0)
    net = toxicity.Network()
    net.embeddings[:] = random_numbers.normal(size=net.embeddings.shape)
    text = " ".join("".join(random_numbers.choice(list("abcdefgh"), 6)) for _ in range(40_000))
    words = net.embeddings[toxicity.word_forms(text)].sum(1)
    padded, total = np.concatenate((np.zeros((2, toxicity.SIZE)), words)), net.bias
    for width, filters, weights in zip(toxicity.WIDTHS, net.filters, net.weights):
        shown = np.array([np.einsum("ws,wsf->f", padded[at - width + 1:at + 1], filters) for at in range(2, len(padded))])
        total += (np.sort(np.maximum(shown, 0), axis=0)[-toxicity.LARGEST:] * weights).sum()
    assert net.logit(text, net.responses()) == pytest.approx(total, rel=1e-4)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; those with two or more made-up insults are toxic."""
    r = random.Random(6)
    plain = ["".join(r.choices("abcdefghijkl", k=r.randint(3, 8))) for _ in range(300)]
    rows = []
    for i in range(1200):
        words, toxic = r.choices(plain, k=r.randint(10, 80)), int(i % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(r.randrange(len(words)), r.choice(["zwogglebad", "zwogglehead", "Quirf!", "vuxom"]))
        rows.append((i, " ".join(words), toxic, r.choice(["en", None])))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string").cache()


def test_toxicity_is_learnt_and_told_from_unseen_texts(spark, labelled):
    model = toxicity.fit(labelled.where("doc_id % 5 > 0"), labelled.select("doc_id", "toxic"))
    held_out = toxicity.score(labelled.where("doc_id % 5 = 0").withColumn("score", F.lit("old")), model)
    assert held_out.columns == ["doc_id", "text", "toxic", "lang", "score"]
    rows = held_out.collect()
    assert np.mean([(row["score"] >= 0.5) == bool(row["toxic"]) for row in rows]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("word " * 100_000 + "zwogglebad vuxom quirf",)], "text string")
    scores = [row["score"] for row in toxicity.score(odd, model).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 <= scores[3] <= 1
    assert toxicity.score(odd.limit(0), model).count() == 0


def test_toxicity_without_labels_of_both_classes_finds_nothing(spark, labelled):
    for some in (labelled.limit(0), labelled.where("toxic = 0").limit(50), labelled.withColumn("toxic", F.lit(None).cast("int")).limit(50)):
        scored = toxicity.score(labelled.limit(20), toxicity.fit(labelled, some))
        assert all(0 <= row["score"] < 0.5 for row in scored.collect())


def test_toxicity_learns_from_long_texts_and_in_several_tasks(spark, labelled, monkeypatch):
    """The made-up texts again, behind so many dots that each is a long text."""
    long = labelled.withColumn("text", F.concat(F.lit("." * 20_001), "text"))
    monkeypatch.setattr(toxicity, "PER_TASK", 400)
    model = toxicity.fit(long.where("doc_id % 5 > 0"), long.select("doc_id", "toxic"))
    rows = toxicity.score(long.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(row["score"] >= 0.5) == bool(row["toxic"]) for row in rows]) > 0.95


def test_toxicity_exchanges_fewer_copies_than_texts_grow(spark, labelled, monkeypatch):
    tasks, known_forms = [], toxicity.known_forms

    def noted(texts):
        tasks.append(texts.rdd.getNumPartitions())
        return known_forms(texts)

    monkeypatch.setattr(toxicity, "PER_TASK", 10)
    monkeypatch.setattr(toxicity, "known_forms", noted)
    for size in (90, 810):
        toxicity.train(labelled.where(F.col("doc_id") < size).repartition(100))
    assert tasks == [3, 9]
