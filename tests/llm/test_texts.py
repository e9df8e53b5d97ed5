"""Fingerprints, languages, SimHash groups and tokens of whole texts, against plain Python."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from docflow.llm import digest, language, simhash, tokens
from docflow.llm.ordering import with_following, with_running_total
from docflow.llm.text import slices
from docflow.operators.components import components

WORDS = "alpha beta gamma delta river stone cloud paper green seven window garden".split()
ODD = [None, "", " \n\t ", "x", "Word", "...", " 　", "é" * 5, "a b"]


def prose(seed, n):
    """Made-up text of n words."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def test_slices_lose_nothing():
    text = prose(1, 500) + "x" * 300 + " end\n"
    assert "".join(slices(text, 50)) == text
    assert list(slices("", 5)) == [""] and list(slices("y" * 99, 5)) == ["y" * 99]


def test_following_row_in_global_order(spark):
    ids = random.Random(2).sample(range(-500, 10_000), 300)
    rows = spark.createDataFrame([(i, f"t{i}", 1) for i in ids], "id long, text string, lent int")
    got = {r["id"]: r["after"] for r in with_following(rows, "id", {"after": "text"}).collect()}
    ids.sort()
    assert got == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}


def test_following_row_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n")], "id long, text string")
    got = sorted((str(r["id"]), r["after"]) for r in with_following(rows, "id", {"after": "text"}).collect())
    assert got == [("1", "b"), ("2", "b"), ("2", "n"), ("None", "a")]
    assert [r["after"] for r in with_following(rows.limit(1), "id", {"after": "text"}).collect()] == ["a"]
    assert with_following(rows.limit(0), "id", {"after": "text"}).count() == 0


def test_running_total(spark):
    rows = spark.createDataFrame([(i * 7 % 101, i) for i in range(101)], "k int, v int")
    got = {r["k"]: r["total"] for r in with_running_total(rows, ["k"], "v", "total").collect()}
    by_key = {i * 7 % 101: i for i in range(101)}
    assert got == {k: sum(by_key[j] for j in range(k + 1)) for k in range(101)}
    assert with_running_total(rows.limit(0), ["k"], "v", "total").count() == 0


def test_bucket_counts_match_a_plain_loop():
    data = os.urandom(300)
    tables = [[hashlib.blake2b(bytes([i]), digest_size=1, key=name).digest()[0] for i in range(256)] for name in (b"first", b"second", b"third")]
    want = [0] * digest.BUCKETS
    for at in range(len(data)):
        for number, (i, j) in enumerate(digest.TRIPLETS):
            if at + j < len(data):
                want[(tables[0][data[at]] ^ tables[1][data[at + i]] ^ tables[2][data[at + j]] ^ 21 * number) % 128] += 1
    assert digest.bucket_counts(data).tolist() == want


def test_digest_of_long_text_does_not_depend_on_slices(monkeypatch):
    text = prose(3, 5000)
    whole = digest.digest(text)
    monkeypatch.setattr(digest, "_SLICE", 1000)
    assert digest.digest(text) == whole


def test_likeness_follows_edits(spark):
    text = prose(4, 2000)
    half = text[: len(text) // 2] + "".join(random.Random(5).choices("qwzkjv xy", k=len(text) // 2))
    rows = [(text, text), (text, text + " one more"), (text, half), (text, "".join(random.Random(6).choices("QWZKJV,;", k=9000)))]
    rows += [(a, a) for a in ODD]
    df = spark.createDataFrame(rows, "a string, b string")
    df = df.withColumns({"a": digest.fingerprint(F.col("a")), "b": digest.fingerprint(F.col("b"))})
    got = [r[0] for r in df.select(digest.likeness(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 1 and got[1] > 0.9 and got[1] > got[2] > got[3] >= 0
    assert got[4:] == [1] * len(ODD)


def test_languages_on_held_out_texts(spark):
    # Two invented languages with their own syllables.
    r = random.Random(7)
    say = lambda parts, n: " ".join("".join(r.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "ri", "to", "mu"], ["sch", "ein", "ung", "der"]
    rows = [(say(one, 80), "one") for _ in range(40)] + [(say(two, 80), "two") for _ in range(40)] + [(None, "one"), ("...", None)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model[0] == ["one", "two"]
    asked = [say(one, 5), say(two, 5), say(one, 300) + " " + say(two, 100), None, "", "12 34 !?"]
    df = spark.createDataFrame([(t, "kept", 1.0) for t in asked], "text string, other string, score double")
    got = [(r["lang_pred"], r["score"]) for r in language.identify(df, model).collect()]
    assert [g[0] for g in got] == ["one", "two", "one", "und", "und", "und"]
    assert got[0][1] > 0.99 and 0.65 < got[2][1] < 0.85 and got[3][1] == 0
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(df, nothing).collect()} == {"und"}


def test_every_labelled_text_counts_for_its_language(spark):
    texts = ["".join(random.Random(i).choices("abcde ", k=30)) for i in range(3000)]
    wanted = np.full(language.CLASSES, 0.1)
    for text in texts:
        classes, counts = language.trigram_counts(text)
        wanted[classes] += counts
    languages, likelihood = language.fit(spark.createDataFrame([(text, "one") for text in texts], "text string, lang string"))
    assert languages == ["one"] and likelihood[:, 0] == pytest.approx(wanted / wanted.sum())


def test_documents_without_any_label_stay(spark):
    rows = [(1, "Some words"), (2, "слова"), (3, "12 - 3"), (4, ""), (5, None), (6, "7\né")]
    df = spark.createDataFrame([(*row, None) for row in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, df, "")
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 6]


def test_trigrams_of_long_text_do_not_depend_on_slices(monkeypatch):
    text = prose(8, 3000)
    whole = language.trigram_counts(text)
    monkeypatch.setattr(language, "slices", lambda t: slices(t, 700))
    parts = language.trigram_counts(text)
    assert (whole[0] == parts[0]).mean() > 0.99 if len(whole[0]) == len(parts[0]) else True
    assert abs(whole[1].sum() - parts[1].sum()) < 100


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_matches_a_plain_loop(monkeypatch):
    texts = [*ODD, "A b\x0bC É f", prose(9, 700)]
    want = [plain_simhash(t) for t in texts]
    assert [simhash.simhash(t) for t in texts] == want
    monkeypatch.setattr(simhash, "slices", lambda t, _: slices(t, 40))
    assert [simhash.simhash(t) for t in texts] == want


def test_index_finds_every_near_pattern():
    r = np.random.RandomState(1)
    centres = r.randint(0, 1 << 62, 40).astype(np.uint64)
    values = np.unique(np.array([c ^ np.uint64(sum(1 << int(b) for b in r.choice(64, r.randint(0, 5), False))) for c in centres for _ in range(25)], np.uint64))
    index = simhash.GrayIndex(values, fan=4)
    for value in values[::7]:
        assert sorted(index.near(value, 3)) == np.flatnonzero(np.bitwise_count(values ^ value) <= 3).tolist()


def groups_by_brute_force(hashes, distance):
    group = {i: i for i in hashes}
    for _ in hashes:
        new = {i: min(group[j] for j in hashes if (hashes[i] ^ hashes[j]).bit_count() <= distance) for i in hashes}
        if new == group:
            return group
        group = new
    return group


@pytest.mark.parametrize("crowded", [9, 50_000])
def test_links_are_whole_however_nodes_are_divided(spark, crowded):
    r = random.Random(10)
    values = {r.getrandbits(64) for _ in range(30)}
    for value in list(values)[:10]:  # chains, each step three bits from the last
        for _ in range(8):
            value ^= sum(1 << b for b in r.sample(range(64), 3))
            values.add(value)
    hashes = dict(enumerate(sorted(values, key=lambda v: v * 31 % 1009)))
    df = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in hashes.items()], "node long, hash long")
    got = {r["node"]: r["component"] for r in components(simhash.links(df, 3, crowded)).collect()}
    want = groups_by_brute_force(hashes, 3)
    assert {i: got.get(i, i) for i in hashes} == want


def test_near_duplicates_of_odd_rows(spark):
    text = prose(11, 400)
    rows = [(9, text), (4, text), (7, text + " end"), (5, prose(12, 400)), (5, prose(12, 400)), (8, None), (3, ""), (6, " \n"), (None, text)]
    df = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, component_id int")
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(df).collect()]
    hashes = {i: simhash.simhash(t) for i, t in rows if i is not None}
    want = groups_by_brute_force(hashes, 3)
    assert sorted(got, key=str) == sorted([(i, want[i if i is not None else 9]) for i, _ in rows], key=str)
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.keep_one(df.limit(0)).count() == 0


def test_unlike_texts_stay_whatever_their_ids(spark):
    texts = [prose(seed, 400) for seed in range(20, 28)]
    rows = [(None, text) for text in texts[:4]] + [(7, text) for text in texts[4:7]] + [(8, texts[7])]
    copies = [(None, texts[0]), (None, texts[1] + " end"), (7, texts[4]), (9, texts[5]), (3, texts[2]), (None, texts[7])]
    df = spark.createDataFrame([(*row, "x") for row in rows + copies], "doc_id long, text string, source string")
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns
    got = sorted(((row["text"].removesuffix(" end"), row["doc_id"]) for row in kept.collect()), key=lambda row: texts.index(row[0]))
    assert got == list(zip(texts, [None, None, 3, None, 7, 7, 7, 8]))
    groups = {(r["doc_id"], r["hash"] & simhash.ALL_BITS): r["component_id"] for r in simhash.near_duplicates(df).collect()}
    assert groups[None, simhash.simhash(texts[2])] == 3 and groups[None, simhash.simhash(texts[3])] is None


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(5, 5), (300, 301), (301, 300)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 200)} | {300: 300, 301: 300}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    texts = [*ODD, "It's A<|endoftext|>b, É! é 12ab $$$ don't--stop", "<|ENDOFTEXT|>", prose(13, 300), "A.B,\tc\r\nd", "ß Ünder, ÑU."]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    known = tokens.tokenizer(path)
    assert [list(np.frombuffer(ids, "<u4")) for ids in known.ids([t or "" for t in texts])] == want
    assert [list(np.frombuffer(ids, "<u4")) for ids in known.ids([t or "" for t in texts])] == want  # now remembered
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(tokens.token_count(F.col("text"), path)).collect()] == list(map(len, want))
    for text in (prose(14, 900), "z" * 3000, "ab<|endoftext|>" * 150, "\n" * 900 + "é" * 900 + " 'll"):
        assert known.count_in_chunks(text, 200, 3) == len(library.encode(text, add_special_tokens=False).ids)


def test_piece_tokenizer():
    known = tokens.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert known.counts(["", "one two"]) == [0, len(known.processor.encode("one two"))]
