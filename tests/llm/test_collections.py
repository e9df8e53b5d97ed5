"""Mixing, packing, nearest vectors, archives, articles and transcripts on small made-up tables."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docflow.llm import archive, article, mixing, neighbours, packing, transcripts
from docflow.session import new_work_dir


def targets_by_hand(sizes, weights, share, passes):
    """Targets by sharing out again and again what capped sources can't use."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * rate > passes * sizes[s]}
        if not full:
            return target | {s: weight[s] * rate for s in free}
        for s in full:
            target[s] = passes * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_mix_meets_targets(spark):
    r = random.Random(1)
    rows = [(i, " ".join(["w"] * r.randint(0, 40)), r.choices(["hot", "b", "c", "é", None, ""], [9, 3, 1, 1, 1, 1])[0], 0) for i in range(3000)]
    rows += [(5000, None, "b", 0), (5001, "", "only", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    plan = mixing.mix_plan(mixing.shuffled(docs.drop("target")))
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = targets_by_hand(sizes, (3, 1, 2), 1.5, 2)
    got = {r["source"]: r for r in plan.collect()}
    assert {s: r["source_size"] for s, r in got.items()} == dict(sizes)
    assert {s: round(r["target"], 6) for s, r in got.items()} == {s: round(t, 6) for s, t in want.items()}
    taken = defaultdict(int)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        taken[row["source"]] += len((row["text"] or "").split())
    assert all(abs(taken[s] - want[s]) <= 80 for s in want)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_words_are_parted_by_six_characters_only(spark):
    df = spark.createDataFrame([("a b c\x0bd\r\ne ",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(mixing.words(F.col("text"))).collect()] == [4, 0, 0]


def test_open_bins_take_the_best_fit_and_close_the_fullest():
    bins = packing.OpenBins(10, 2)
    assert [bins.put(n) for n in (6, 7, 3, 9, 4, 1)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (2, 9)]
    bins = packing.OpenBins(10, 2)
    assert [bins.put(n)[0] for n in (6, 7, 8, 3, 4)] == [0, 1, 2, 0, 3]  # the bin with seven closes for the third


def test_packing_is_whole_and_gapless(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, r = Tokenizer.from_file(path), random.Random(2)
    texts = {i: " ".join(r.choices("some words of a made up text".split(), k=r.randint(1, 90))) for i in range(200)} | {900: None, 901: "", 902: "x " * 200}
    docs = spark.createDataFrame([*texts.items(), (5, texts[5])], "doc_id long, text string").withColumn("offset", F.lit("x"))
    rows = packing.pack_documents(docs, path, 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want = [(n, at, len(ids[at:at + 64]), zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes())) for n, at in enumerate(range(0, len(ids), 64))]
        assert sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces[doc_id]) == sorted(want * (2 if doc_id == 5 else 1))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.1 * sum(n for parts in sequences.values() for _, n in parts) / 64 + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_probes_come_in_order_of_cost():
    place = np.random.RandomState(3).uniform(-3, 3, 4)
    found = neighbours.probes(place, 60)
    home = np.floor(place)
    costs = [(np.where(s < home, place - home, np.where(s > home, home + 1 - place, 0)) ** 2).sum() for s in found]
    assert len({tuple(s) for s in found}) == 60 and np.allclose(costs, sorted(costs))


def test_nearest_vectors_against_brute_force(spark):
    r = np.random.RandomState(4)
    vectors = r.standard_normal((400, 16)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (1005, [float("inf")] * 16), (None, rows[3][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cell", F.lit(1))
    got = defaultdict(list)
    for row in neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[row["query_id"]].append((row["vec_id"], row["score"]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        scores = unit @ unit[query]
        want = sorted((i for i in range(400) if i != query), key=lambda i: (-round(scores[i], 12), i))[:5]
        hits += len({v for v, _ in got[query]} & set(want))
        assert all(abs(score - scores[v]) < 1e-12 for v, score in got[query]) and len(got[query]) == 5
    assert set(got) == set(range(0, 400, 50)) and hits >= 36
    assert [v for v, _ in got[0]] == [50, 51, 52, 53, 54] and [v for v, _ in got[50]] == [0, 51, 52, 53, 54]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_archive_round_trip(spark):
    page = "<p>made up</p>\r\n\r\n"
    rows = [(3, "http://B.example.org/x y", page), (1, "https://www.b.example.org/", page), (2, None, None), (4, "", ""), (4, "", ""), (5, "http://é.example/#top", "é" * 90_000), (None, "http://b.example.org/", page), (6, "mailto:x@example.org", "one")]
    df = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, key string")
    folder = new_work_dir(spark, "archives")
    captures = archive.write_archives(df, folder)
    files = archive.write_index(captures, folder)
    got = sorted((str(r["page_id"]), r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archive.look_up(captures, folder, files).collect())
    assert got == sorted([
        ("3", 18, "revisit", 1), ("1", 18, "response", None), ("2", 0, "response", None), ("4", 0, "revisit", 2), ("4", 0, "revisit", 2),
        ("5", 180_000, "response", None), ("None", 18, "response", None), ("6", 3, "response", None),
    ])
    one = spark.createDataFrame([("org,example,b)/x y 00000000000000000003",), ("nothing",)], "key string")
    assert [r["page_id"] for r in archive.look_up(one, folder, files).collect()] == [3]
    empty = archive.write_archives(df.limit(0), folder)
    assert archive.look_up(one, folder, archive.write_index(empty, folder)).count() == 0


def test_keys_in_many_blocks_are_found(spark, monkeypatch):
    folder = new_work_dir(spark, "archives")
    df = spark.range(2500).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h.example/"), F.col("id") % 7).alias("url"), F.col("id").cast("string").alias("html"))
    captures = archive.write_archives(df, folder)
    found = archive.look_up(captures, folder, archive.write_index(captures, folder))
    assert sorted(r["page_id"] for r in found.collect()) == list(range(2500))


def test_url_keys():
    assert archive.url_key("https://www.News.example.org:80/A?b#c") == "org,example,news)/a?b"
    assert archive.url_key(None) == "" and archive.url_key("http://a.b") == "b,a)/" and archive.url_key("/only/path") == "/only/path"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    # Made-up pages with parts that aren't the article.
    ("<title>t</title><nav><a href=x>menu</a></nav><div class='ad'>buy</div><article><h1>A &eacute;</h1><p><b>one\n  two<br>three<p>four</article><footer>end</footer>", "A é\none two three\nfour"),
    ("<body><header>top</header><div id=main><h1>Head</h1><p>Some long text of the article here.</p><ul><li>first<li>second</ul><form><p>mail</form></div><div class='user-comments'><p>nice</p></div><script>var a='<p>no</p>'</script></body>", "Head\nSome long text of the article here.\nfirst\nsecond"),
    ("<main><header><h1>Kept</h1></header><section><p>Part one is about this long.</section><section><p>Part two is about this long.</section></main><aside>no</aside>", "Kept\nPart one is about this long.\nPart two is about this long."),
])
def test_article_text(html, text):
    assert article.main_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    # Made-up pages whose left-out parts lack their end tags.
    ("<body><div><p class=notice>Read this first<p>The article.<p>More of it.</div></body>", "The article.\nMore of it."),
    ("<body><ul><li class=share>send<li>first item<li>second item</ul></body>", "first item\nsecond item"),
    ("<body><div><nav><a href=x>menu</a></div><div><p>The article.</div></body>", "The article."),
    ("<head><title>t</title><body><p>The article.", "The article."),
])
def test_left_out_parts_end_where_others_do(html, text):
    assert article.main_text(html) == text


@pytest.mark.parametrize("wrapper", [
    "<div class='layout has-sidebar'>", "<div class=no-sidebar>", "<div class=with-nav>", "<div id=share-price-report>", "<form action=/page>", "<div class=comments-open>",
])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_of_the_article_stay(wrapper, inner):
    # A made-up page; the parts beside the article have names of the same kind.
    page = f"""<body><div class=cookie>We use cookies.</div>{wrapper}<div class=sidebar><p>More to read.</div>
        <{inner}><h1>Prices</h1><p>{"Prices rose again. " * 20}</{inner}><form><p>Your mail</form></{wrapper[1:5].strip()}></body>"""
    assert article.main_text(page) == "Prices\n" + ("Prices rose again. " * 20).strip()


@pytest.mark.parametrize("comment", ["div", "article class=comment"])
def test_long_comments_are_no_wrapper(comment):
    # A made-up page with more comments than article.
    page = f"<div><h1>Prices</h1><p>{'Prices rose. ' * 9}</div><div id=comments>{f'<{comment}>I knew that they would.</{comment[:7].strip()}>' * 40}</div>"
    assert article.main_text(page) == "Prices\n" + ("Prices rose. " * 9).strip()


@pytest.mark.parametrize("outer", ["article", "main", "div", "div class=has-sidebar"])
@pytest.mark.parametrize("core", ["section", "ul", "table", "blockquote"])
def test_all_sections_of_an_uneven_article_stay(outer, core):
    # A made-up article, most of whose text is in one part, beside a list of links.
    item = {"section": "<p>", "ul": "<li>", "table": "<tr><td>", "blockquote": "<p>"}[core]
    say = lambda word, n: " ".join([word] * (n // (len(word) + 1)))
    html = f"""<body><div><a href=a>Home</a> | <a href=b>World news</a> | <a href=c>Sport</a></div><{outer}><h1>Head</h1><p>{say("intro", 200)}</p>bare <b>text</b> here
        <{core}>{(item + say("long", 300)) * 10}</{core}><section><h2>Next</h2><p>{say("second", 200)}</p><p>{say("third", 200)}</p></section>and the end</{outer[:7].split()[0]}></body>"""
    want = ["Head", say("intro", 200), "bare text here", *[say("long", 300)] * 10, "Next", say("second", 200), say("third", 200), "and the end"]
    assert article.main_text(html).split("\n") == want


def test_article_of_a_deep_page():
    assert article.main_text("<div>" * 20_000 + "deep text" + "<p>x") == "deep text\nx"


def test_roles_are_recovered(spark):
    # Made-up conversations; some turns have no speaker marker.
    r = random.Random(5)
    say = lambda n: " ".join(r.choices("some made up words to say".split(), k=n))
    def talk(i):
        names = r.choice([("User: ", "Assistant: "), ("Q: ", "A: "), ("[human] ", "[ai] ")])
        lines = []
        for turn in range(6):
            mark = "" if turn and r.random() < 0.15 else names[turn % 2]
            role = ("user", "assistant")[turn % 2]
            lines += [(mark + say(4 + turn % 2 * 40), role, True), (say(5), role, False), ("", role, False)]
        return i, [{"text": t, "role": a, "opens": o} for t, a, o in lines]
    talks = [talk(i) for i in range(300)]
    labelled = spark.createDataFrame([*talks[:200], (999, None)], "id long, lines array<struct<text:string,role:string,opens:boolean>>")
    model = transcripts.fit(labelled)
    right = total = 0
    for _, lines in talks[200:]:
        found = model.states(transcripts.features([line["text"] for line in lines]))
        right += sum(state == (line["role"], line["opens"]) for state, line in zip(found, lines, strict=True))
        total += len(lines)
    assert right / total > 0.97
    df = spark.createDataFrame([("User: hi\n\nAssistant: hello\nthere",), (None,), (" \n",)], "transcript string").withColumn("turns", F.lit(0))
    got = transcripts.parse_transcripts(df, model).collect()
    assert got[0]["rendered"] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\nthere\n<|end|>\n"
    assert [row["turns"] for row in got[1:]] == [[], []] and got[1]["rendered"] == ""
    assert transcripts.parse_transcripts(df.limit(0), transcripts.fit(labelled.limit(0))).count() == 0


@pytest.mark.parametrize("ids", ["null", "one", "copies"])
def test_sources_without_ids_of_their_own_meet_their_targets(spark, ids):
    """A source whose documents have no id, or all the same, even where whole rows repeat."""
    rows = [(None if ids == "null" else 7, f"{'same' if ids == 'copies' else i} b c d e f g h i j", "odd") for i in range(1000)]
    rows += [(1000 + i, "w " * 10, "plain") for i in range(1000)]
    docs = mixing.shuffled(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = mixing.mix_plan(docs)
    taken = mixing.times_taken(docs, plan).groupBy("source").agg(F.sum(mixing.words(F.col("text")) * F.col("times")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(row["taken"] - row["target"]) <= 0.01 * row["target"] for row in taken.collect())


def test_few_vectors_are_all_found(spark):
    """With fewer vectors than a query wants, every one is an answer, however far away."""
    r = np.random.RandomState(1)
    for n in (1, 4, 12):
        df = spark.createDataFrame([(i, r.standard_normal(32).tolist()) for i in range(n)], "vec_id long, embedding array<double>")
        found = neighbours.nearest(df, df.where("vec_id % 5 = 0"), k=5).groupBy("query_id").count().collect()
        assert {row["query_id"]: row["count"] for row in found} == ({i: min(5, n - 1) for i in range(0, n, 5)} if n > 1 else {})


def test_scaled_copies_tie(spark):
    base = np.random.RandomState(2).standard_normal(8)
    rows = [(i, (base * 2.0 ** (i % 9)).tolist()) for i in range(40)] + [(100 + i, np.eye(8)[i].tolist()) for i in range(8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == [1, 2, 3, 4, 5]


def test_no_name_takes_prose_out_of_an_article():
    parts = [
        ('<h2 id="related-work">', "Related work", "</h2>"), ('<h2 id="search">', "Search", "</h2>"), ('<p class="ad-hoc">', "An ad hoc solution, made up here.", "</p>"),
        ('<section id="social-impact"><p>', "How people live with it.", "</p></section>"), ('<div class="banner-image"><p>', "The river in spring.", "</p></div>"),
    ]
    named = '<div class="ad-slot-1"><p>Buy now.</p></div><div class="comments-area"><p>First!</p></div><div class="newsletter signup"><p>Get our letter.</p></div>'
    body = "".join(map("".join, parts))
    assert article.main_text(f"<body><article><h1>A title</h1>{body}<p>{'Plain words. ' * 30}</p>{named}</article></body>").split("\n")[1:-1] == [text for _, text, _ in parts]


def test_words_that_only_look_like_markers_stay():
    """Made-up transcripts; every line opens a turn for this model."""
    first, change, show = np.ones(6), np.ones((6, 6)), np.ones((6, 40))
    first[[0, 2, 4]] = change[:, [0, 2, 4]] = 1000
    model = transcripts.Model(first, change, show)
    said = lambda *lines: [text for _, text in transcripts.turns("\n".join(lines), model)]
    assert said("Note: the meeting moved") == ["Note: the meeting moved"]
    assert said("[1] first source", "[1] again") == ["[1] first source", "[1] again"]
    assert said("## Summary", "all is well") == ["## Summary", "all is well"]
    assert said("User: hello", "Zed: hi", "Zed: bye", "Note: a", "Note: b") == ["hello", "hi", "bye", "Note: a", "Note: b"]
