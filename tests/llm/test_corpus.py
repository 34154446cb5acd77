"""Corpus operators against brute force on small made-up texts, odd rows included."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.decontamination import contamination
from logweave.llm.embeddings import similar_vectors
from logweave.llm.language import identify_language, learn_languages
from logweave.llm.minhash import dart_signature, near_duplicates
from logweave.llm.packing import checksum, pack, pack_lengths, tokenize
from logweave.llm.pages import align, fold, main_text
from logweave.llm.pii import personal_data, redact
from logweave.llm.quality import learn_quality, score_quality
from logweave.llm.repeats import remove_repeats
from logweave.llm.text import mix, word_hashes
from logweave.llm.toxicity import learn_toxicity, score_toxicity

# The texts, names and numbers below are made up for these tests.
SYLLABLES = {"aa": ["ba", "do", "mi", "ru", "ta"], "zz": ["kel", "wosh", "grim", "thu", "yeck"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two invented languages with copies, near copies, odd rows and columns named like outputs."""
    rng = np.random.default_rng(7)
    rows = [(i, _text(rng, lang := ("aa", "zz")[i % 2], int(rng.integers(5, 300))), lang) for i in range(60)]
    long = _text(rng, "aa", 400)
    rows += [(100, long, "aa"), (101, long, "aa"), (102, long.replace(" ", "  ") + " x", "aa"), (103, long, None)]
    rows += [(110, None, "aa"), (111, "", "zz"), (112, "!!! 123", "aa"), (113, _text(rng, "zz", 20_000), "zz"), (114, "ba", "aa")]
    return spark.createDataFrame([(*r, 1, "x", 0) for r in rows], "doc_id long, text string, lang string, score int, id string, bucket int")


def test_language(docs):
    trees = learn_languages(docs.where("doc_id % 3 != 0"))
    out = {r.doc_id: r for r in identify_language(docs, trees).collect()}
    assert len(out) == docs.count()
    assert all(out[i].lang_pred == ("aa", "zz")[i % 2] for i in range(60))
    assert [out[i].lang_pred for i in (110, 111, 112)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in out.values())


def test_signature_estimates_weighted_similarity():
    elements = mix(np.arange(1, 401, dtype=np.uint64))
    a = np.random.default_rng(1).uniform(0.5, 6, 400)
    b = a * np.random.default_rng(2).uniform(0.6, 1.3, 400)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((dart_signature(elements, a, 3000) == dart_signature(elements, b, 3000)).mean() - exact) < 0.03


def test_near_duplicates(docs):
    out = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert len(out) == docs.count()
    assert [out[i].cluster_id for i in (100, 101, 102, 103)] == [100] * 4
    assert {i for i, r in out.items() if not r.kept} == {101, 102, 103}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_contamination(spark, docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    items = [(1, " ".join(texts[0].split()[:25])), (1, " ".join(texts[0].split()[:25])), (2, "BA!"), (3, None), (4, "ba do"), (12, texts[100])]
    out = {r.doc_id: r for r in contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    words = lambda t: re.findall(r"[a-z0-9]+", t.lower())
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage or "")
            windows = {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} if w else set()
            n = min(10, len(w))
            for k in range(len(own) - n + 1 if w else 0):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item))
        assert (out[i].n_words, out[i].n_hit, out[i]["items"], out[i].contaminated) == (len(own), len(hit), sorted(found), bool(hit))


def test_personal_data(spark):
    texts = ["mail a.b@c.de or 1.2.3.4, card 4111 1111 1111 1111!", "call +1 (234) 555-0199", "999.1.1.1 and 4111111111111112", None, ""]
    texts += [f"my secret code {i}{i}@x{i}.org now" for i in range(1, 9)] + ["my secret code QX-7741 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data(docs)
    got = {(r.doc_id, r.kind, texts[r.doc_id][r.start : r.end], r.by_format) for r in found.collect()}
    assert {g for g in got if g[0] < 5} == {
        (0, "email", "a.b@c.de", True), (0, "ip", "1.2.3.4", True), (0, "card", "4111 1111 1111 1111", True), (1, "phone", "+1 (234) 555-0199", True)
    }
    assert (13, "email", "QX-7741", False) in got and len(got) == 13
    clean = {r.doc_id: r.text for r in redact(docs, found).collect()}
    assert clean[0] == "mail [email] or [ip], card [card]!" and clean[2] == texts[2] and clean[3] is None


def test_repeated_rows_are_searched_once(spark):
    text = "a.b@c.de and x.y@z.org"  # made up
    found = personal_data(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(1, 0, 8), (1, 13, 22), (2, 0, 8), (2, 13, 22)]


def test_rare_pattern_in_a_large_table(spark):
    # Made-up addresses and codes.
    rare = [(i, f"my secret code {i}{i}@x{i}.org now") for i in range(1, 7)] + [(7, "my secret code QX-7741 now")]
    many = spark.range(100, 20_100).selectExpr("cast(id as int) doc_id", "concat('u', id, '@y.org') text")
    found = personal_data(spark.createDataFrame(rare, "doc_id int, text string").unionByName(many))
    assert [(r.doc_id, r.kind, r.value) for r in found.where("not by_format").collect()] == [(7, "email", "QX-7741")]


def test_packing(docs):
    pieces = tokenize(docs)
    ids, sums = {}, {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids.setdefault(r.doc_id, [])) and len(r.ids) == (1024 if r.piece else len(r.ids))
        ids[r.doc_id] += r.ids
        sums[r.doc_id, r.piece] = zlib.crc32(np.array(r.ids, "<u4").tobytes())
    assert len(ids) == docs.count() and ids[110] == ids[111] == [2]
    placed = pack(checksum(pieces), documents=docs.count()).toPandas()
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in placed.itertuples()} == sums
    for _, group in placed.groupby("sequence_id"):
        group = group.sort_values("offset")
        assert (group.offset == group.length.cumsum() - group.length).all() and group.length.sum() <= 1024


def test_ids_equal_the_tokenizer_file(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 300_000 + "b", "one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n\n b <|endoftext", "none"]
    pieces = tokenize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    ids = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert ids == {i: [*reference.encode(text).ids, 2] for i, text in enumerate(texts)}


def test_local_search_empties_bins():
    lengths = np.random.default_rng(3).integers(1, 400, 3000)
    where, _ = pack_lengths(lengths, 1024)
    assert np.bincount(where, lengths).max() <= 1024
    assert len(set(where)) == -(-lengths.sum() // 1024)


def test_repeats(docs):
    length = 60
    texts = {r.doc_id: (r.text or "").encode() for r in docs.where("doc_id != 113").collect()}
    starts = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for r in remove_repeats(docs.where("doc_id != 113"), length=length).collect():
        text, cut = texts[r.doc_id], set()
        for k in range(len(text) - length + 1):
            if starts[text[k : k + length]] > 1:
                cut.update(range(k, k + length))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in cut)


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    rows = [(i, [float(x) for x in centres[i % 20] + rng.normal(size=16) * 0.15]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, [2 * x for x in rows[0][1]])]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] + [1.0] * 15), (404, [1.0])]
    out = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    want = {i: int(near[k].sum()) - 1 for k, (i, _) in enumerate(rows)}
    assert {i: out[i].n_links for i in want} == want
    assert all(out[i].component_id == out[j].component_id for (p, (i, _)), (q, (j, _)) in combinations(enumerate(rows), 2) if near[p, q])
    assert all(out[i].n_links == 0 and out[i].kept for i, _ in odd)


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(x) for x in rng.normal(size=n)] for n in (16, 16, 24)]
    rows = [(i, [x * (1 + 0.01 * (i + k) % 0.03) for k, x in enumerate(vectors[i % 3])]) for i in range(12)] + [(12, [1.0] * 25)]
    out = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [(out[i].n_links, out[i].component_id) for i in range(13)] == [(3, i % 3) for i in range(12)] + [(0, 12)]


def test_classifiers_on_held_out_texts(spark, docs):
    label = F.when(F.col("lang") == "zz", 1).otherwise(0)
    labelled = docs.where("doc_id < 60").withColumns({"toxic": label, "quality": label})
    shouting = labelled.withColumn("text", F.when(F.col("quality") == 1, F.upper("text")).otherwise(F.col("text")))
    rare = labelled.where("lang = 'aa' or doc_id < 20")  # most texts are not toxic
    toxic = score_toxicity(labelled.where("doc_id % 5 = 0"), learn_toxicity(labelled, rare.where("doc_id % 5 != 0")))
    assert toxic.where("predicted != toxic").count() == 0
    good = score_quality(shouting.where("doc_id % 5 = 0"), learn_quality(shouting, shouting.where("doc_id % 5 != 0")))
    assert good.where("predicted != quality").count() == 0
    assert score_toxicity(docs, learn_toxicity(docs, labelled)).where("score between 0 and 1").count() == docs.count()
    assert learn_quality(docs, labelled.limit(0)) is None


def test_wrappers():
    assert fold("a b b b c d c d".split()) == ["a", "(b)+", "(c d)+"]
    assert align(["a", "b", "c"], ["a", "(b)+", "d", "c"]) == ["a", "(b)+", "d?", "c"]


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
      <div class="ad">Buy</div><article><h1>Head &amp; tail</h1><p>First  <b>bold</b>
      words {}<p>Second</article><div id="comments"><p>Nice!</p></div><footer>&copy; me</footer></body></html>"""
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(6)] + [(7, "http://h.example/y", None), (8, None, "plain"), (9, "", "")]
    out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert len(out) == 9 and out[7] == out[9] == ""
    assert [out[i].splitlines() for i in range(6)] == [["Head & tail", f"First bold words {i}", "Second"] for i in range(6)]
    assert "Nice" not in out[2] and "Menu" not in out[2] and "Buy" not in out[2]


def test_main_text_follows_each_page_structure(spark):
    # Made-up pages of one host: with an article element, in a section, in a division, and copies of one page.
    note = "<div><p>Made for you by the whole team of this site</div>"
    story = "A story of some length about the number"
    pages = [f"<body>{note}<article><p>{story} {i}</article>" for i in range(6)]
    pages += [f"<body>{note}<section><h1>Part {i}</h1><p>{story} {i}<ul><li>one<li>two {i}</ul></section>" for i in range(6)]
    pages += [f"<body>{note}<table><tr><td>{story} {i}</table>" for i in range(2)]
    pages += ["<body><dl><dd>Only this</dl>"] * 6 + ["plain", "plain<p>more"]
    rows = [(i, "http://h.example/x", page) for i, page in enumerate(pages)]
    out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [out[i] for i in range(6)] == [f"{story} {i}" for i in range(6)]
    assert [out[i + 6].splitlines() for i in range(6)] == [[f"Part {i}", f"{story} {i}", "one", f"two {i}"] for i in range(6)]
    assert [out[i] for i in (12, 13)] == [f"{story} {i}" for i in range(2)]
    assert [out[i] for i in range(14, 22)] == ["Only this"] * 6 + ["plain", "plain\nmore"]


@pytest.mark.parametrize("pages", [4, 9])
def test_equal_headings_stay_and_answers_go(spark, pages):
    # Made-up recipes that share a heading, and articles that readers discuss.
    recipes = [f"<body><div><h2>Dish</h2><p>Take {i} spoons of flour and bake them for an hour</div>" for i in range(pages)]
    talks = [f'<article><p>Story {i}</p><div class="discussion"><p>First!</div></article>' for i in range(pages)]
    rows = [(i, f"http://{'a' if i < pages else 'b'}.example/", page) for i, page in enumerate(recipes + talks)]
    out = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [out[i].split("\n")[0] for i in range(pages)] == ["Dish"] * pages
    assert [out[i + pages] for i in range(pages)] == [f"Story {i}" for i in range(pages)]


def test_words_are_hashed_alike_everywhere():
    assert list(word_hashes("One twO")) == list(word_hashes("...one, two")) and len(word_hashes(None)) == 0
