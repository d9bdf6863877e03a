"""The corpus operators against plain versions, on small rows made up here."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import (ann, arrays, bpe, html_text, near_duplicates, packing, quality, repeated_text, sharding, topk,
                            toxicity)

DOCS = "doc_id long, text string, lang string, doc string"
WORDS = "river stone apple quiet window seven garden letter morning silver cloud paper".split()


def made_up_texts():
    """Copies, near copies, shared passages, empty, null, odd and long texts."""
    random.seed(5)
    base = [" ".join(random.choices(WORDS, k=n)) for n in (3, 40, 200, 400, 90)]
    near = base[3].split()
    near[200] = "changed"
    odd = ["", None, "   \n", "é" * 70, "a" * 3000, "don't 12's  x\t!!  漢字  ", base[2], base[2], " ".join(near),
           base[1] + " end. " + base[4], "start " + base[4]]
    return [(i, text, "en", "clash") for i, text in enumerate(base + odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def bytes_repeated(texts):
    """How many bytes of each text lie in 50-byte strings of texts with smaller keys."""
    first, expected = {}, {}
    for i, text in texts.items():
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        expected[i] = sum(gone)
    return expected


def test_repeated_passages_match_brute_force(docs):
    expected = bytes_repeated({i: (text or "").encode() for i, text, *_ in made_up_texts()})
    found = repeated_text.remove_repeated(docs, 50)
    assert {r.doc_id: r.n_removed for r in found.collect()} == expected
    assert {"lang", "doc", "kept_text"} <= set(found.columns)


def test_passages_across_two_copies_are_found_again(spark):
    """The third text of each four is all copies, yet the fourth repeats a string that begins there."""
    random.seed(11)
    texts = []
    for shared in (20, 30, 40, 45, 49) * 12:
        before, phrase, after, other = ("".join(random.choices("abcdefghijklmnopqrstuvwxyz ", k=n)) for n in (150, shared, 150, 80))
        quoted = before[-random.randint(1, 50 - shared):] + phrase + after
        texts += [before + phrase, phrase + after, before + phrase + after, other + quoted]
    found = repeated_text.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 50)
    assert {r.doc_id: r.n_removed for r in found.collect()} == bytes_repeated({i: text.encode() for i, text in enumerate(texts)})


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for i, text, *_ in made_up_texts():
        words = (text or "").encode().lower().split()
        sets[i] = {b" ".join(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = near_duplicates.near_duplicates(docs, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_sets_compared_together_equal_single_comparisons():
    random.seed(3)
    sets = [set(random.sample(range(40), random.randint(1, 40))) for _ in range(30)]
    hashes = arrays.mix(np.arange(1, 41, dtype=np.uint64))
    column = pa.chunked_array([[np.sort(hashes[sorted(x)]).tobytes() for x in sets]], pa.binary())
    for percent in (30, 60, 100):
        expected = [[100 * len(a & b) >= percent * len(a | b) for b in sets[10:]] for a in sets[:10]]
        assert near_duplicates.alike_sets(column[:10], column[10:], percent).tolist() == expected


def test_joining_links_are_few_and_join_the_same():
    linked = np.random.default_rng(1).random((20, 30)) < 0.08

    def join(rows, columns):
        part = list(range(50))
        for a, b in zip(rows, columns, strict=True):
            old, new = part[a], part[20 + b]
            part = [new if g == old else g for g in part]
        return {tuple(i for i, g in enumerate(part) if g == h) for h in part}

    rows, columns = near_duplicates.joining_links(linked)
    assert len(rows) < 50 and linked[rows, columns].all()
    assert join(rows, columns) == join(*np.nonzero(linked))
    assert len(near_duplicates.joining_links(np.ones((20, 30), bool))[0]) == 49


def test_large_groups_lose_no_link(spark, monkeypatch):
    """A group of near copies, compared in blocks of eight."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    random.seed(9)
    start = [str(random.random()) for _ in range(200)]
    rows, sets = [], []
    for i in range(60):
        text = list(start)
        for at in random.sample(range(200), random.choice((1, 2, 3, 4, 5))):
            text[at] = f"new{i}-{at}"
        rows.append((i, " ".join(text)))
        sets.append({tuple(text[k:k + 5]) for k in range(196)})
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_ids_equal_the_encoders_and_decode_back(docs, ranks):
    encoder = bpe._vocabulary(ranks)[0]
    rows = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    texts = {i: text or "" for i, text, *_ in made_up_texts()}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: encoder.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == texts


def test_packed_sequences_are_gapless_and_hold_every_token(docs, ranks):
    rows = packing.pack_documents(docs, ranks, 128).collect()
    encoder = bpe._vocabulary(ranks)[0]
    texts = {i: encoder.encode_ordinary(text or "") + [0] for i, text, *_ in made_up_texts()}
    sequences = {}
    for r in rows:
        ids = texts[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, texts.values()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


def test_plan_fills_sequences_where_lengths_allow():
    plan = packing.plan_sequences({60: 3, 40: 3, 70: 2, 30: 2}, 100)
    assert sum(times for times, _ in plan) == 5


@pytest.mark.parametrize("gap, left, filling", [
    (6000, dict.fromkeys([2500, *range(3500, 5999)], 1), [3500, 2500]),  # over 2000 single lengths are dominated by 5998
    (1000, dict.fromkeys(range(10, 22), 1) | {500: 2, 600: 1}, [500, 500]),  # beside 600, no choice of the others can win
])
def test_best_filling_takes_no_steps_on_fillings_that_cannot_win(gap, left, filling):
    assert packing.best_filling(gap, sorted(left), left) == filling


def test_thousands_of_one_token_pieces_fill_whole_sequences():
    plan = packing.plan_sequences({1: 5000, 700: 4}, 2048)
    assert sum(times for times, _ in plan) == 4  # 7800 tokens
    assert sum(times * filling.count(1) for times, filling in plan) == 5000


def vectors(spark, n=300):
    values = np.random.default_rng(3).normal(size=(n, 8))
    values[1] = values[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(n, None), (n + 1, [None] * 8), (n + 2, [float("nan")] * 8), (n + 3, [0.0] * 8)]
    return values, spark.createDataFrame(rows + odd, "id long, vector array<double>")


def best(values, query, k):
    score = values @ values[query]
    return [i for i in np.lexsort((np.arange(len(values)), -score)) if i != query][:k]


def test_top_k_and_neighbours_match_brute_force(spark):
    values, table = vectors(spark)
    whole = np.floor(values * 16)
    numbers = table.where("id < 300").select("id", F.transform("vector", lambda x: F.floor(x * 16)).alias("vector"))
    exact = topk.top_k(numbers, numbers.where("id % 50 = 0"), 5, rows_per_block=100).orderBy("query_id", "rank").collect()
    near = ann.search_neighbours(table, table.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 50):
        assert [r.id for r in exact if r.query_id == query] == best(whole, query, 5)
        found = {r.id for r in near if r.query_id == query}
        assert len(found & set(best(values, query, 5))) >= 4


def test_jump_hash_moves_rows_only_into_the_new_shard(spark, docs):
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    before, after = sharding.jump_hash(keys.copy(), 24), sharding.jump_hash(keys.copy(), 25)
    assert set(after[before != after]) == {24} and np.bincount(before).min() > 100
    rows = sharding.shard_documents(docs, 3).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_classifiers_learn_made_up_labels(spark):
    random.seed(2)
    rows = []
    for i in range(400):
        words = random.choices(WORDS, k=60)
        rows.append((i, " ".join(words + ["nastyword"] * (i % 2)) if i % 4 < 2 else " ".join(words + ["nastyword"] * (i % 2)).upper() + "!!! ###",
                     i % 2, int(i % 4 < 2)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int, good int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300").unionByName(
        spark.createDataFrame([(999, None, 0, 1)], table.schema))
    toxic = toxicity.score_toxicity(test, toxicity.fit_toxicity(train.withColumnRenamed("toxic", "label")))
    good = quality.score_quality(test, quality.fit_quality(train.withColumnRenamed("good", "label")))
    assert toxic.where("doc_id < 999 and (score >= 0.5) <> (toxic = 1)").count() == 0
    assert good.where("doc_id < 999 and (score >= 0.5) <> (good = 1)").count() == 0
    assert good.where("score is null").count() == toxic.where("score is null").count() == 0


def test_main_text_of_pages():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">Cookies!</div>
    <article><h1>Title</h1><p>One &amp;\n two<br>three<script>var a = "</p>";</script></p><aside>Advert</aside><p>Last</article>
    <section class="comments"><p>First!</p></section><footer>Foot</footer>"""
    assert html_text.main_text(page) == "Title\n\nOne & two three\n\nLast"
    assert html_text.main_text(None) == html_text.main_text("<p></p>") == ""


def test_asides_without_end_tags_end_where_the_next_block_begins():
    page = "<article><p>One<p class='notice'>Note <b>this</b><p>Two<ul><li>a<li class='advert'>Buy<ul><li>x</ul>now<li>b</ul><p>Three</article>"
    assert html_text.main_text(page).split("\n\n") == ["One", "Two", "a", "b", "Three"]
    last = "<article><ul><li>a<li class='advert'>Buy</ul><p>Two</article>"
    assert html_text.main_text(last).split("\n\n") == ["a", "Two"]


@pytest.mark.parametrize("page", [
    '<main><div class="row with-sidebar"><article>{}</article></div></main>',
    '<main><div class="row sidebar-right"><article>{}</article><div class="sidebar">Links</div></div></main>',
    '<article class="post comments-open">{}</article>',
    '<main class="social"><article id="share">{}</article></main>',
    '<div class="page has-sidebar"><div>{}</div><div class="sidebar">Links</div></div>',
    '<main><p>{}</p><div class="comments"><article class="comment">First!</article></div></main>',
    '<main><article>{}</article><div class="social"><article>Post</article></div></main>',
])
def test_class_words_of_wrappers_lose_no_article(page):
    assert html_text.main_text(page.format("<h1>Title</h1><p>Some text</p>")) == "Title\n\nSome text"


def test_rows_without_a_key_stay(spark, ranks):
    text = " ".join(WORDS * 3)
    table = spark.createDataFrame([(None, text), (None, None), (1, text), (2, text), (2, text), (3, "other words")],
                                  "doc_id long, text string")
    groups = near_duplicates.near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in groups) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True)]
    cut = repeated_text.remove_repeated(table)
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut.collect()) == [
        (0, 0), (0, 0), (1, 0), (2, len(text)), (2, len(text)), (3, 0)]
    for result in (packing.pack_documents(table, ranks, 128), bpe.encode_documents(table, ranks), sharding.shard_documents(table, 4)):
        assert result.count() == 6
    points = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [2.0, 1.0])], "id long, vector array<double>")
    for search in (topk.top_k, ann.search_neighbours):
        assert sorted((r.query_id, r.id) for r in search(points, points, 5).collect()) == [(1, 2), (2, 1)]


def test_empty_tables_give_empty_results(spark, ranks):
    none = spark.createDataFrame([], DOCS)
    for result in (repeated_text.remove_repeated(none), near_duplicates.near_duplicates(none), bpe.encode_documents(none, ranks),
                   packing.pack_documents(none, ranks), sharding.shard_documents(none, 4),
                   toxicity.score_toxicity(none, toxicity.fit_ftrl([], np.zeros(0)))):
        assert result.count() == 0


def test_cutting_long_batches_takes_little_memory(ranks):
    # Made-up words, nearly all different.
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(250)) for _ in range(4000)]
    batch = pa.record_batch({"key": list(range(4000)), "text": texts})
    tracemalloc.start()
    try:
        pieces = sum(map(len, packing.cut_texts(iter([batch]), ranks, 2048)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pieces >= 4000 and peak < 150e6, peak
