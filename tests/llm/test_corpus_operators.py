"""The corpus operators on small tables made up here, against brute force and with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from issuelab.llm import (decontaminate, exact_dedup, html_text, language_model, mixing, near_dedup, sharding, token_counts,
                          toxicity, url_filter)

DOCS = "doc_id bigint, text string, source string, shard int"


def _words(n: int, seed: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def _docs(spark, texts, first: int = 1):
    """Documents from texts, with a column whose name clashes with results."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", 7) for i, t in enumerate(texts, first)], DOCS)


ODD = [None, "", " \n ", "!!!", "one", "One", "x" * 300_000, _words(30_000, 1), "a b c d", "a b c d"]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, f"s{i % 5}" if i % 5 else None, i % 40) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.mix_sources(sizes, mixing.repetition_rates(sizes)).toPandas()
    assert len(got) == 3000 and got.copies.between(0, 2).all()
    per = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg(
        target=("target", "first"), size=("source_size", "first"), taken=("taken", "sum"))
    weight, left, want = [3, 1, 2, 3, 1], 1.5 * per["size"].sum(), {}
    while len(want) < 5:  # water filling, source by source
        level = left / sum(w for i, w in enumerate(weight) if i not in want)
        full = [i for i, w in enumerate(weight) if i not in want and 2 * per["size"].iloc[i] <= level * w]
        want |= {i: 2 * per["size"].iloc[i] for i in full} if full else {i: level * w for i, w in enumerate(weight) if i not in want}
        left -= sum(2 * per["size"].iloc[i] for i in full)
    assert np.allclose(per.target, [want[i] for i in range(5)])
    assert (abs(per.taken - per.target) < 0.05 * per.target).all()
    again = mixing.mix_sources(sizes.repartition(7), mixing.repetition_rates(sizes.repartition(3))).toPandas()
    assert got.set_index("doc_id").copies.sort_index().equals(again.set_index("doc_id").copies.sort_index())
    assert mixing.mix_sources(sizes.limit(0), mixing.repetition_rates(sizes.limit(0))).count() == 0


def test_shards_are_even_and_few_rows_move(spark):
    docs = spark.range(5003).withColumnRenamed("id", "doc_id").union(spark.createDataFrame([(None,)] * 20, "doc_id bigint"))

    def deal(n):
        return sharding.assign_shards(docs, sharding.plan_shards(docs, n), []).toPandas()

    before, after = deal(12), deal(13)
    for got in (before, after):
        sizes = got.groupby("shard").size()
        assert len(got) == 5023 and sizes.max() - sizes.min() <= 1
        assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    both = before.dropna().merge(after.dropna(), on="doc_id")
    assert (both.shard_x != both.shard_y).mean() < 0.35
    assert sharding.assign_shards(docs.limit(0), sharding.plan_shards(docs.limit(0)), []).count() == 0


def test_url_rules(spark):
    cases = {"http://a.example.net/en/1?x": ("example.net/en/", "allow"), "https://EXAMPLE.net/": ("net/", "block"),
             "http://net/x": ("net/", "block"), "http://a.net": (None, "allow"), "http://notexample.com/de/": (None, "allow"),
             "http://m.example.com/de/2": ("example.com/de/", "block"), "http://x.org/fr/": ("org/fr/", "allow"),
             "http://www.casino-win.example.com/fr": (None, "block"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id bigint, url string, note string")
    got = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == list(cases.values())
    assert (got[1]["host"], got[1]["path"]) == ("example.net", "/") and (got[8]["host"], got[8]["path"]) == ("", "")


def test_exact_duplicates_equal_grouping(spark):
    texts = [*ODD, *["Copy ME"] * 40, "copy me", *(_words(5, i % 9) for i in range(60))]
    got = {r["doc_id"]: r for r in exact_dedup.mark_duplicates(_docs(spark, texts).repartition(5), live=8).collect()}
    folded = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    for i, text in enumerate(folded, 1):
        same = [j for j, other in enumerate(folded, 1) if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_digest_index_keeps_what_is_not_removed():
    index, digests = exact_dedup.DigestIndex(buckets=2), [hashlib.sha256(bytes([i, i // 256])).digest() for i in range(256)]
    for i, d in enumerate(digests):
        assert index.get(d) is None
        index.add(d, [i])
    assert all(index.remove(d) == [i] for i, d in enumerate(digests) if i % 2)
    assert [index.get(d) for d in digests] == [None if i % 2 else [i] for i in range(256)] and index.size == 128


def test_piece_counts_equal_greedy_matching(tmp_path):
    draw = random.Random(3)
    vocabulary = {bytes(draw.choices(b"abc", k=draw.randint(1, 6))) for _ in range(60)}
    words = [bytes(draw.choices(b"abcd", k=draw.randint(0, 30))) for _ in range(400)] + [b"abc" * 400]

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word, n = word[next((k for k in range(min(6, len(word)), 1, -1) if word[:k] in vocabulary), 1):], n + 1
        return n

    assert token_counts.PieceCounter(sorted(vocabulary)).count(words).tolist() == [greedy(w) for w in words]


def test_toxicity_learns_and_folds(spark):
    """Insults and texts made up for this test; "grobnikal" is known from labels only."""
    texts = [_words(60, i) + (" you grobnikal" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(1, 401)], "doc_id bigint, toxic int")
    model = toxicity.train(_docs(spark, texts), labels)
    assert any("grobnikal".startswith(s) for s in model.weights)
    scorer = toxicity.Scorer(model)
    assert scorer.score("what a grobnikal!") > 0.5 > scorer.score("what a day")
    assert scorer.features("an 1d10t, an idiоt")[0] == pytest.approx(math.log1p(2 * toxicity.INSULT_WEIGHT))
    assert scorer.features("by the trash can")[0] == 0
    one = pytest.approx(math.log1p(toxicity.INSULT_WEIGHT))
    assert scorer.features("trash cannot win")[0] == scorer.features("the trash can, idiot")[0] == one
    scored = toxicity.score_texts(_docs(spark, ODD), model, "s").toPandas()
    assert len(scored) == len(ODD) and scored.s.between(0, 1).all()
    assert toxicity.train(_docs(spark, texts).limit(0), labels).weights


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD)
    for base in range(6):
        words = _words(120, 100 + base).split()
        texts.append(" ".join(words))
        for copy in range(60 if base == 0 else 4):  # one group is larger than a small bucket
            changed, draw = list(words), random.Random(copy)
            for _ in range(copy % 5):
                changed[draw.randrange(120)] = f"new{draw.random()}"
            texts.append(" ".join(changed).upper() if copy % 2 else ", ".join(changed))
    sets = []
    for text in texts:
        words = [w for w in ("".join(filter(str.isalnum, w)).lower() for w in (text or "").split()) if w]
        sets.append(Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter())
    label = list(range(1, len(texts) + 1))
    for i, one in enumerate(sets):
        for j in range(i):
            if (both := (one & sets[j]).total()) and both >= 0.8 * (one | sets[j]).total():
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i]["class_id"] for i in range(1, len(texts) + 1)] == label
    assert all(r["kept"] == (r["class_id"] == i) and r["class_size"] == label.count(r["class_id"]) for i, r in got.items())


def test_leaks_are_found_when_numbers_and_names_change(spark):
    """A question made up for this test, and versions of it."""
    question = "A farmer named Lucia sells 12 eggs each day and keeps 3 kg of grain; how many eggs does Lucia sell in 5 weeks of work?"
    other = question.replace("Lucia", "Marta").replace("12", "40").replace("kg", "pounds")
    mixed = question.replace("Lucia sells", "Marta sells").replace("Lucia sell in", "Paula sell in")
    texts = [*ODD, f"{_words(50, 1)} {question} {_words(50, 2)}", f"{_words(9, 3)} {other}", mixed, _words(400, 4)]
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, _words(30, 9))], "item_id bigint, text string")
    got = {r["doc_id"]: r["item_ids"] for r in decontaminate.find_leaks(_docs(spark, texts), benchmark).collect()}
    assert got == {len(ODD) + i: [1] for i in (1, 2, 3)}  # the last one keeps 15 words of the question as they are
    assert decontaminate.find_leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0


def _leaks(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {r["doc_id"]: r["item_ids"] for r in decontaminate.find_leaks(_docs(spark, texts, 0), benchmark).collect()}


def test_leaks_dense_in_numbers_and_names_are_found(spark):
    """Questions made up for this test."""
    items = ["What is 7 times 8", "How much is 3 kg 500 g plus 2 kg 750 g", "The Old Man Of The Grey Sea And His Boat"]
    texts = [f"{_words(20, i)} {item} {_words(20, i + 9)}" for i, item in enumerate(items)]
    texts += ["so what is 7 times 9 then", "How much is 3 kg 400 g plus 2 kg 750 g", *items]
    assert _leaks(spark, items, texts) == {0: [0], 1: [1], 2: [2], 5: [0], 6: [1], 7: [2]}


def test_leaks_are_found_whatever_stands_before(spark):
    """A question made up for this test."""
    item = "Which river flows through the old town and into the sea?"
    assert _leaks(spark, [item], [f"Question 4\n{item}", f"End. {item}", f"the {item}"]) == {0: [0], 1: [0], 2: [0]}


def test_short_items_are_found_inside_texts(spark):
    """Items made up for this test; signs tell short ones apart."""
    items = ["2 + 2 = ?", "Who?", "Name the tallest peak", "???"]
    texts = ["what is 2 + 2 = ? Answer", "page 2 2 of", "they asked: who? me", "now name the tallest peak here", "the tallest peak", "2 - 2 ="]
    assert _leaks(spark, items, texts) == {0: [0], 2: [1], 3: [2]}


def test_leaks_equal_a_search_for_every_passage(spark):
    """Texts over few words, so that many passages recur."""
    draw = random.Random(8)
    base = [f"w{draw.randrange(4)}" for _ in range(60)]

    def text(n):
        start = draw.randrange(60)
        return [w if draw.random() < 0.97 else "other" for w in (base[start:] + base)[:n]]

    items, texts = [text(draw.choice([1, 3, 6, 12, 13, 14, 30])) for _ in range(12)], [text(draw.randrange(50)) for _ in range(150)]
    items = [i for i in items if len(i) > 3]

    def holds(words, item):
        n = min(len(item), decontaminate.WINDOW)
        passages = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)}
        return any(tuple(words[i:i + n]) in passages for i in range(len(words) - n + 1))

    got = _leaks(spark, [" ".join(i) for i in items], [" ".join(t) for t in texts])
    assert set(got) == {i for i, t in enumerate(texts) if any(holds(t, item) for item in items)}
    assert all(holds(texts[i], items[j]) for i, found in got.items() for j in found)


def test_more_text_never_clears_a_document(spark):
    """A passage made up for this test, cut off after each word; the second half has a conflicting number."""
    item = f"{_words(7, 1)} 12 {_words(7, 2)} 12 {_words(20, 3)}"
    words = item.replace("12", "15", 1).split()
    got = _leaks(spark, [item], [" ".join(words[:n]) for n in range(len(words) + 1)])
    assert sorted(got) == list(range(min(got), len(words) + 1))


def test_a_sentence_of_many_items_costs_one_row(spark):
    sentence = _words(20, 5)
    benchmark = spark.range(3000).select(F.col("id").alias("item_id"), F.concat(F.lit(sentence), F.lit(" end"), F.col("id")).alias("text"))
    docs = _docs(spark, [f"{_words(9, i)} {sentence}" for i in range(50)])
    assert [r["item_ids"] for r in decontaminate.find_leaks(docs, benchmark).collect()] == [[0]] * 50


def test_leaks_quoted_with_one_conflicting_number_are_found(spark):
    """A passage made up for this test."""
    item = f"{_words(8, 1)} 12 {_words(30, 2)} 12 {_words(10, 3)}"
    assert _leaks(spark, [item], [item.replace("12", "15", 1), item.replace("12", "15")]) == {0: [0], 1: [0]}


def test_main_text():
    """Pages made up for this test."""
    page = """<html><head><title>T</title></head><body><div id="cookie-notice"><p>We use cookies.</p></div><nav><ul><li>
        <a href="/">Home</a></li></ul></nav><article><header><h1>A &amp; B</h1></header><p>First   <b>bold
        </b>line.<br>More<p><a href="x">One link</a></p><div class="ad">Buy now</div><p>End.</article>
        <section class="comments"><article><p>Nice post, thank you so much for it!</p></article></section>
        <form><p>Your mail</p></form><footer>&copy; me</footer><script>var a = "<p>no</p>";</script></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst bold line. More\nOne link\nEnd."
    assert [html_text.main_text(p) for p in (None, "", "<", "<p", "<!-- open", "<script>x")] == ["", "", "<", "<p", "", ""]


@pytest.mark.parametrize("page", [
    '<body class="single has-sidebar"><article><p>{}</p></article></body>',
    '<html class="no-sidebar"><body id="page" class="no-sidebar"><p>{}</p></body></html>',
    '<body><div class="content-sidebar-wrap"><p>{}</p></div><div class="site-footer"><p>Imprint</p></div></body>',
    '<body><div class="widget"><main><p>{}</p></main><p>Log in</p></div></body>',
    '<body><form><article><p>{}</p></article></form><div class="comment-list"><article><p>Nice post!</p></article></div></body>',
])
def test_layout_names_do_not_hide_the_article(page):
    """Pages made up for this test."""
    assert html_text.main_text(page.format("The story of the day.")) == "The story of the day."


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><p>{}</p></body></html>",
    "<head><title>T</title><style>p {{}}</style><p>{}",
    "<head><title>T<body><p>{}</p>",
    '<body><svg viewBox="0 0 1 1" /><p>{}</p><svg><title>Icon</title><text>no</text></svg></body>',
    "<body><svg/><p>{}</p></body>",
])
def test_text_after_elements_without_end_tag_stays(page):
    """Pages made up for this test."""
    assert html_text.main_text(page.format("The story of the day.")) == "The story of the day."


STORY = "The story of the day."


@pytest.mark.parametrize("page", [
    f'<form><input type="hidden" name="v"><div><p>{STORY}</p></div><div>Search <input name="q"></div></form>',
    f'<form><header>Top</header><p>{STORY}</p><div>Search <input name="q"></div></form>',
    f'<p>{STORY}</p><form><p>Join us</p><input name="q"><button>Go</button></form>',
    f'<p class="a"">{STORY}</p><div data-x=it\'s class=ad>Buy!</div>',
    f'<p data-class="ad" title="a > b">{STORY}</p>',
])
def test_forms_and_attributes(page):
    """Pages made up for this test."""
    assert html_text.main_text(page) == STORY


@pytest.mark.parametrize("name", ["reader-comments", "story-comments", "latest_comments", "readerComments", "dropdown-menu", "sub-menu", "side-bar",
                                  "google-ads", "cookiebar", "topnav"])
def test_marked_parts_go(name):
    """Pages made up for this test."""
    assert html_text.main_text(f'<div><p>{STORY}</p></div><div class="x {name}"><p>Nice one, thanks.</p></div>') == STORY


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "tag-cookies", "elementor-widget-container", "uploads", "commentary"])
def test_other_names_say_nothing(name):
    assert html_text.main_text(f'<div class="{name}"><p>{STORY}</p></div>') == STORY


def test_plain_paragraphs_stay_beside_links():
    page = f'<div><p>{STORY}</p><p><a href="/x">More of this, and then some</a></p><p>{STORY}</p></div>'
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == STORY == lines[-1]


@pytest.mark.parametrize("part", ["<a ", "<!", "<title ", '<svg "', '<a x="', "<div>", "<div></x>", "<p><a>b</a></p><p>c</p>", "</title "])
def test_broken_pages_take_time_in_proportion(part):
    """Each page holds one piece of markup over and over; twice the page may take little more than twice the time."""
    def seconds(size):
        page, began = part * (size // len(part)), time.process_time()
        html_text.main_text(page)
        return time.process_time() - began

    assert seconds(400_000) < 3 * seconds(200_000) + 0.3


def test_minimum_cut_equals_all_labellings():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randint(1, 7)
        lean = [draw.choice([-3, -2, -1, 1, 2, 3]) + draw.random() / 9 for _ in range(n)]
        ties = [(a, b, draw.random() * 2) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(side, lean=lean, ties=ties):
            return sum(abs(x) for x, s in zip(lean, side, strict=True) if (x > 0) != s) + sum(c for a, b, c in ties if side[a] != side[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2 ** n))
        assert cost(html_text.minimum_cut(lean, ties)) == pytest.approx(best)


def test_language_model_counts_and_beats_word_frequencies(spark):
    """Texts of two made-up languages: the words before tell which words follow."""
    def text(i):
        draw = random.Random(i)
        return " ".join(f"{'ka' if i % 2 else 'lo'}{draw.randrange(40)}" for _ in range(50))

    texts = [*ODD, *map(text, range(300))]
    docs = _docs(spark, texts)
    got = language_model.score_texts(docs, docs.where("doc_id % 3 > 0")).toPandas().set_index("doc_id")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), " "] for i, t in enumerate(texts, 1)}
    seen = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total, distinct = seen.total(), len(seen)
    for i, words in tokens.items():
        assert (got.n_tokens[i], got.n_known[i], got.train_tokens[i]) == (len(words), sum(w in seen for w in words), total)
        assert got.base_score[i] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words))
    held_out = got[(got.index % 3 == 0) & (got.index > len(ODD))]
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()
    model = language_model.LogBilinear(np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    assert np.allclose((10.0 ** model.table()[:3]).sum(-1), 1, atol=1e-3)
    assert language_model.score_texts(docs.limit(0), docs.limit(0)).count() == 0


def test_language_model_learns_from_every_text(spark):
    texts = [_words(1 + i % 9, i, 60) for i in range(2600)]
    docs = _docs(spark, texts).withColumn("doc_id", F.expr("nullif(doc_id % 1300, 0)"))
    corpus = language_model.summarise(language_model.count_tokens(docs))
    seen = Counter(w for t in texts for w in [*t.split(), " "])
    want = np.full(language_model.CLASSES, 0.5)
    for word, place in corpus.singles.items():
        want[place] += seen[word]
    assert np.allclose(language_model.fit(docs, corpus).noise, want / want.sum(), rtol=1e-9)


def test_rows_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "same words in both of these", "s", 1), (None, "same words in both of these", "s", 1),
                                  (5, "same words in both of these", None, 1)], DOCS)
    near = near_dedup.near_duplicates(docs).collect()
    assert len(near) == 3 and all(r["kept"] for r in near)
    assert exact_dedup.mark_duplicates(docs).where("group_size = 3 and keep_id = 5").count() == 3
    assert docs.select(F.sum(mixing.word_count("text"))).first()[0] == 18
