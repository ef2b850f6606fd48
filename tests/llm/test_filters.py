"""Quality rules, toxicity, decontamination and URL rules, against plain versions and on odd rows."""

import random
import re

import pytest

from lakegate.llm import decontamination, quality, toxicity, url_rules
from lakegate.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def made_up_text(rng, words=80):
    """Random syllables: invented prose."""
    return " ".join("".join(rng.choice(["an", "der", "ti", "on", "se"]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_quality_rejects_texts_unlike_their_group(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng), "en", "a", "x") for i in range(60)]
    marked = " ".join(word + "###" for word in made_up_text(rng).split())
    rows += [(100, marked, "en", "a", "x"), (101, None, None, None, None), (102, "", "en", "a", "x"), (103, "one two " * 60, "en", "a", "x")]
    found = {row.doc_id: row for row in quality.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i].kept for i in range(60))
    assert not found[100].kept and not found[100].base_failed
    assert all(found[i].base_failed and not found[i].kept for i in (101, 102, 103))
    assert found[103].n_repeat_words == 120 and found[101].n_words == 0


def test_quality_rejects_texts_for_repetition_alone(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(rng).replace(" ", "\n"), "en", "a", "x") for i in range(60)]
    rows = [(i, "\n".join(f"{word}{k}" for k, word in enumerate(text.split())), *rest) for i, text, *rest in rows]
    words = [f"{word}{k}" for k, word in enumerate(made_up_text(rng).split())]
    lines = "\n".join(word if k % 2 else "derti10" for k, word in enumerate(words))
    rows += [(100, lines, "en", "a", "x"), (101, "\n".join(words) + " onder11 tian22" * 34, "en", "a", "x")]
    found = {row.doc_id: row for row in quality.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i].kept for i in range(60))
    assert not any(found[i].kept or found[i].base_failed for i in (100, 101)), (found[100], found[101])


def test_quality_of_an_empty_table(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], DOCS)).count() == 0


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(400):
        words = made_up_text(rng).split()
        if i % 3 == 0:
            words[rng.randrange(80)] = "mugwump"  # an insult made up for the test
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs += [(None, None), (900, ""), (0, docs[0][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit(table, spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int"))
    rows = toxicity.score(table, model).collect()
    assert len(rows) == len(docs)
    tested = [row for row in rows if row.held_out and row.doc_id is not None and row.doc_id < 900]
    right = sum(row.predicted == (row.doc_id % 3 == 0) for row in tested)
    assert tested and right >= 0.95 * len(tested)
    assert all(0 <= row.score <= 1 for row in rows)


def test_toxicity_tells_frequent_words_from_rare_ones(spark):
    rng = random.Random(4)
    docs = []
    for i in range(600):
        words = made_up_text(rng, 300).split()
        insults = 11 if i % 2 == 0 else int(i % 8 == 1)  # a quarter of the clean texts quote the insult once
        for n, k in enumerate(rng.sample(range(300), 12)):
            words[k] = "-----mugwump-----" if n < insults else "-----teapot-----"  # made up for the test
        docs.append((i, " ".join(words), int(i % 2 == 0)))
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    rows = toxicity.score(table, toxicity.fit(table.drop("toxic"), table.drop("text"))).where("held_out").collect()
    assert rows and sum(row.predicted == (row.doc_id % 2 == 0) for row in rows) >= 0.95 * len(rows)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().predicted == 0


def hits(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())

    mine, hit, found = words(text or ""), set(), set()
    for item, other in items:
        theirs = words(other or "")
        size = min(13, len(theirs))
        wanted = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(mine) - size + 1 if size else 0):
            if tuple(mine[k : k + size]) in wanted:
                hit.update(range(k, k + size))
                found.add(str(item))
    return len(mine), len(hit), sorted(found)


def test_decontamination_equals_brute_force(spark):
    rng = random.Random(3)

    def letters(n):
        return " ".join(rng.choice("abc") for _ in range(n))

    items = [(i, letters(rng.choice([2, 5, 13, 14, 40]))) for i in range(1, 9)] + [(20, ""), (21, None)]
    docs = [(i, letters(rng.choice([0, 1, 12, 13, 60])) + ", " + items[i % 8][1].upper()) for i in range(40)]
    docs += [(None, None), (3, ""), (3, docs[3][1]), (3, docs[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    expected = sorted((str(i), *hits(text, items)) for i, text in docs)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r["items"])) for r in found) == expected


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (300, 300), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    expected = {i: 0 for i in range(51)} | {100 + i: 100 for i in range(40)} | {300: 300}
    assert {row.node: row.component for row in found} == expected and len(found) == len(expected)


@pytest.fixture(scope="module")
def judged(spark):
    urls = ["http://a.example.org/es/1", "http://x.net/1", "http://x.net/2", "http://y.COM/fr/1#a", "http://z.net/", None, "none", "http://x.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = [(urls[1], urls[0]), (urls[2], urls[1]), (urls[2], "http://other.org/"), (None, urls[4])]
    links = spark.createDataFrame(links[:2] + links[3:], "source_url string, target_url string")
    return {r.page_id: r for r in url_rules.judge_urls(pages, links, url_rules.rule_table(spark, url_rules.RULES)).collect()}


def test_blocks_reach_aliases(judged):
    assert judged[0].rule == "example.org/es/" and judged[0].verdict == "block"
    assert [judged[k].verdict for k in (1, 2, 7)] == ["block"] * 3 and judged[1].rule is None
    assert judged[3].rule == "com/fr/" and judged[3].host == "y.com"
    assert [judged[k].verdict for k in (4, 5, 6)] == ["allow"] * 3 and judged[5].host == judged[6].path == ""
