"""Language identification on invented languages that differ in their letters' order, and on odd rows."""

import random
import zlib

import numpy as np

from lakegate.llm import language

SCHEMA = "doc_id long, text string, lang string, score string, lettered int"
SYLLABLES = {"aa": ["ka", "to", "mi", "su"], "bb": ["ak", "ot", "im", "us"], "cc": ["ka", "ot", "um", "si"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang = rng.choice(["aa", "aa", "aa", "bb", "cc"])
        # Labels of held-out rows are wrong on purpose: they must not be learned.
        held_out = zlib.crc32(str(i).encode()) % 4 == 2
        rows.append((i, invented(rng, lang, rng.randint(5, 200)), "zz" if held_out else lang, lang, 1))
    odd = [(None, "ka to", "yy", "x", 0), (1000, None, "aa", "x", 0), (1001, "", None, "x", 0), (1002, " 12 ½ ²\n", "aa", "x", 0), (1003, "KATO mi " * 300_000, None, "aa", 0)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    model = language.fit(docs)
    assert model.languages == ["aa", "bb", "cc"]
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    held_out = [row for row in rows if row[2] == "zz"]
    assert len(held_out) > 100 and all(found[row[0]].held_out for row in held_out)
    assert np.mean([found[row[0]].lang_pred == row[3] for row in held_out]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert found[None].lang_pred in model.languages and not found[None].held_out


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a text", None, "", 0)], SCHEMA)
    assert [(r.lang_pred, r.score) for r in language.identify(docs, language.fit(docs)).collect()] == [("und", 0.0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert language.identify(empty, language.fit(empty)).collect() == []


def test_presence_equals_plain_sets():
    """N-grams never reach over the end of a text, also where texts are cut into stretches."""
    texts = ["", "a", "ab", "Straße é😀", "xyz" * 40]
    together, stretch = language.presence(texts), language.STRETCH
    language.STRETCH = 7
    try:
        assert (language.presence(texts) == together).all()
    finally:
        language.STRETCH = stretch
    assert all((language.presence([text])[0] == row).all() for text, row in zip(texts, together))
    assert [row.sum() for row in together] == [len({t.lower()[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)}) for t in texts]
