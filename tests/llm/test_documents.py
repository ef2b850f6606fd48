"""Duplicates, pseudonyms, tokens, packing and revisits, against plain versions and on odd rows."""

import os
import random
import zlib
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakegate.llm import packing, pseudonyms, repeated_passages, revisits, simhash, token_counts
from lakegate.llm.gray_index import linked

TEXTS = "doc_id long, text string"
ODD = [(None, None), (1, None), (2, ""), (2, ""), (3, " \n\t "), (4, "a  b  c"), (5, "<|endoftext|> x"), (6, "Word, Σ. é" * 3000)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    rng = random.Random(1)
    parts = ["a", " the", "  ", "\n", "\x1c", "　", ".", "'s", "12", "<|endoftext|>", "日本", "\r\n", "\x00", "WORD", "é"]
    rows = ODD + [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(10, 400)]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = token_counts.with_token_counts(spark.createDataFrame(rows, TEXTS), tokenizer("byte_bpe_50k.json")).collect()
    expected = sorted((str(i), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected


def test_packing_places_each_token_once(spark):
    rng = random.Random(2)
    rows = ODD + [(i, "some words, " * rng.randint(0, 2500)) for i in range(10, 60)]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack(spark.createDataFrame(rows, TEXTS).repartition(4), tokenizer("word_bpe_49k.json")).collect()
    texts = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows if i != 2}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc, ids in texts.items():
        end = 0
        for piece in sorted(by_doc[doc], key=lambda p: p.start):
            assert piece.start == end and piece.doc_tokens == len(ids)
            end += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : end].tobytes())
        assert end == len(ids)
    assert len(by_doc[2]) == 2
    for sequence in by_sequence.values():
        end = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= packing.CAPACITY


@pytest.mark.parametrize("text", ["<|ENDOFTEXT|>", "A<|EndOfText|>, B<|endoftext|>.", "J\u030c J\u030cX, \u01f0", "ΑΣ. WORD, Word."])
def test_packed_ids_equal_the_library(text):
    table = packing.WordIds(Path(tokenizer("word_bpe_49k.json")).read_text(encoding="utf-8"))
    ids = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.text_ids(table, text.encode()), "<u4").tolist() == [*ids, packing.END_OF_TEXT]


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.choice([0, 19, 20, 60, 200])))) for i in range(60)]
    rows += [(None, "a " * 30), (None, None), (7, "b " * 50)]
    # Long passages that overlap, within a text too, between words of their own.
    source = [f"w{k}" for k in range(400)]
    for i in range(60, 100):
        cuts = [(a, a + rng.choice([19, 20, 45, 120])) for a in rng.choices(range(380), k=3)]
        rows.append((i, "\n".join(f"n{i}-{a} " + " ".join(source[a:b]) for a, b in cuts)))
    rows.append((80, " ".join(source[100:300])))

    def order(i):
        return 1 << 70 if i is None else i

    first, expected = {}, []
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            first[window] = min(first.get(window, 1 << 80), order(i))
    for i, text in rows:
        words, removed, seen = (text or "").split(), set(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if first[window] < order(i) or window in seen:
                removed.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(word for k, word in enumerate(words) if k not in removed)
        expected.append((str(i), len(words), len(removed), sha256(kept.encode()).hexdigest()))
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in found) == sorted(expected)


def test_gray_index_finds_all_links():
    rng = random.Random(4)

    def rank(bits):
        for shift in (1, 2, 4, 8, 16, 32):
            bits ^= bits >> shift
        return bits

    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = {c ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(80)}
    prints = np.array(sorted(prints, key=rank), np.uint64)
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= 4):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    assert linked(np.zeros(len(prints), np.int64), prints, 4).tolist() == label


def test_near_duplicates_and_one_of_each_group(spark):
    text = " ".join(f"w{k}" for k in range(400))
    rows = [(9, text), (4, text.upper()), (5, text + " end"), (8, "other words"), (None, text), (3, ""), (2, None), (8, "other words")]
    docs = spark.createDataFrame(rows, TEXTS)
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(9, 4), (4, 4), (5, 4), (8, 8), (None, 4), (3, 2), (2, 2)}
    assert sorted(r.doc_id for r in simhash.without_near_duplicates(docs).collect()) == [2, 4, 8]


# All values are made up for the test.
PERSONAL = [
    "a.b7@mail.example.com",
    "+1 (017) 555-7713",
    "4111 1111 1111 1111",
    "3782 822463 10005",
    "3782-822463-10005",
    "3056 930902 5904",
    "3056-930902-5904",
    "GB82 WEST 1234 5698 7654 32",
    "2024-02-29",
    "31/12/2024",
    "123-45-6789",
    "10.200.3.44",
]


@pytest.mark.parametrize("value", PERSONAL)
def test_pseudonyms_keep_the_format_and_can_be_undone(value):
    there, back = pseudonyms.Permutation(b"key"), pseudonyms.Permutation(b"key", back=True)
    text, count = pseudonyms.pseudonymized(f"so {value}, then {value}.", there)
    new = text[3 : 3 + len(value)]
    assert count == 2 and new != value and text == f"so {new}, then {new}."
    assert pseudonyms.pseudonymized(text, back)[0] == f"so {value}, then {value}."


# All account and card numbers are made up for the test.
@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBBXXX", ["ES91 2100 0418 4502 0005 1332"]),
        ("AT611904300234573201 SWIFT", ["AT611904300234573201"]),
        ("BE68 5390 0754 7034 4111 1111 1111 1111", ["BE68 5390 0754 7034", "4111 1111 1111 1111"]),
        ("REF AB12 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
        ("2024 123456 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
    ],
)
def test_pseudonyms_for_values_beside_other_words(text, values):
    new, count = pseudonyms.pseudonymized(text, pseudonyms.Permutation(b"key"))
    assert count == len(values) and len(new) == len(text) and not any(value in new for value in values)
    rest = text
    for value in values:
        at = text.index(value)
        rest = rest.replace(value, new[at : at + len(value)])
    assert new == rest


def test_permutation_has_no_two_equal_results():
    permute = pseudonyms.Permutation(b"key")
    assert sorted(permute(k, 777, "test") for k in range(777)) == list(range(777))


def test_other_numbers_stay(spark):
    rows = [(1, "4111 1111 1111 1112 and 1.2.3, 300.1.1.1, 13/13/2024"), (2, None)]
    found = pseudonyms.with_pseudonyms(spark.createDataFrame(rows, TEXTS), b"key").collect()
    assert [(r.doc_id, r.text, r.n_replaced) for r in found] == [(i, t, 0) for i, t in rows]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.org/x#1", 100, 200, {"ETag": '"a"', "Content-Length": "3"}, "old"),
        (2, "http://a.org:80/x", 9_000_000, 200, {"etag": '"b"', "Content-Length": "4"}, "new"),
        (3, "http://a.org/x", 200, 304, {"ETag": 'W/"a"', "Content-Length": "0", "Date": "d"}, None),
        (4, "http://a.org/x", 99_000_000, 304, {"ETag": '"a"'}, None),
        (5, "http://a.org/x", 100, 304, {}, None),
        (6, "http://a.org/x", 300, 304, None, None),
        (7, None, None, 304, {}, None),
    ]
    schema = "capture_id long, url string, at long, status int, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_seconds(at) captured_at")
    found = {r.capture_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.response_id, r.outcome, r.body) for k, r in found.items()} == {
        3: (1, "resolved", "old"),
        4: (2, "changed", None),
        5: (None, "no_response", None),
        6: (1, "unchecked", None),
        7: (None, "no_response", None),
    }
    assert found[3].headers == {"etag": 'W/"a"', "content-length": "3", "date": "d"}


@pytest.mark.parametrize("day", ["2024-12-31", "2023-02-13", "1999-01-12", "2000-02-01"])
def test_a_date_has_one_pseudonym_in_all_layouts(day):
    year, month, number = day.split("-")
    slashed = [f"{month}/{number}/{year}"] + ([f"{number}/{month}/{year}"] if int(number) > 12 else [])
    layouts = [day, f"{year}/{month}/{number}", f"{number}.{month}.{year}", *slashed]
    found = [pseudonyms.pseudonymized(f"on {text}, ", pseudonyms.Permutation(b"k" * 32))[0][3:-2] for text in layouts]
    year, month, number = found[0].split("-")
    slashed = [f"{month}/{number}/{year}"] + ([f"{number}/{month}/{year}"] if len(layouts) > 4 else [])
    assert found == [found[0], f"{year}/{month}/{number}", f"{number}.{month}.{year}", *slashed]
    assert found[0] != day
