"""Removal of passages that occur earlier in the corpus.

A window is 20 consecutive words of a text. Each word goes that lies in a window
whose words also start earlier: in a document with a smaller id, or before in the
same text.

1. Of the 8-word phrases in each window the one with the lowest hash is kept, so
   equal windows keep the same phrase. Only windows whose phrase is kept twice or
   more can recur. Texts with such windows stay together as blocks.
2. The windows' hashes meet in shards, packed, each once for a block however often
   the block has it. A shard answers where each first starts.
3. Windows in a row that first start in a row elsewhere make a passage. Its words are
   taken from the document where it starts, once for all blocks that need it.
4. Each block's passages are compiled into an Aho-Corasick automaton over words. The
   block's texts stream through it, which locates every occurrence. What it finds in
   a document with a greater id than the passage's, or again in the same text, goes.

Hashes only tell which passages to look for. Words are removed where the automaton
has found the words themselves, so different texts with equal hashes remove nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.tables import text_blocks
from lakegate.llm.wordarrays import WordArrays, window_hashes, word_arrays
from lakegate.session import stored

WINDOW = 20
PHRASE = 8
#: The id that a row without one is given: it comes after all others.
_LAST = np.iinfo(np.int64).max

_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"
_BLOCK = "block long, ids array<long>, texts array<string>, marks binary"
_PASSAGE = pa.schema([("source", pa.int64()), ("at", pa.int64()), ("length", pa.int64()), ("passage", pa.string())])
_ASKED = pa.schema([("block", pa.int64()), *_PASSAGE])


def _whole_windows(words: WordArrays, size: int) -> np.ndarray:
    """Whether the ``size`` words from each place on belong to one text."""
    row = words.row
    return row[: max(len(row) - size + 1, 0)] == row[size - 1 :]


def kept_phrases(words: WordArrays, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All phrases' hashes, the windows by their first word, and the place of the phrase that each keeps."""
    phrases, span = window_hashes(hashes, PHRASE), WINDOW - PHRASE + 1
    windows = np.flatnonzero(_whole_windows(words, WINDOW))
    if not len(windows):
        return phrases, windows, windows
    lowest = np.lib.stride_tricks.sliding_window_view(phrases, span).argmin(axis=1)
    return phrases, windows, lowest[windows] + windows


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``phrase``, ``key`` of the text, and how often the text keeps the phrase."""
    for batch, texts in text_blocks(batches):
        words = word_arrays(texts)
        phrases, _, places = kept_phrases(words, words.hashes())
        places = np.unique(places)
        phrases, row = phrases[places], words.row[places]
        order = np.lexsort((phrases, row))
        phrases, row = phrases[order], row[order]
        new = np.append(True, (phrases[1:] != phrases[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(row)))
        keys = batch.column("key").to_numpy()[row[first]]
        columns = [pa.array(phrases[first].view(np.int64)), pa.array(keys, pa.int64()), pa.array(times, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["phrase", "key", "times"])


def windows_that_may_recur(words: WordArrays, hashes: np.ndarray, recurring: np.ndarray) -> np.ndarray:
    """Mark the windows, by their first word, that keep one of the recurring phrases."""
    marks = np.zeros(len(hashes), bool)
    phrases, windows, places = kept_phrases(words, hashes)
    marks[windows] = np.isin(phrases, recurring)[places]
    return marks


def _digest(words: WordArrays, row: int, kept: np.ndarray) -> str:
    at = np.arange(words.first[row], words.first[row + 1])[kept[words.first[row] : words.first[row + 1]]]
    data = words.data.data
    return sha256(b" ".join([data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)])).hexdigest()


def _results(ids: list, words: WordArrays, rows: np.ndarray, removed: np.ndarray) -> list[pa.Array]:
    sums = np.diff(np.append(0, np.cumsum(removed))[words.first])[rows]
    digests = [_digest(words, row, ~removed) for row in rows.tolist()]
    return [pa.array([ids[r] for r in rows.tolist()], pa.int64()), pa.array(words.counts[rows]), pa.array(sums), pa.array(digests)]


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without a window that may recur are finished; the others stay together as a block."""
    block = TaskContext.get().partitionId() << 32
    for batch, texts in text_blocks(batches):
        words, ids = word_arrays(texts), batch.column("doc_id").to_pylist()
        hashes = words.hashes()
        marks = windows_that_may_recur(words, hashes, batch.column("phrases").flatten().to_numpy().view(np.uint64))
        some = np.diff(np.append(0, np.cumsum(marks))[words.first]) > 0
        done, open_ = np.flatnonzero(~some), np.flatnonzero(some)
        columns = _results(ids, words, done, np.zeros(len(hashes), bool))
        if len(open_):
            one = [
                pa.array([block], pa.int64()),
                pa.array([[ids[r] for r in open_.tolist()]], pa.list_(pa.int64())),
                pa.array([texts.take(pa.array(open_)).to_pylist()], pa.list_(pa.string())),
                pa.array([np.packbits(marks[some[words.row]]).tobytes()], pa.binary()),
            ]
            block += 1
        else:
            one = [pa.array([], t) for t in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.binary())]
        columns = [pa.concat_arrays([c, pa.nulls(len(one[0]), c.type)]) for c in columns]
        one = [pa.concat_arrays([pa.nulls(len(done), c.type), c]) for c in one]
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "block", "ids", "texts", "marks"]
        yield pa.RecordBatch.from_arrays(columns + one, names)


class _Windows:
    """The marked windows of a block, in an order that each step finds again."""

    def __init__(self, ids: list, texts: pa.Array, marks: bytes):
        self.words = word_arrays(texts)
        hashes = self.words.hashes()
        marked = np.unpackbits(np.frombuffer(marks, np.uint8), count=len(hashes)).astype(bool)
        self.places = np.flatnonzero(marked)
        self.hashes = window_hashes(hashes, WINDOW)[self.places]
        self.rows = self.words.row[self.places]
        self.ids = _known_ids(ids)[self.rows]
        #: Words before the window in its text.
        self.at = (self.places - self.words.first[self.rows]).astype(np.int32)
        # Equal windows follow each other, those with the smallest id first.
        self.order = np.lexsort((self.places, self.ids, self.hashes))
        ordered = self.hashes[self.order]
        self.new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        firsts = self.order[self.new]
        # Sent out by text, as ids then repeat and take little room.
        self.sent = firsts[np.argsort(firsts)]

    def _runs(self, found: np.ndarray, source: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First windows and numbers of words of the runs whose windows follow each other here and at their source."""
        follows = np.zeros(len(found), bool)
        follows[1:] = (
            (found[1:] & found[:-1])
            & (np.diff(self.places) == 1)
            & (np.diff(self.rows) == 0)
            & (source[1:] == source[:-1])
            & (np.diff(at) == 1)
        )
        starts = np.flatnonzero(found & ~follows)
        windows = np.add.reduceat(found.astype(np.int64), starts) if len(starts) else starts
        return starts, windows + WINDOW - 1

    def passages(self, source: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[int, str]]]:
        """Passages to fetch, as rows of id, place and number of words, and those that a text itself repeats.

        ``source`` and ``at`` tell the document and place where each window sent out first starts.
        """
        first_id, first_at = np.zeros(len(self.places), np.int64), np.zeros(len(self.places), np.int32)
        first_id[self.sent], first_at[self.sent] = source, at
        of = np.zeros(len(self.places), np.int64)
        of[self.order] = self.order[self.new][np.cumsum(self.new) - 1]
        first_id, first_at = first_id[of], first_at[of]
        earlier = first_id < self.ids
        starts, length = self._runs(earlier, first_id, first_at)
        fetched = np.unique(np.stack([first_id[starts], first_at[starts], length], axis=1), axis=0)

        by_row = np.lexsort((self.places, self.rows, self.hashes))
        hashes, rows = self.hashes[by_row], self.rows[by_row]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
        own = np.zeros(len(self.places), np.int64)
        own[by_row] = self.places[by_row][new][np.cumsum(new) - 1]
        starts, length = self._runs((own < self.places) & ~earlier, self.rows, own)
        repeated = [
            (int(self.ids[start]), self.words.passage(own[start], count)) for start, count in zip(starts, length, strict=True)
        ]
        return fetched, repeated


def _known_ids(ids: list) -> np.ndarray:
    return np.array([_LAST if i is None else i for i in ids], np.int64)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each passage that is asked of a document."""
    for batch, texts in text_blocks(batches):
        words, found = word_arrays(texts), []
        for row, (source, spans) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("source", "spans")), strict=True)):
            for span in spans:
                # Another document with this id may be shorter.
                if span["at"] + span["length"] <= words.counts[row]:
                    passage = words.passage(words.first[row] + span["at"], span["length"])
                    found.append({"source": source, **span, "passage": passage})
        yield from pa.Table.from_pylist(found, _PASSAGE).to_batches()


def located(words: WordArrays, ids: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Which words lie in a passage that starts earlier.

    ``words`` has the texts with these ``ids``, then the passages of these ``sources``.
    """
    numbers, texts = words.numbers() + 1, len(ids)
    count = words.first[texts]
    change = np.zeros(count + 1, np.int64)
    earliest: dict[tuple, int] = {}
    for source, a, b in zip(sources.tolist(), words.first[texts:-1].tolist(), words.first[texts + 1 :].tolist(), strict=True):
        passage = tuple(numbers[a:b].tolist())
        earliest[passage] = min(source, earliest.get(passage, source))
    if not earliest:
        return change[:-1] > 0
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for number, passage in enumerate(earliest):
        automaton.add_word(passage, number)
    automaton.make_automaton()
    # A zero, which is no word, ends each text.
    stream = np.insert(numbers[:count], words.first[1 : texts + 1], 0)
    found = np.fromiter(automaton.iter(tuple(stream.tolist())), np.dtype((np.int64, 2)))
    ends, passages = found[:, 0] - np.cumsum(stream == 0)[found[:, 0]], found[:, 1]
    rows = words.row[ends]
    starts = ends + 1 - np.array([len(passage) for passage in earliest])[passages]
    order = np.lexsort((starts, rows, passages))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (np.diff(passages[order]) == 0) & (np.diff(rows[order]) == 0)
    gone = again | (np.array(list(earliest.values()))[passages] < ids[rows])
    np.add.at(change, starts[gone], 1)
    np.add.at(change, ends[gone] + 1, -1)
    return np.cumsum(change)[:-1] > 0


def _block_windows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, _Windows]]:
    texts = batch.column("texts")
    for k, ids in enumerate(batch.column("ids").to_pylist()):
        yield k, batch.column("block")[k].as_py(), _Windows(ids, texts[k].values, batch.column("marks")[k].as_py())


def _by_shard(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of hashes by shard, and where each shard begins in it, with the end of the last."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of each row of ``docs``.

    The digest is of the words that stay, joined by single spaces. Null and empty
    texts have no words. Rows that share an id are each compared with smaller ids
    and with themselves, not with each other; rows without id come last. Texts of
    fewer than 20 words keep all.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))

    phrases = docs.select("key", "text").mapInArrow(_phrase_rows, "phrase long, key long, times long")
    recurring = phrases.groupBy("phrase").agg(F.sum("times").alias("times")).where("times > 1").select("phrase")
    recurring = stored(recurring, "recurring-phrases")
    own = phrases.select("phrase", "key").join(recurring, "phrase").groupBy("key").agg(F.collect_set("phrase").alias("phrases"))
    dealt = docs.join(own.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "phrases")
    texts = stored(dealt.mapInArrow(_sorted_out, f"{_RESULT}, {_BLOCK}"), "recurring-texts")
    blocks = texts.where("block IS NOT NULL").select("block", "ids", "texts", "marks")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block, windows in _block_windows(batch):
                hashes, ids, at = windows.hashes[windows.sent], windows.ids[windows.sent], windows.at[windows.sent]
                order, cuts = _by_shard(hashes, shards)
                parts = [(s, order[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                columns = [pa.array([s for s, _ in parts], pa.int64()), pa.array([block] * len(parts), pa.int64())]
                columns += [pa.array([values[part].tobytes() for _, part in parts], pa.binary()) for values in (hashes, ids, at)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "hashes", "ids", "at"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        if not rows:
            return
        hashes, ids, at = (
            np.frombuffer(b"".join(row[i] for row in rows), kind) for i, kind in [(2, np.uint64), (3, np.int64), (4, np.int32)]
        )
        order = np.lexsort((at, ids, hashes))
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        first = np.zeros(len(order), np.int64)
        first[order] = order[new][np.cumsum(new) - 1]
        cuts = np.cumsum([0] + [len(row[2]) // 8 for row in rows])
        parts = [first[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        columns = [pa.array([row[0] for row in rows]), pa.array([row[1] for row in rows])]
        columns += [pa.array([values[part].tobytes() for part in parts], pa.binary()) for values in (ids, at)]
        yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "ids", "at"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block, windows in _block_windows(batch):
                order, cuts = _by_shard(windows.hashes[windows.sent], shards)
                source, at = np.zeros(len(order), np.int64), np.zeros(len(order), np.int32)
                for part in batch.column("answers")[k].as_py():
                    here = order[cuts[part["shard"]] : cuts[part["shard"] + 1]]
                    source[here], at[here] = np.frombuffer(part["ids"], np.int64), np.frombuffer(part["at"], np.int32)
                fetched, repeated = windows.passages(source, at)
                rows = [{"block": block, "source": s, "at": a, "length": n} for s, a, n in fetched.tolist()]
                rows += [{"block": block, "source": s, "passage": passage} for s, passage in repeated]
                yield from pa.Table.from_pylist(rows, _ASKED).to_batches()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, ids in enumerate(batch.column("ids").to_pylist()):
                passages = batch.column("passages")[k].values
                sources = np.zeros(0, np.int64) if passages is None else passages.field("source").to_numpy()
                texts = [batch.column("texts")[k].values] + ([] if passages is None else [passages.field("passage")])
                words = word_arrays(pa.concat_arrays(texts))
                removed = np.zeros(len(words.start), bool)
                removed[: words.first[len(ids)]] = located(words, _known_ids(ids), sources)
                columns = _results(ids, words, np.arange(len(ids)), removed)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256"])

    sent = blocks.mapInArrow(send, "shard long, block long, hashes binary, ids binary, at binary").repartition(shards, "shard")
    answers = sent.mapInArrow(answer, "shard long, block long, ids binary, at binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "ids", "at")).alias("answers"))
    asked = blocks.join(answers, "block").mapInArrow(ask, "block long, source long, at long, length long, passage string")
    asked = stored(asked, "asked-passages")

    # Each passage is cut out once, however many blocks ask for it.
    away = asked.where("passage IS NULL").drop("passage")
    spans = away.groupBy("source").agg(F.collect_set(F.struct("at", "length")).alias("spans"))
    sources = docs.select(F.col("doc_id").alias("source"), "text").join(spans, "source")
    passages = sources.mapInArrow(_passages, "source long, at long, length long, passage string").distinct()
    passages = stored(passages, "passages")
    dealt = away.join(passages, ["source", "at", "length"]).select("block", "source", "passage")
    dealt = dealt.unionAll(asked.where("passage IS NOT NULL").select("block", "source", "passage"))
    dealt = dealt.groupBy("block").agg(F.collect_list(F.struct("source", "passage")).alias("passages"))
    rest = blocks.drop("marks").join(dealt, "block", "left").mapInArrow(remove, _RESULT)
    return texts.where("block IS NULL").select("doc_id", "n_words", "n_removed", "kept_sha256").unionAll(rest)
