"""Harmonic packing of token sequences.

Pieces of texts are put into classes by length: class ``k`` takes lengths up to
a ``k``-th of a sequence, and ``k`` of them fill one. A worker so fills sequences
knowing nothing of other workers. Texts are cut so that nearly all tokens lie in
pieces of exactly a ``k``-th; only a text's short tail has another length, and of
tails of a similar length many fit a sequence, with little room left.

What workers can't fill is dealt to ever fewer workers, and the last of them,
which gets a bounded number of pieces, puts each where it fits best.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from lakegate.llm.tables import text_blocks
from lakegate.session import stored

CAPACITY = 4096
END_OF_TEXT = 2
#: Texts are cut into halves, thirds and so on down to this part of a sequence.
SMALLEST_CUT = 16
#: Pieces that one worker takes when unfilled sequences are dealt out again. More
#: than any worker can leave behind (about 21,000), so that each round leaves fewer.
PIECES_PER_WORKER = 250_000
#: So many words a worker remembers at most; then it begins anew.
MOST_REMEMBERED = 700_000
#: Words of more bytes aren't remembered: where words have no spaces between them, each is a sentence or more.
LONGEST_REMEMBERED = 100
#: In UTF-8, all characters from U+0300 on, the first that can join with the one before it, have such a byte.
MAY_JOIN = rb"[\xcc-\xff]"

_PIECE = ["start", "length", "ids_crc32", "doc_tokens"]
_PLACE = ["sequence_id", "offset"]


class WordIds(dict):
    """Token ids of each word, as little-endian unsigned 32-bit numbers.

    The vocabulary has no capitals and parts letters and digits from the marks
    after them, so "Word," is found as "word" and ",". Words with characters that
    may join with the letter before them, as accents do, are encoded as written,
    and so are those that would hold an added token's string in small letters.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.as_written = re.compile(b"|".join([MAY_JOIN, *map(re.escape, added)])).search

    def __missing__(self, word: bytes) -> bytes:
        small = word.lower()
        if small != word and self.as_written(small):
            small = word
        if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            found = self[small[:-1]] + self[word[-1:]]
        elif small != word:
            found = self[small]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[word] = found
        return found


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The worker's own table, kept from task to task."""
    return WordIds(definition)


def text_ids(table: WordIds, text: bytes) -> bytes:
    """Ids of a whole text, closed by ``END_OF_TEXT``. Valid for vocabularies that drop case and white space."""
    return b"".join(map(table.__getitem__, text.split())) + END_OF_TEXT.to_bytes(4, "little")


def cuts(tokens: int) -> Iterator[int]:
    """Lengths of the pieces that a text is cut into."""
    while tokens:
        parts = -(-CAPACITY // min(tokens, CAPACITY))  # the largest k-th of a sequence that the text can fill
        piece = CAPACITY // parts if parts <= SMALLEST_CUT else tokens
        yield piece
        tokens -= piece


def fill(pieces: Iterator[tuple], new_sequence: Callable[[], int]) -> Iterator[tuple]:
    """Add a sequence and an offset to each piece, or None to those of sequences that stay unfilled.

    Pieces are tuples with the length at position 2. Fewer than ``k`` pieces of
    each class ``k`` are held at any time.
    """
    waiting: dict[int, list[tuple]] = defaultdict(list)
    for piece in pieces:
        size = CAPACITY // piece[2]
        waiting[size].append(piece)
        if len(waiting[size]) == size:
            yield from placed(waiting.pop(size), new_sequence())
    for rest in waiting.values():
        yield from ((*piece, None, None) for piece in rest)


def placed(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield (*piece, sequence, offset)
        offset += piece[2]


def best_fit(pieces: list[tuple], new_sequence: Callable[[], int]) -> Iterator[tuple]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    rooms: list[tuple[int, int]] = []
    sequences: list[list[tuple]] = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = bisect_left(rooms, (piece[2], 0))
        if at == len(rooms):
            room, number = CAPACITY, len(sequences)
            sequences.append([])
        else:
            room, number = rooms.pop(at)
        sequences[number].append(piece)
        insort(rooms, (room - piece[2], number))
    for sequence in sequences:
        yield from placed(sequence, new_sequence())


def _numbers(step: int) -> Callable[[], int]:
    """Sequence numbers that no other worker or step gives."""
    first = (step << 56) + (TaskContext.get().partitionId() << 32)
    given = iter(range(first, first + (1 << 32)))
    return lambda: next(given)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def batch(part: list[tuple]) -> pa.RecordBatch:
        columns = zip(*part, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == 20_000:
            yield batch(part)
            part = []
    if part:
        yield batch(part)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row for each piece of each text: where it lies in the text and in which sequence.

    Columns: ``doc_id``, ``start`` (ids of the text before the piece),
    ``length``, ``ids_crc32`` (of its ids), ``doc_tokens``, ``sequence_id`` and
    ``offset``. A null or empty text is packed as its end mark alone. Each row of
    ``docs`` is packed, repeated ones too; an empty table gives no pieces.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    longs = [T.StructField(name, T.LongType()) for name in (*_PIECE, *_PLACE)]
    schema = T.StructType([docs.schema["doc_id"], *longs])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        table = word_ids(definition)
        for batch, texts in text_blocks(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts.cast(pa.binary()).to_pylist(), strict=True):
                ids, start = text_ids(table, text), 0
                for length in cuts(len(ids) // 4):
                    yield doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4
                    start += length

    def arrow(kind: pa.DataType) -> pa.Schema:
        return pa.schema([("doc_id", kind)] + [(f.name, pa.int64()) for f in longs])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(fill(pieces(batches), _numbers(0)), arrow(key))

    def again(step: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            new, rest = _numbers(step), []
            filled = fill((row[:5] for row in _rows(batches)), new)
            if last:
                filled = (row for row in filled if row[5] is not None or rest.append(row[:5]))
            yield from _batches(filled, arrow(key))
            yield from _batches(best_fit(rest, new), arrow(key))

        return refill

    key = to_arrow_type(docs.schema["doc_id"].dataType)
    steps = [stored(docs.select("doc_id", "text").mapInArrow(first, schema), "packed")]
    while True:
        left = steps[-1].where(F.col("sequence_id").isNull())
        workers = -(-left.count() // PIECES_PER_WORKER)
        if not workers:
            break
        left = left.repartition(workers) if workers > 1 else left.coalesce(1)
        steps.append(stored(left.mapInArrow(again(len(steps), workers == 1), schema), "packed"))
    return reduce(DataFrame.unionAll, (step.where(F.col("sequence_id").isNotNull()) for step in steps))
