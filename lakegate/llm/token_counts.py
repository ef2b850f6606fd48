"""Token counts of whole texts, for byte-level BPE vocabularies of the ``tokenizers`` library.

Tokens never reach across pre-tokens: words, numbers, runs of marks, each with the
space before it. Most are one token. Which vocabulary strings are is proven once, by
encoding each alone; such a pre-token is then counted by looking it up, and only the
others go through the merges. A worker remembers the counts of short stretches between
spaces, so that a frequent one is cut into pre-tokens only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lakegate.llm.tables import text_blocks

TOKEN_LIMIT = 1024
#: So many stretches between spaces a worker remembers at most; then it begins anew.
MOST_REMEMBERED = 1_000_000
#: Longer ones aren't remembered: where words have no spaces between them, each is a sentence or more.
LONGEST_REMEMBERED = 60

# A byte-level vocabulary's words begin with the space before them. A text can
# therefore be cut before each space that a visible character follows.
_CUT = re.compile(r"(?= \S)")
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")


def words_with_space(text: str) -> list[str]:
    """Cut a text where no token can reach across."""
    if _OTHER_SPACE.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def whole_tokens(definition: str) -> dict[str, str]:
    """The vocabulary strings that, encoded alone, are exactly their own token, each with its text."""
    tokenizer = Tokenizer.from_str(definition)
    strings, ids = zip(*tokenizer.get_vocab().items(), strict=True)
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return {string: text for string, i, text, found in zip(strings, ids, texts, encoded, strict=True) if found.ids == [i]}


class WordCounts(dict):
    """Tokens of each stretch of text between spaces, added up from its pre-tokens when first asked for."""

    def __init__(self, definition: str, whole: dict[str, str]):
        self.tokenizer, self.whole = Tokenizer.from_str(definition), whole
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pre_tokens, self.merged = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.update(dict.fromkeys(self.whole.values(), 1) | {"": 0})

    def __missing__(self, word: str) -> int:
        if any(added in word for added in self.added):
            return len(self.tokenizer.encode(word, add_special_tokens=False))
        count = sum(1 if string in self.whole else len(self.merged(string)) for string, _ in self.pre_tokens(word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=1)
def word_counts(definition: str, whole: tuple[tuple[str, str], ...]) -> WordCounts:
    """The worker's own table, kept from task to task."""
    return WordCounts(definition, dict(whole))


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row of ``docs``.

    The counts equal the library's for the whole text, without added special
    tokens; a special token's string inside a text is that token. Null and empty
    texts have none. Each row is counted, repeated ones too. The file is read
    where this is called and sent to the workers.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    whole = tuple(whole_tokens(definition).items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = word_counts(definition, whole).__getitem__
        for batch, texts in text_blocks(batches):
            counts = [sum(map(of, words_with_space(text))) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.compute.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    fields = [docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    counted = docs.select("doc_id", "text").mapInArrow(count, T.StructType(fields))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
