"""Vector codes against a plain fit, and on odd rows."""

import random

import numpy as np
import pytest

from lakegate.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, vector int"


def plain_codes(rows):
    """Codes, errors and codebooks by measuring every distance in every round."""
    vectors = [(i, np.floor(np.float32(v).astype(float) * 1024).astype(np.int64)) for i, v in rows]
    vectors.sort(key=lambda row: (row[0] is None, row[0] or 0, tuple(row[1])))
    points = np.array([v for _, v in vectors])
    width = points.shape[1] // 4
    codes, errors, books = [], 0, []
    for part in range(4):
        own = points[:, part * width : (part + 1) * width]
        book = own[:256].copy()
        for step in range(5):
            squares = ((own[:, None] - book) ** 2).sum(axis=2)
            code = squares.argmin(axis=1)
            for entry in set(code) if step < 4 else ():
                book[entry] = own[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        books.append(book)
        errors = errors + squares.min(axis=1)
    return sorted((str(i), bytes(c[k] for c in codes), e) for k, ((i, _), e) in enumerate(zip(vectors, errors))), np.array(books)


@pytest.mark.parametrize("count, width, spread", [(1500, 8, 1.0), (600, 4, 0.004), (40, 12, 1.0), (1, 4, 1.0), (400, 8, 1e5)])
def test_codes_equal_a_plain_fit(spark, count, width, spread):
    """The second case is full of ties, the last has values whose squares floats don't hold."""
    rng = random.Random(count)
    rows = [(i, [rng.gauss(i % 5, 1) * spread for _ in range(width)]) for i in range(count)]
    rows += rows[: count // 10] + [(None, rows[0][1])]
    table = [(i, v, None, "x", 1) for i, v in rows]
    table += [(-1, None, 1, "x", 1), (-2, [None] * width, 1, "x", 1), (-3, [float("nan")] * width, 1, "x", 1), (-4, [float("-inf")] * width, 1, "x", 1)]
    coded, books = vector_codes.compress(spark.createDataFrame(table, SCHEMA).repartition(5))
    codes, expected = plain_codes(rows)
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in coded.collect()) == codes
    assert (books == expected).all()


def test_vectors_that_do_not_fit(spark):
    table = [(1, [1.0] * 4, 1, "", 0), (2, [2.0] * 4, 1, "", 0), (0, [], 1, "", 0), (3, [1.0] * 8, 1, "", 0)]
    coded, _ = vector_codes.compress(spark.createDataFrame(table, SCHEMA))
    assert {r.vec_id: r.code and bytes(r.code) for r in coded.collect()} == {0: None, 1: b"\0\0\0\0", 2: b"\1\1\1\1", 3: None}
    coded, _ = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert coded.collect() == []
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 5, 1, "", 0)], SCHEMA))
