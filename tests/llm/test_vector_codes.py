"""Vector codes against plain Python integers, over vectors made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest

from loanlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, id int"


def plain_codes(rows, entries=256, rounds=4):
    """{id: (code, error, label error, codebooks)} with lists of integers only."""
    kept = sorted((k, [math.floor(1024 * x) for x in v], label) for k, v, label, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 4
    cut = lambda v: [v[i * size : i * size + size] for i in range(4)]
    books = [[cut(v)[part] for _, v, _ in kept[:entries]] for part in range(4)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    find = lambda x, book: min((away(x, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for part, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[find(cut(v)[part], book)[1]].append(cut(v)[part])
            books[part] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(book, members)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {k: ([find(x, book) for x, book in zip(cut(v), books)], label) for k, v, label in kept}
    error = {k: sum(e for e, _ in best) for k, (best, _) in found.items()}
    return {k: ("".join(f"{i:02x}" for _, i in best), error[k], sum(error[j] for j in found if found[j][1] == label), digest)
            for k, (best, label) in found.items()}


@pytest.mark.parametrize("scale", [1, 60_000])
def test_codes_equal_plain_integers(spark, scale):
    draw = random.Random(2)
    rows = [(k, [draw.uniform(-scale, scale) for _ in range(8)], draw.choice([None, 1, 2]), "x", 0) for k in range(330)]
    rows += [(400 + k, rows[3][1], 1, "x", 0) for k in range(40)]
    rows += [(500, None, 1, "x", 0), (501, [1.0] * 7 + [None], 1, "x", 0), (-5, [1.0] * 7 + [math.nan], 1, "x", 0), (502, [math.inf] * 8, None, "x", 0)]
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == plain_codes(rows)


def test_vectors_that_fit_no_codebook_and_empty_tables(spark):
    rows = [(1, [0.5, 1.0, 1.5, 2.0], None, "x", 0), (2, [1.0], None, "x", 0), (3, [1e30] * 4, 7, "x", 0), (4, [], 7, "x", 0)]
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in vector_codes.compressed(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("00000000", 0, 0), 2: (None, None, 0), 3: (None, None, None), 4: (None, None, None)}
    for none in ([], rows[2:]):
        assert vector_codes.compressed(spark.createDataFrame(none, SCHEMA)).count() == len(none)


def test_products_of_limbs_are_exact():
    draw = np.random.default_rng(4)
    a, b = (draw.integers(-(2**28), 2**28, (n, 24)) for n in (50, 30))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert vector_codes.exact_products(a, b).tolist() == want and len(vector_codes.limbs(a, 24)) == 2
