"""Vector codes against a search of all entries with Python's own integers."""

import hashlib
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from ticketlens.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int, error string"


def brute(rows):
    """Codes, errors and codebooks by the plain definition."""
    kept = {i: [floor(1024 * v) for v in x] for i, x, _ in rows if x and None not in x and all(map(isfinite, x)) and len(x) == 8}
    parts = [{i: x[2 * p : 2 * p + 2] for i, x in kept.items()} for p in range(4)]
    books = [[part[i] for i in sorted(kept)[:256]] for part in parts]

    def assign(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(entry, x)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for part, book in zip(parts, books):
            groups = {}
            for x in part.values():
                groups.setdefault(assign(book, x)[1], []).append(x)
            for k, group in groups.items():
                book[k] = [sum(c) // len(group) for c in zip(*group)]
    found = {i: [assign(book, part[i]) for part, book in zip(parts, books)] for i in kept}
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: (bytes(k for _, k in f).hex(), sum(d for d, _ in f)) for i, f in found.items()}, digest


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(330, 8)) * 0.02, rng.normal(size=(20, 8)) * 3, np.zeros((9, 8))]).astype(np.float32)
    odd = [None, [], [nan] * 8, [inf] * 8, [None] * 8, [1.0] * 4, [50_000.0] * 8]
    rows = [(3 * i, v, i % 5 if i % 7 else None) for i, v in enumerate([*x.tolist(), *odd, x[3].tolist()])]
    want, digest = brute(rows)
    got = vector_codes.compress(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    totals = {}
    for i, _, label in rows:
        totals[label] = totals.get(label, 0) + want.get(i, ("", 0))[1]
    assert {r.vec_id: r.label_error for r in got} == {i: totals[label] for i, _, label in rows if i in want}
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_search_is_exact_for_large_components():
    rng = np.random.default_rng(6)
    for scale in (3, 1000, 2**26):
        x, book = rng.integers(-scale, scale, (300, 16)), rng.integers(-scale, scale, (256, 16))
        book[40:80] = book[:40]
        gaps = ((x[:, None, :] - book[None]) ** 2).sum(axis=2)
        index, distance = vector_codes.nearest(x, book)
        assert (index == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [0.5] * 8, None, 1, "x"), (2, [0.25] * 8, None, 1, "x"), (2, [0.25] * 8, None, 1, "x")], SCHEMA)
    books = vector_codes.train_codebooks(few)
    codes = vector_codes.encode(few, books)
    assert sorted(r.error for r in codes.collect()) == [0, 0, 0]
    assert [r.embedding for r in vector_codes.decode(codes, books).where("vec_id = 1").collect()] == [pytest.approx([0.5] * 8, abs=1e-3)]
    assert vector_codes.compress(few.limit(0)).count() == 0
    assert vector_codes.compress(few.where("vec_id = 1").selectExpr("vec_id", "cast(null as array<float>) embedding", "label")).count() == 0
