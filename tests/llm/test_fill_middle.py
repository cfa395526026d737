"""Fill-in-the-middle texts against string slicing, and exact round trips."""

import hashlib
import random
import re

import numpy as np

from ticketlens.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_slicing(doc_id, text):
    """The rule itself, on one text."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_slicing_and_come_back(spark):
    rng = random.Random(2)
    letters = ["a", "b", "é", " ", "😀", " ", "\n", "\t", "<", ">", "P", "S", "M", "<P>", "\x00"]
    texts = ["".join(rng.choices(letters[: rng.randint(3, 15)], k=rng.randint(0, 40))) for _ in range(500)]
    texts += [None, "", " ", "\n \n", "x", "<P", "P>", "<P>", " a", "a ", *["tail <"] * 9, *["> head"] * 9, "wörd " * 90_000]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], "doc_id bigint, text string, output string, n int, form string")
    made = fill_middle.fill_in_middle(docs)
    got = {r.doc_id: tuple(r)[1:] for r in made.collect()}
    assert got == {i: by_slicing(i, t or "") for i, t in enumerate(texts)}
    assert {form for _, form, *_ in got.values()} == {"plain", "spm", "psm"}
    assert {r.doc_id: r.text for r in fill_middle.restore(made).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_blocks_of_any_size_agree(monkeypatch):
    starts, places = np.array([0, 2, 2, 5, 9, 9]), np.array([7, 3, 99, 0, 0, 5])
    whole = np.concatenate([p for _, _, p in fill_middle._shifts(starts, places, 9)])
    monkeypatch.setattr(fill_middle, "BLOCK_BYTES", 2)
    assert np.concatenate([p for _, _, p in fill_middle._shifts(starts, places, 9)]).tolist() == whole.tolist() == [7, 8, 99, 100, 101, 0, 1, 2, 3]


def test_check_sums_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (None, "x")], "doc_id bigint, text string")
    rows = fill_middle.round_trip(docs).collect()
    assert rows[0] == rows[1] and len(rows) == 3
    assert rows[0].restored_sha256 == hashlib.sha256(b"one two three").hexdigest()
    assert fill_middle.round_trip(docs.limit(0)).count() == 0
