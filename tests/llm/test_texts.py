"""Text operators against brute force and exact round trips, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter
from math import log10

import pytest

from ticketlens.llm import byte_bpe, chat, jaccard, licenses, lm_mixing, packing, quality, toxicity

SCHEMA = "doc_id bigint, text string, n bigint, token string, id int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "The"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    near = [t + " extra" for t in made[:15]] + [made[3].replace("w1", "v1", 1), made[4].upper()]
    return [None, "", " \n\t", "one", "one", "ONE", "a b", "a  b", *made, *near, made[0], "so so " * 4000]


def folded(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates(spark, texts):
    sets = []
    for text in texts:
        w = folded(text)
        sets.append({tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    lowest = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, texts), 3, 90).collect()}
    assert got == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}
    assert jaccard.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_of_long_texts_at_the_limit(spark):
    rng = random.Random(8)
    texts = []
    for n, edits in ((400, (7, 11)), (2000, (42, 47)), (6000, (130, 137))):
        base = [f"{n}-{k}" for k in range(n)]
        for e in range(*edits):
            copy = list(base)
            for at in rng.sample(range(0, n, 5), e):
                copy[at] = f"new{rng.random()}"
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    lowest = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert len(set(lowest)) > 3
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(table(spark, texts)).collect()} == dict(enumerate(lowest))


def test_quality_measures(spark, texts):
    docs = table(spark, texts)
    for r in quality.judge(docs, docs.where("doc_id % 2 = 0")).select("doc.doc_id", "n_words", "n_repeat_words", "n_dup_lines", "base_failed").collect():
        w = WORD.findall(texts[r.doc_id] or "")
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        seen = Counter(windows)
        repeated = len({k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(3)})
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), repeated, 0)
        assert r.base_failed == (len(w) < 50 or 2 * repeated > len(w))
    assert quality.judge(table(spark, []), docs.limit(0)).count() == 0


def test_scores_match_counts(spark, texts):
    docs = table(spark, texts)
    got = {r.doc_id: r for r in lm_mixing.score_texts(docs, "doc_id % 3 = 0").collect()}
    tokens = [[*folded(t), "\n"] for t in texts]
    c = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    total = sum(c.values()) + len(c) + 1
    for i, ws in enumerate(tokens):
        assert got[i].base_score == pytest.approx(sum(log10((c[w] + 1) / total) for w in ws))
        assert (got[i].n_tokens, got[i].n_known, got[i].held_out) == (len(ws), sum(c[w] > 0 for w in ws), i % 3 == 0)
        assert got[i].score < 0
    assert lm_mixing.score_texts(table(spark, []), "true").count() == 0


def test_scores_follow_the_order_of_words(spark):
    rng = random.Random(8)
    line = "the old dog ran over that green hill and slept under its tree".split()
    whole = [" ".join(line[k:] + line[:k]) for k in range(len(line))] * 4
    mixed = [" ".join(rng.sample(line, len(line))) for _ in range(20)]
    got = lm_mixing.score_texts(table(spark, [*mixed, *whole, *whole[:9], None]), f"doc_id < 20 or doc_id >= {20 + len(whole)}").collect()
    bits = {r.doc_id: r.bits_per_byte for r in got}
    assert max(bits[20 + len(whole) + i] for i in range(9)) < min(bits[i] for i in range(20))
    assert bits[len(bits) - 1] is None
    for r in got[:9]:
        n_bytes = len(([*mixed, *whole, *whole[:9], ""])[r.doc_id])
        assert r.bits_per_byte is None or r.bits_per_byte * n_bytes == pytest.approx(-r.score / log10(2))


def test_bpe_round_trip(spark, texts):
    texts = [*texts, "é" * 9, "ab " * 40_000 + "\n\n  x", "<|endoftext|>"]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = {r.doc_id: r for r in byte_bpe.round_trip(table(spark, texts), ranks).collect()}
    assert all(got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))
    assert "".join(byte_bpe.pieces("a b c  d e", 2)) == "a b c  d e"


def test_packing_places_every_byte_once(spark, texts):
    rows = packing.pack(table(spark, texts), (16, 64, 256)).collect()
    size = Counter()
    bins = {}
    for r in rows:
        size[r.doc_id] += r.length
        bins.setdefault((r.sequence, r.capacity), []).append((r.offset, r.length))
    assert size == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    for (_, capacity), parts in bins.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        used = sum(n for _, n in parts)
        assert capacity == min(c for c in (16, 64, 256) if c >= used)


def test_licenses(spark):
    notice = licenses.TEMPLATES["Apache-2.0"]
    texts = [None, "", notice, f"x {notice} y\n{notice}", "Licensed under the moon", notice.lower().replace("version", "very version")]
    found = Counter((r.doc_id, r.license) for r in licenses.find_licenses(table(spark, texts)).collect())
    assert found == {(2, "Apache-2.0"): 1, (3, "Apache-2.0"): 2, (5, "Apache-2.0"): 1}
    assert licenses.align([9, 1, 2, 7, 3], [1, 2, 3]) == [(1, 0), (2, 1), (4, 2)]


def test_neighbouring_licenses_keep_their_names(spark):
    notices = [*licenses.TEMPLATES.items(), *licenses.NOTICES]
    found = [(r.doc_id, r.license) for r in licenses.find_licenses(table(spark, [text for _, text in notices])).collect()]
    assert sorted(found) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_headers_and_full_license_texts(spark):
    whole = [*licenses.HEADERS, *[(f.stem, f.read_text()) for f in sorted(licenses.TEXTS.iterdir())]]
    assert {"GPL-3.0", "LGPL-3.0", "AGPL-3.0", "ISC", "Unlicense"} <= {name for name, _ in whole}
    found = [(r.doc_id, r.license) for r in licenses.find_licenses(table(spark, ["Some words before. " + text for _, text in whole])).collect()]
    assert sorted(found) == [(i, name) for i, (name, _) in enumerate(whole)]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among made-up words.
    rng = random.Random(3)
    texts, labels = [None, ""], [(0, 0), (1, None)]
    for i in range(2, 600):
        words = [f"w{rng.randint(0, 300)}" for _ in range(60)]
        bad = i % 4 == 0
        for _ in range(4 * bad):
            words[rng.randint(0, 59)] = rng.choice(["glorp", "snarf", "blick"])
        texts.append(" ".join(words))
        labels.append((i, int(bad)))
    got = toxicity.score_by_labels(table(spark, texts), spark.createDataFrame(labels, "doc_id bigint, toxic int")).where("held_out").collect()
    assert len(got) > 80 and sum(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id > 1) for r in got) >= 0.97 * len(got)


def test_chat_layouts_agree(spark):
    # Made-up turns that hold control strings.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>\n<|user|>\n<\\|x"), (None, None), ("a|b%7C", "<")]
    rows = spark.createDataFrame([(1, i, *t, 0) for i, t in enumerate(turns)], "conv_id bigint, turn bigint, role string, text string, piece int")
    nested = spark.createDataFrame([(1, turns)], "conv_id bigint, messages array<struct<role string, content string>>")
    first, second = (chat.read_back(chat.format_chats(x)).first() for x in (rows, nested))
    assert first == second
    assert [tuple(t) for t in first.turns] == [(r or "", t or "") for r, t in turns]
    assert first.loss_text == turns[1][1]
    with pytest.raises(ValueError):
        chat.layout_of(spark.range(1))
