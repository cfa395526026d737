"""Personal data against the plain patterns, and terms that reveal it. All data here are made up."""

import hashlib
import random
import re

from ticketlens.llm import personal_data

SCHEMA = "doc_id bigint, text string, term string, spans int, start int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind == "ip" and max(map(int, match.split("."))) < 256,
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def by_pattern(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text) if valid(kind, m[0])]
    return ",".join(f"{list(PATTERNS)[k]}:{a}:{b}" for a, k, b in sorted(found))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def test_values_equal_the_plain_patterns(spark):
    rng = random.Random(1)
    pieces = ["a", "b-", "@", "@x.", ".", ".c", "1", "2", "25", "256", "007", "1.2.3.4", "4111 1111 1111 1111", "378282246310005", "+1 (", ")", "-", " ", "  ", "+", "é", "😀", "\n", "%"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "a@b@c.d@e.f@g.h", "1" * 60_000, "a" * 60_000, "+1" * 20_000, "1 " * 30_000, "é a@b.cd " * 9_000]
    got = {r.doc_id: r for r in personal_data.report(docs(spark, texts)).collect()}
    for i, text in enumerate(texts[:1503] + texts[-1:]):
        i = i if i < 1503 else len(texts) - 1
        want = by_pattern(text or "")
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == [want.count(kind) for kind in PATTERNS]
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))
    assert len(got) == len(texts)


def test_terms_that_reveal_an_address(spark):
    rng = random.Random(7)

    def noise(n):
        return " ".join(f"w{rng.randint(0, 15)}" for _ in range(n))

    texts = [f"{noise(20)} Zanthia {noise(2)} z.q@mail.example {noise(20)}" for _ in range(8)]
    texts += [f"{noise(9)} (zanthia's) 70431é {noise(3)}"]
    copies = [f"{noise(10)} Quorble x.y@mail.example {noise(10)}"] * 30
    common = [f"{noise(5)} mail c{i}@mail.example {noise(5)}" for i in range(40)]
    rows = docs(spark, [*texts, *copies, *common, None, ""])
    got = {r.doc_id: r.spans for r in personal_data.report(rows).collect()}
    for i, text in enumerate(texts):
        at = text.lower().index("zanthia")
        assert f"term:{at}:{at + 7}" in got[i].split(",")
    # Copies of one text prove nothing, and a word that stands with many addresses reveals none.
    assert not any("term" in got[i] for i in range(len(texts), len(got)))
    clean = personal_data.sanitise(rows).orderBy("doc_id").collect()
    assert "Zanthia" not in clean[0].text and "<email>" in clean[0].text and clean[8].text.count("(<removed>") == 1
    assert "Quorble <email>" in clean[9].text
    assert clean[-2].text is None and clean[-1].text == "" and clean[0].term == "x"


def test_revealing_numbers_keep_their_length():
    assert personal_data._sanitised("at 70431 or Ann", [{"start": 3, "kind": 4, "end": 8}, {"start": 12, "kind": 4, "end": 15}]) == "at 70000 or <removed>"


def test_no_documents(spark):
    assert personal_data.report(docs(spark, [])).count() == 0
