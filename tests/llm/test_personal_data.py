"""Personal data against a brute-force search, and terms that give people away.

All names, addresses and numbers here are made up for the tests.
"""

import random
import re

from markwell.llm.personal_data import find_personal_data, sanitise_texts

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def brute(text):
    found = []
    for order, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def spans(found):
    return [(s.kind, s.start, s.end) for s in found]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kind string, found string").repartition(3)


def test_identifiers_match_brute_force(spark):
    draw = random.Random(7)
    parts = ["a.b@c.de", "x@y", "@", "a@b.c-x%y@d.ef", ".", "1", "10.0.0.255", "10.0.0.256", "0010.1.2.3.4", " ", "-", "+",
             "+49 (030) 555-0100", "4111 1111 1111 1111", "4111-1111-1111-1112", "é🙂", "%", "(", "5", "378282246310005", "\n", "\x1c"]
    texts = [None, "", "é mail a@b.cd, +1 (555) 010-0199.", "1.2.3.4.5.6.7.8", "+1 " * 50, "a" * 10_000, "a@" * 20_000,
             "a@b" + ".c" * 50_000, "1" * 10_000, "1." * 10_000, "+1" + " " * 100_000, "x " * 50_000 + "a@b.cd"]
    texts += ["".join(draw.choices(parts, k=draw.choice([3, 8, 30]))) for _ in range(600)]
    docs = table(spark, [*texts, texts[2]])
    got = {r.doc_id: spans(r.found) for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate([*texts, texts[2]]):
        assert [s for s in got[i] if s[0] in KINDS] == brute(text), text[:200]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_terms_that_reveal_an_address_are_found_everywhere(spark):
    draw = random.Random(3)
    say = lambda n: " ".join(draw.choice(["green", "table", "under", "houses", "walk"]) for _ in range(n))
    texts = [f"{say(9)} Kowalczyk a.k@mail.example {say(9)}" for _ in range(10)]  # only ever with the address
    texts += [f"{say(9)} bluebird b.b@mail.example {say(9)}" for _ in range(6)] + [f"{say(9)} bluebird {say(2)}" for _ in range(3)]
    texts += [f"{say(9)} office help@mail.example" for _ in range(200)]  # an address that everybody knows
    texts += ["a passage with Rarename r.n@mail.example that is copied " + "again " * i for i in range(10)]
    texts += [f"{say(20)} KOWALCZYK {say(3)}", *[say(30) for _ in range(600)]]
    got = {r.doc_id: [s for s in spans(r.found) if s[0] not in KINDS] for r in find_personal_data(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = [("removed", m.start(), m.end()) for m in re.finditer("(?i)kowalczyk", text)]
        expected += [("general", m.start(), m.end()) for m in re.finditer("bluebird", text)]
        assert got[i] == expected, text


def test_sanitised_texts_hold_no_personal_data(spark):
    draw = random.Random(5)
    parts = ["a.b@c.de", " is é🙂 ", "+49 (030) 555-0100", " 10.0.0.255 ", " plain words here ", "4111 1111 1111 1111", "x" * 900]
    texts = [None, "", "plain", "mail a.b@c.de, or 10.0.0.255!", "y" * 4090 + " a.b@c.de " + "z" * 5000 + " a.b@c.de"]
    texts += ["".join(draw.choices(parts, k=40)) for _ in range(40)]
    docs = table(spark, [*texts, texts[3]])
    found = {r.doc_id: r.found for r in find_personal_data(docs).collect()}
    clean = sanitise_texts(docs)
    assert clean.columns == docs.columns
    got = {r.doc_id: r.text for r in clean.collect()}
    assert len(got) == len(texts) + 1 and got[3] == got[len(texts)] == "mail [email], or [ip]!"
    for i, text in enumerate(texts):
        expected, at = "", 0
        for s in found[i]:
            if s.start >= at:
                expected += text[at:s.start] + f"[{s.kind}]"
            at = max(at, s.end)
        assert got[i] == (expected + text[at:] if text else text)
