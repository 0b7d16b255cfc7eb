"""Personal data: patterns against plain expressions, and what the random field adds.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

from shelfwise.llm.personal_data import Potentials, _tokens, find_personal_data, find_spans, mask_personal_data, pattern_spans

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plainly(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    spans = [(m.start(), 0, m.end()) for m in re.finditer(EMAIL, text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(CARD, text):
        digits = re.sub(r"\D", "", m.group())
        spans += [(m.start(), 2, m.end())] if 14 <= len(digits) <= 19 and luhn(digits) else []
    spans += [(m.start(), 3, m.end()) for m in re.finditer(PHONE, text) if 10 <= len(re.sub(r"\D", "", m.group())) <= 15]
    return sorted(spans)


def test_patterns_on_random_texts():
    draw = random.Random(3)
    parts = ["a.b@c.de", "@", ".", "+1 (985) 555-6201", "4946394592613935", "10.20.30.255", "0010.2.3.4", "256.1.1.1", " ", "-", "é", "x", "7", "12", "+", "1.2.3.4.5", "٣"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert pattern_spans(text) == plainly(text), text


def test_other_spellings_are_added():
    text = "Call +1 (985) 555-6201 now. Order 12345678 is late. Or dial 985-555-6201, says jo.smith77@mail.example. Ask jo.smith77 twice."
    found, added = find_spans(text, Potentials({}))
    assert [text[s:e] for s, _, e in found] == ["+1 (985) 555-6201", "jo.smith77@mail.example"]
    assert [(k, text[s:e].strip(".")) for s, k, e in added] == [(3, "985-555-6201"), (0, "jo.smith77")]
    assert find_spans("Order 12345678 and 12345678 again, since 2020", Potentials({})) == ([], [])


def test_accounts_without_digits_are_added():
    text = "Write to jo.smith@mail.example. Only jo.smith knows, and Jo_Smith or josmith too; jo.smithers does not."
    found, added = find_spans(text, Potentials({}))
    assert [text[s:e] for s, _, e in found] == ["jo.smith@mail.example"]
    assert [(k, text[s:e]) for s, k, e in added] == [(0, "jo.smith"), (0, "Jo_Smith"), (0, "josmith")]
    assert find_spans("Please contact us at contact@mail.example", Potentials({}))[1] == []


def test_tables_with_odd_rows(spark):
    rows = [(1, "mail a.b1@c.example or 10.0.0.1", 31), (1, "mail a.b1@c.example or 10.0.0.1", 31), (2, None, None), (None, "", 0), (3, "12 " * 40_000, 120_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert found[1]["spans"] == "email:5:19,ip:23:31" and (found[1]["n_email"], found[1]["n_ip"]) == (1, 1)
    assert found[2]["spans"] == found[None]["spans"] == found[3]["spans"] == ""
    masked = sorted(mask_personal_data(docs).where("doc_id < 3").collect(), key=str)
    assert [tuple(r) for r in masked] == [(1, "mail [email] or [ip]", 20)] * 2 + [(2, None, None)]
    assert find_personal_data(docs.where("false")).count() == 0


def test_long_words_take_no_longer_than_others():
    """A million letters next to an address; the field is built over all of them."""
    text = "a" * 1_000_000 + " jo.smith77@mail.example " + "b" * 1_000_000 + " jo.smith77 x9" + "c" * 100_000
    start = time.perf_counter()
    nodes = _tokens(text, pattern_spans(text))
    assert time.perf_counter() - start < 1
    assert [text[a:b][:12] for a, b, _ in nodes] == ["jo.smith77@m", "jo.smith77", "x9cccccccccc"]
