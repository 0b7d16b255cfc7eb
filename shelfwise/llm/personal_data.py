"""Personal data in texts: exact patterns, then a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They miss an entity that comes again in another spelling, such as a phone
number without its plus sign. So each document's remaining tokens with a digit,
and those that repeat the account of an e-mail address found in it, form a
conditional random field with the spans that patterns found: neighbours
share potentials, and so do tokens far apart that repeat or resemble each
other. Loopy belief propagation passes messages both ways along these links
until labels settle; tokens that come out as an entity are added.

Potentials are learned from the patterns' own finds on a bounded sample.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 5_000
SWEEPS = 10

#: A match can only begin where a run of digits does, and runs are never given back.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MARKED = re.compile(r"[0-9@]")
#: Numbers in up to five groups, and whole words, of which those with a digit count.
_TOKEN = re.compile(r"\(?[0-9]++(?:[ ().-]{1,2}[0-9]++){1,4}(?![\w@])|[\w.%+-]++")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"\w(?:[\w.%+-]*\w)?")
#: Accounts of offices, not people; in a text they are ordinary words.
_OFFICES = frozenset("""abuse accounts admin administrator billing booking bookings careers contact customerservice editor enquiries events
    feedback finance hello helpdesk hostmaster inquiries legal marketing media member members newsletter noreply office order orders
    postmaster press privacy reception register sales security service services staff subscribe support webmaster welcome""".split())

Span = tuple[int, int, int]  # start, kind, end: sorts by start, then by kind as listed


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """The spans of all patterns, by start and then kind; ends are exclusive."""
    spans = []
    if "@" in text:
        spans += [(start, 0, end) for start, end in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in found.group().split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        digits = re.sub("[ -]", "", found.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((found.start(), 2, found.end()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= len(re.sub("[^0-9]", "", found.group())) <= 15:
                spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _tokens(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """(start, end, label) of the nodes: found spans, and tokens (label 0) outside them."""
    nodes, at = [], 0
    accounts = {_likeness(text[start:end]) for start, kind, end in spans if kind == 0} - _OFFICES - {None}
    accounts = {a for a in accounts if not re.search("[0-9]", a)}
    for start, kind, end in [*spans, (len(text), -1, len(text))]:
        if start > at:
            tokens = [(m.start(), m.end(), 0) for m in _TOKEN.finditer(text, at, start) if _DIGIT.search(text, m.start(), m.end())]
            if accounts:
                tokens += [(m.start(), m.end(), 0) for m in _WORD.finditer(text, at, start) if _likeness(m.group()) in accounts]
            nodes += sorted(tokens)
        if kind >= 0:
            nodes.append((start, end, kind + 1))
        at = max(at, end)
    return nodes


def _shape(token: str) -> tuple[int, bool]:
    return min(20, sum(map(str.isdigit, token))), any(map(str.isalpha, token))


def _likeness(token: str) -> str | None:
    """What tokens share that may be spellings of one thing: an account, or final digits."""
    if any(map(str.isalpha, token)):
        account = re.sub(r"[\W_]", "", token.partition("@")[0]).lower()
        return account if len(account) >= 5 else None
    digits = re.sub("[^0-9]", "", token)
    return digits[-7:] if len(digits) >= 7 else None


def _links(text: str, nodes: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Each token with a found span that it resembles, or else with the token before it; never all pairs."""
    keys = [_likeness(text[start:end]) for start, end, _ in nodes]
    found = {keys[i]: i for i in range(len(nodes) - 1, -1, -1) if nodes[i][2]}
    last: dict[str, int] = {}
    links = []
    for i, key in enumerate(keys):
        if key and key in found and not nodes[i][2]:
            links.append((found[key], i))
        elif key:
            if key in last:
                links.append((last[key], i))
            last[key] = i
    return links


class Potentials:
    """Log potentials learned from counts.

    A token that the patterns passed over is rarely an entity (``MISSED`` of
    all), so its shape or neighbours alone never make it one.
    """

    MISSED = 0.02

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        size = len(KINDS) + 1
        self.shapes = np.ones((2, 21, size))
        self.near, self.alike = np.full((size, size), 50.0), np.ones((size, size)) + 400 * np.eye(size)
        for (what, one, other), n in counts.items():
            if what == "near":
                self.near[one, other] += n
            elif what == "alike":
                self.alike[one, other] += n
            else:
                self.shapes[int(what == "letters"), one, other] += n
        shares = self.shapes / self.shapes.sum(axis=2, keepdims=True)
        shares[:, :, 1:] *= self.MISSED
        shares[:, :, 0] = np.maximum(shares[:, :, 0], 0.5)
        self.unary = np.log(shares)
        ratio = self.near * self.near.sum() / self.near.sum(1, keepdims=True) / self.near.sum(0, keepdims=True)
        self.chain = np.clip(np.log(ratio), -0.5, 0.5)
        same = np.trace(self.alike[1:, 1:])
        self.skip = np.eye(size) * np.log(same / (self.alike[1:, 1:].sum() - same))


def _statistics(text: str) -> Counter:
    nodes = _tokens(text, pattern_spans(text))
    counts: Counter = Counter()
    for start, end, label in nodes:
        digits, letters = _shape(text[start:end])
        counts["letters" if letters else "digits", digits, label] += 1
    counts.update(("near", a[2], b[2]) for a, b in zip(nodes, nodes[1:], strict=False))
    counts.update(("alike", nodes[a][2], nodes[b][2]) for a, b in _links(text, nodes) if nodes[a][2] and nodes[b][2])
    return counts


def learn_potentials(docs: DataFrame, sample: int = SAMPLE) -> Potentials:
    """Potentials from about ``sample`` texts with digits, those of the smallest id hashes."""
    texts = docs.where(F.col("text").rlike("[0-9]")).select("doc_id", "text")
    share = min(1.0, sample / max(1, docs.count()))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share).select("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                total.update(_statistics(text))
        rows = [(*key, n) for key, n in sorted(total.items())]
        yield pa.RecordBatch.from_pylist([dict(zip(("what", "one", "other", "n"), r, strict=True)) for r in rows],
                                         pa.schema({"what": pa.string(), "one": pa.int64(), "other": pa.int64(), "n": pa.int64()}))

    table = chosen.mapInArrow(counted, "what string, one long, other long, n long").groupBy("what", "one", "other").agg(F.sum("n").alias("n"))
    return Potentials({(r["what"], r["one"], r["other"]): r["n"] for r in table.collect()})  # a row per shape and label


def propagate(unary: np.ndarray, links: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """Marginals by loopy belief propagation: sweeps forth and back over the links."""
    size = unary.shape[1]
    forth, back = np.zeros((len(links), size)), np.zeros((len(links), size))
    belief = unary.copy()
    for _ in range(SWEEPS):
        change = 0.0
        for order in (range(len(links)), range(len(links) - 1, -1, -1)):
            for i in order:
                one, other, table = links[i]
                for source, target, sent, answer, pair in ((one, other, forth, back, table), (other, one, back, forth, table.T)):
                    message = np.logaddexp.reduce((belief[source] - answer[i])[:, None] + pair, axis=0)
                    message -= message.max()
                    change = max(change, float(np.abs(message - sent[i]).max()))
                    belief[target] += message - sent[i]
                    sent[i] = message
        if change < 1e-3:
            break
    chances = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def find_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those that the random field adds."""
    if not _MARKED.search(text):
        return [], []
    found = pattern_spans(text)
    if not found:
        return [], []
    nodes = _tokens(text, found)
    alike = _links(text, nodes)
    if not any(nodes[a][2] == 0 or nodes[b][2] == 0 for a, b in alike):
        return found, []  # without such a link no passed-over token can change
    unary = np.empty((len(nodes), len(KINDS) + 1))
    for i, (start, end, label) in enumerate(nodes):
        digits, letters = _shape(text[start:end])
        unary[i] = np.where(np.arange(len(KINDS) + 1) == label, 0.0, -1e3) if label else potentials.unary[int(letters), digits]
    links = [(i, i + 1, potentials.chain) for i in range(len(nodes) - 1)] + [(a, b, potentials.skip) for a, b in alike]
    labels = propagate(unary, links).argmax(axis=1)
    return found, [(start, int(k) - 1, end) for (start, end, label), k in zip(nodes, labels, strict=True) if k and not label]


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text), from its whole text.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the patterns' finds;
    base_sha256, the digest of those spans; and spans, these and the added ones
    as ``kind:start:end`` in code points, comma-joined, by start and then kind.
    Null and empty texts have none.
    """
    learned = docs.sparkSession.sparkContext.broadcast(learn_potentials(docs))  # a few small tables

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = learned.value
        for batch in batches:
            for part in text_slices(batch):
                counts, digests, spans = np.zeros((len(KINDS), part.num_rows), np.int64), [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    found, added = find_spans(text or "", potentials)
                    for _, kind, _ in found:
                        counts[kind, i] += 1
                    digests.append(hashlib.sha256(spans_text(found).encode()).hexdigest())
                    spans.append(spans_text(found + added))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, counts), pa.array(digests), pa.array(spans)],
                    names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        searched, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with a mark such as ``[email]`` in place of each span; overlapping ones share one."""
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; ``n_chars`` follows if present."""
    learned = docs.sparkSession.sparkContext.broadcast(learn_potentials(docs))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = learned.value
        for batch in batches:
            for part in text_slices(batch):
                texts = [t and masked(t, sum(find_spans(t, potentials), [])) for t in part["text"].to_pylist()]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, "text", pa.array(texts, pa.string()))

    clean = docs.mapInArrow(cleaned, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
