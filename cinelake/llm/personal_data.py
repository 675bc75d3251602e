"""Personal data in texts: exact patterns, completed by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They miss data that stands side by side, where one greedy match swallows two
numbers and fails, and data that is repeated in another form.  So every
token with a digit or an ``@`` becomes a node of a conditional random field.
Neighbouring nodes are linked, and tokens with the same digits or address
share a potential over any distance, which loopy message passing uses to give
them one label across the text.  All potentials are learned from what the
patterns find in the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from cinelake.llm.text import map_texts, slices, utf8, words

KINDS = ("email", "ip", "card", "phone")
# A token is outside of any entity, or begins or continues one of a kind.
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Rounds of message passing; a label crosses one link between neighbours in each.
ROUNDS = 8
# A shape seen less often in the corpus says nothing about its label.
LEAST_SHAPES = 5
SMOOTHING = 0.5
# Digits that make a number worth comparing with others.
KEY_DIGITS = 7

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType()), StructField("added", BooleanType())])
SPANS = StructType([StructField("pii", ArrayType(SPAN))])
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("added", pa.bool_())]))
_FLAG = np.zeros(256, bool)
_FLAG[list(b"0123456789@")] = True
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")
# The same matches without going over a long run of characters again for each of its members: an IP address can only
# begin where a run of digits does, and an e-mail address is looked for around each @.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_BEFORE = re.compile(r"[^0-9A-Za-z+(]*")
_AFTER = re.compile(r"[^0-9A-Za-z]*")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """The condition that text of a kind's form must meet."""
    digits = _NOT_DIGIT.sub("", found)
    if kind == "ip":
        parts = [p.lstrip("0") for p in found.split(".")]
        return bool(_IP.fullmatch(found)) and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return bool(EMAIL.fullmatch(found)) if kind == "email" else 9 <= len(digits) <= 15


def addresses(word: str) -> Iterator[tuple[int, int]]:
    """Start and end of the leftmost matches of ``EMAIL`` that don't overlap."""
    free = 0  # where the next address may begin
    at = word.find("@")
    while at >= 0:
        start = free + len(word[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(word, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = word.find("@", free)


def core_of(token: str) -> tuple[int, str]:
    """``token`` without the signs around it, and where that begins."""
    start = _BEFORE.match(token).end()
    core = token[start:]
    core = core[:len(core) - _AFTER.match(core[::-1]).end()]
    return (start if core else 0), core


def pattern_spans(text: str, at_words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all valid pattern matches; ``at_words`` are the words that hold an ``@``."""
    out = [(start + a, start + b, 0) for start, end in at_words for a, b in addresses(text[start:end])]
    for k, pattern in ((1, _IP), (2, CARD), (3, PHONE)):
        out += [(m.start(), m.end(), k) for m in pattern.finditer(text) if valid(KINDS[k], m[0])]
    return sorted(out, key=lambda s: (s[0], s[2]))


class Nodes:
    """The tokens of a slice of texts that may be personal data, with what the patterns say of them."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        starts, ends, _ = words(data, offsets)
        flags = np.concatenate([[0], np.cumsum(_FLAG[data])])
        picked = np.flatnonzero(flags[ends] > flags[starts])
        doc = np.searchsorted(offsets, starts[picked], side="right") - 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        begin = (points[starts[picked]] - points[offsets[doc]]).tolist()
        close = (points[ends[picked]] - points[offsets[doc]]).tolist()
        self.doc: list[int] = []
        self.start: list[int] = []
        self.end: list[int] = []
        self.shape: list[str] = []
        self.key: list[str | None] = []
        self.label: list[int] = []
        self.chained: list[bool] = []  # to the node before
        self.base: dict[int, list[tuple[int, int, int]]] = {}
        bounds = np.flatnonzero(np.diff(doc, prepend=-1, append=-1)) if len(doc) else []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            self._add(int(doc[lo]), texts[int(doc[lo])].as_py(), begin[lo:hi], close[lo:hi])

    def _add(self, doc: int, text: str, begin: list[int], close: list[int]) -> None:
        base = pattern_spans(text, [(s, e) for s, e in zip(begin, close) if "@" in text[s:e]])
        if base:
            self.base[doc] = base
        reach, at, before = 0, 0, None
        owner: tuple[int, int, int] | None = None
        for s, e in zip(begin, close):
            offset, core = core_of(text[s:e])
            start = s + offset
            end = start + len(core)
            while at < len(base) and base[at][0] < end:
                if base[at][1] > reach:
                    reach, owner = base[at][1], base[at]
                at += 1
            inside = owner is not None and owner[1] > start and owner[0] < end
            label = 1 + 2 * owner[2] + (owner[0] < start and owner[0] < s) if inside else 0
            digits = _NOT_DIGIT.sub("", core)
            if "@" in core:
                shape, key = ("email" if EMAIL.fullmatch(core) else "at"), core.lower()
            elif re.search("[^0-9+().-]", core):
                shape, key = "word", None
            else:
                shape = "ip" if valid("ip", core) else _DIGIT.sub("9", core[:24])
                shape += "*" * (len(digits) >= 12 and luhn(digits))
                key = digits if len(digits) >= KEY_DIGITS else None
            self.doc.append(doc)
            self.start.append(start)
            self.end.append(end)
            self.shape.append(shape)
            self.key.append(key)
            self.label.append(label)
            self.chained.append(before is not None and s == before + 1 and text[before] == " ")
            before = e

    def repeated(self) -> np.ndarray:
        """A number for each node that nodes with the same text and key share."""
        ids: dict = {}
        return np.array([ids.setdefault((d, k) if k else (i,), len(ids))
                         for i, (d, k) in enumerate(zip(self.doc, self.key))], np.int64)


class SkipChainField:
    """Potentials over token shapes, neighbours and repeated tokens."""

    def __init__(self, shapes: dict[tuple[str, int], int], neighbours: np.ndarray, repeats: np.ndarray):
        """Counts of (shape, label), and of label pairs of neighbours and of repeated tokens."""
        k = len(LABELS)
        table: dict[str, np.ndarray] = {}
        for (shape, label), n in shapes.items():
            table.setdefault(shape, np.zeros(k))[label] += n
        labels = sum(table.values(), np.full(k, SMOOTHING))
        prior = labels / labels.sum()
        self.shapes = {s: np.log((n + SMOOTHING * prior) / (n.sum() + SMOOTHING))
                       for s, n in table.items() if n.sum() >= LEAST_SHAPES}
        self.unseen = np.log((prior + np.eye(k)[0]) / 2)  # a rare shape is no evidence of an entity
        self.neighbours = _attraction(neighbours)
        self.repeats = _attraction(repeats + repeats.T)

    def infer(self, nodes: Nodes) -> np.ndarray:
        """Label probabilities of each node by loopy message passing; pattern matches keep their labels."""
        n, k = len(nodes.doc), len(LABELS)
        own = np.array([self.shapes.get(s, self.unseen) for s in nodes.shape]).reshape(n, k)
        label = np.array(nodes.label, np.int64)
        own[label > 0] = -30.0
        own[label > 0, label[label > 0]] = 0.0
        right = np.flatnonzero(nodes.chained)
        left = right - 1
        group = nodes.repeated()
        ahead, back, shared = np.zeros((n, k)), np.zeros((n, k)), np.zeros((n, k))
        for _ in range(ROUNDS):
            new = np.zeros((n, k))
            new[right] = _message((own + ahead + shared)[left], self.neighbours)
            behind = np.zeros((n, k))
            behind[left] = _message((own + back + shared)[right], self.neighbours.T)
            ahead, back = new, behind
            told = _message(own + ahead + back, self.repeats)
            total = np.zeros((group.max(initial=-1) + 1, k))
            np.add.at(total, group, told)
            others = total[group] - told
            shared = others - others.max(axis=1, keepdims=True)
        belief = own + ahead + back + shared
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, int, bool]]]:
        """(start, end, kind, added) of each text's personal data, by start and kind."""
        nodes = Nodes(texts)
        out: list[list[tuple[int, int, int, bool]]] = [[] for _ in range(len(texts))]
        for doc, base in nodes.base.items():
            out[doc] = [(*span, False) for span in base]
        best = self.infer(nodes).argmax(axis=1) if nodes.doc else []
        open_span: tuple[int, int, int, int] | None = None
        found = []
        for i, label in enumerate(best):
            if nodes.label[i] or not label:
                open_span = None
                continue
            kind, inner = divmod(int(label) - 1, 2)
            if inner and open_span and nodes.chained[i] and open_span[3] == kind:
                found.pop()
                open_span = (nodes.doc[i], open_span[1], nodes.end[i], kind)
            else:
                open_span = (nodes.doc[i], nodes.start[i], nodes.end[i], kind)
            found.append(open_span)
        text, last = "", -1
        for doc, start, end, kind in found:
            if doc != last:
                text, last = texts[doc].as_py(), doc
            if valid(KINDS[kind], text[start:end]):
                out[doc].append((start, end, kind, True))
        return [sorted(s, key=lambda x: (x[0], x[2])) for s in out]


def _attraction(pairs: np.ndarray) -> np.ndarray:
    """How much more often two labels meet than by chance, in logarithms."""
    p = (pairs + SMOOTHING) / (pairs + SMOOTHING).sum()
    return np.log(p / (p.sum(axis=1, keepdims=True) * p.sum(axis=0, keepdims=True)))


def _message(sent: np.ndarray, potential: np.ndarray) -> np.ndarray:
    top = sent.max(axis=1, keepdims=True, initial=-1e9)
    out = np.log(np.exp(sent - top) @ np.exp(potential) + 1e-300)
    return out - out.max(axis=1, keepdims=True, initial=-1e9)


def train(docs: DataFrame, text: str = "text") -> SkipChainField:
    """Learn the potentials from the patterns' labels in every text.

    What reaches the driver is one count for each shape (of at most 24
    characters of digits and signs) and label, and two tables of label pairs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "_text"):
                nodes = Nodes(part.column(0))
                found.update(("shape", s, label, 0) for s, label in zip(nodes.shape, nodes.label))
                found.update(("next", "", nodes.label[i - 1], nodes.label[i])
                             for i, chained in enumerate(nodes.chained) if chained)
                last: dict[int, int] = {}
                for group, label in zip(nodes.repeated().tolist(), nodes.label):
                    if group in last:
                        found["repeat", "", last[group], label] += 1
                    last[group] = label
        if found:
            table, shape, a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(table), pa.array(shape), pa.array(a, pa.int32()),
                                              pa.array(b, pa.int32()), pa.array(list(found.values()), pa.int64())],
                                             names=["part", "shape", "a", "b", "n"])

    rows = (docs.select(F.col(text).cast("string").alias("_text")).where(F.col("_text").rlike("[0-9@]"))
            .mapInArrow(count, "part string, shape string, a int, b int, n bigint")
            .groupBy("part", "shape", "a", "b").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= LEAST_SHAPES) | (F.col("part") != "shape")).collect())
    pairs = {part: np.zeros((len(LABELS), len(LABELS))) for part in ("next", "repeat")}
    for r in rows:
        if r["part"] in pairs:
            pairs[r["part"]][r["a"], r["b"]] += r["n"]
    return SkipChainField({(r["shape"], r["a"]): r["n"] for r in rows if r["part"] == "shape"},
                          pairs["next"], pairs["repeat"])


def find_personal_data(docs: DataFrame, field: SkipChainField, text: str = "text",
                       keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``pii``: kind, start and end (exclusive, in code points) of all personal data.

    Spans are ordered by start, then by the order of ``KINDS``.  ``added``
    marks those that the field found and the patterns missed.  A null or
    empty text has no span.  An input column of the name ``pii`` is replaced;
    ``keep`` names the input columns to return, all by default.
    """
    def find(texts: pa.Array) -> list[pa.Array]:
        rows = [[{"kind": KINDS[k], "start": s, "end": e, "added": added} for s, e, k, added in spans]
                for spans in field.spans(texts)]
        return [pa.array(rows, _ARROW_SPANS)]

    return map_texts(docs, text, SPANS, find, keep)


def redact(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """``docs`` with each personal span of ``text`` replaced by its kind, such as ``<email>``; null becomes empty."""
    def hide(texts: pa.Array) -> list[pa.Array]:
        out = texts.to_pylist()
        for i, spans in enumerate(field.spans(texts)):
            at, parts = 0, []
            for start, end, kind, _ in spans:
                if start >= at:
                    parts += [out[i][at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            if spans:
                out[i] = "".join([*parts, out[i][at:]])
        return [pa.array(out, pa.string())]

    names = docs.columns
    return map_texts(docs, text, StructType([StructField(text, StringType())]), hide).select(
        *[F.col(f"`{c}`") for c in names])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: counts and a digest of the patterns' spans, and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs), keep=["doc_id"])
    base = F.filter("pii", lambda s: ~s["added"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                                        ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("pii")).alias("spans"))
