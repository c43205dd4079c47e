"""Personal data in texts: fixed formats, and look-alikes that boosted trees accept."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, written
from pedalflow.llm.trees import Node, evaluate, max_bins, nodes

KINDS = ("email", "ip", "card", "phone")
#: Look-alikes that one task holds while the trees are fitted, about.
EXAMPLES_PER_TASK = 50_000
#: Loose forms that each fixed-format match is rewritten into, and harmless look-alikes set against each of them.
REWRITES, HARMLESS = 4, 2
#: Share of accepted look-alikes that must be right on texts held back from training.
PRECISION = 0.98

Span = tuple[str, int, int]

_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Anything like an address or a number with some grouping, valid or not.
_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?: ?@ ?| ?[(\[]at[)\]] ?| at )[\w-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]{2,63}){1,4}")
_LOOSE_NUMBER = re.compile(r"(?<!\w)[+(]?[0-9](?:[ ().\-/]{0,3}[0-9]){6,24}(?!\w)")
_WORDS_NEAR = re.compile(r"(?i)mail|phone|tel|call|card|visa|iban|ip|host|addr|contact")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses.  Each @ is tried once, so a long run of letters costs no more than its length."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = _LOCAL_BACKWARDS.match(text[done:at][::-1])
        domain = _DOMAIN.match(text, at + 1)
        if local and domain:
            yield "email", at - local.end(), domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans (kind, start, end in code points) of the fixed formats, by kind and then start.

    A match with an ip part over 255, a wrong number of digits or a wrong check digit is
    dropped, and the search goes on behind it.
    """
    found = list(_emails(text))
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """Look-alikes of every kind; spans may overlap, and a number is proposed as each kind it could be."""
    found: list[Span] = []
    if "@" in text or " at " in text or "(at)" in text or "[at]" in text:
        found += [("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    if re.search("[0-9]", text):
        for m in _LOOSE_NUMBER.finditer(text):
            digits = len(re.sub("[^0-9]", "", m[0]))
            found += [(kind, *m.span()) for kind, least, most in (("ip", 7, 12), ("card", 13, 19), ("phone", 7, 15))
                      if least <= digits <= most]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    body, around = text[start:end], text[max(start - 30, 0):start]
    groups = [len(g) for g in re.findall("[0-9]+", body)] or [0]
    near = text[max(start - 20, 0):start] + text[end:end + 20]
    return [float(KINDS.index(kind)), float(end - start), float(sum(groups)), float(len(groups)), float(groups[0]), float(groups[-1]),
            float(max(groups)), float(body.count(".")), float(body.count("-")), float(body.count(" ")), float(body.count("(")),
            float(body.count("/")), float(sum(c.isalpha() for c in body)) / len(body),
            float(bool(_WORDS_NEAR.search(around))), float(sum(c.isdigit() for c in near)), float(sum(not c.isalnum() and c != " " for c in near)),
            float(luhn(re.sub("[^0-9]", "", body))), float("@" in body), float(body.count("[")), float(body.count(" at ")),
            float(len(re.findall(r"\w+", body)[-1]))]


def loose_form(kind: str, body: str, random: Random) -> str:
    """A fixed-format match as people also write it: spelled out, without +, or grouped in another way."""
    if kind == "email":
        at, dot = random.choice(((" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "),
                                 (" (at) ", " dot "), (" (at) ", "."), (" @ ", ".")))
        name, domain = body.split("@")
        return name + at + domain.replace(".", dot)
    if kind == "phone":
        national = re.sub(r"^\+[0-9]{1,3}[ .-]+", "", body)
        number = national if random.random() < 0.5 and len(re.findall("[0-9]", national)) >= 7 else body[1:]
        return number if random.random() < 0.5 else random.choice((" ", "-", ".", "/", "")).join(re.findall("[0-9]+", number))
    if kind == "ip":
        return random.choice((" . ", ". ", "-")).join(body.split("."))
    return random.choice((".", "/", " - ", "  ")).join(re.findall("[0-9]{1,4}", re.sub("[ -]", "", body)))


def harmless_form(kind: str, domain: str, words: list[str], random: Random) -> str:
    """A phrase (for addresses) or a number (for all others) that looks alike but is no personal data."""
    n = lambda digits: str(random.randrange(10 ** (digits - 1), 10 ** digits))
    if kind == "email":
        a, b, c = random.choices(words, k=3)
        return random.choice((f"{a} at {b} dot {c}", f"{a} at {b}.{c}", f"{a} at {domain}", f"{n(2)} @ {n(1)}.{n(2)}"))
    year, month, day = random.randint(1800, 2100), random.randint(1, 12), random.randint(1, 31)
    return random.choice((
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month}/{day:02}/{year}", f"{year}-{year + random.randint(1, 90)}",
        f"{year} - {year + random.randint(1, 90)}", f"{n(random.randint(1, 3))} {n(3)} {n(3)}", f"{n(random.randint(1, 3))}.{n(3)}.{n(3)}",
        f"{n(random.randint(1, 3))}.{n(random.randint(6, 9))}", f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}", n(random.randint(7, 19)),
        " ".join(n(4) for _ in range(4)), ".".join(n(4) for _ in range(4)), " ".join(n(random.randint(1, 4)) for _ in range(random.randint(4, 8)))))


def examples(text: str) -> Iterator[tuple[list[float], float]]:
    """Features of look-alikes whose nature is known, and 1 for personal data or 0.

    Each fixed-format match is rewritten into loose forms where it stands; harmless phrases
    and numbers are put elsewhere in the text.  A look-alike that holds only a part of the
    personal data, or is taken for another kind, counts as wrong.  Numbers that only chance gives a card's check digit are left out.
    """
    base = base_spans(text)
    random = Random(text if base else "")
    words = re.findall(r"[^\W\d_]{2,}", text) if base else []
    for kind, start, end in base:
        for n in range(REWRITES * (1 + HARMLESS)):
            real, left, right = n < REWRITES, start, end
            if real:
                body = loose_form(kind, text[start:end], random)
            else:
                left = right = text.find(" ", random.randrange(len(text))) + 1
                body = harmless_form(kind, text[start:end].split("@")[-1], words or ["so"], random)
            before = text[max(left - 80, 0):left]
            near = before + body + ("" if real else " ") + text[right:right + 80]
            own, fixed = (kind, len(before), len(before) + len(body)), base_spans(near)
            for span in candidates(near):
                if _overlaps(span, [own]) and not _overlaps(span, fixed):
                    x = features(near, span)
                    if real and span[0] == kind and span[1] <= own[1] and own[2] <= span[2]:
                        yield x, 1.0
                    elif span[0] != "card" or not luhn(re.sub("[^0-9]", "", near[span[1]:span[2]])):
                        yield x, 0.0


class SpanModel(NamedTuple):
    """Boosted trees and the chance from which on a candidate of each kind is accepted."""

    trees: tuple[tuple[float, list[Node]], ...] = ()
    thresholds: tuple[float, ...] = (2.0,) * len(KINDS)

    def chances(self, rows: list[list[float]]) -> np.ndarray:
        margin = sum((w * evaluate(t, np.array(rows)) for w, t in self.trees), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-2 * margin))


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


class Stretches:
    """Disjoint stretches of a text, found by binary search."""

    def __init__(self, spans: Iterable[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touch(self, span: Span) -> bool:
        at = bisect_right(self.ends, span[1])
        return at < len(self.starts) and self.starts[at] < span[2]

    def add(self, span: Span) -> None:
        """Adds a span that touches none."""
        at = bisect_right(self.ends, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The base spans, and all spans: those and the accepted candidates that touch none of them.

    Of accepted candidates that overlap, the likelier stays, then the longer, then the first.
    """
    base = base_spans(text)
    fixed, taken = Stretches(base), Stretches()
    more = [c for c in candidates(text) if model.trees and not fixed.touch(c)]
    chosen: list[Span] = []
    if more:
        chances = model.chances([features(text, c) for c in more])
        for chance, span in sorted(zip(chances, more), key=lambda x: (-x[0], x[1][1] - x[1][2], x[1][1], x[1][0])):
            if chance >= model.thresholds[KINDS.index(span[0])] and not taken.touch(span):
                chosen.append(span)
                taken.add(span)
    return base, sorted(base + chosen, key=lambda s: (KINDS.index(s[0]), s[1]))


def train_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_texts: int | None = None,
                precision: float = PRECISION, seed: int = 42) -> SpanModel:
    """Learns from the texts themselves what personal data looks like.

    Their fixed-format matches, rewritten into loose forms, are held against harmless
    look-alikes (see ``examples``).  Every text takes part, unless ``max_texts`` asks for about
    so many, chosen by a hash of their id.  A third of these examples is held back to set each
    kind's threshold, so that accepted ones are right ``precision`` of the time.  A kind without
    enough evidence accepts none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (x for part in slices(batches, "text") for text in part.column("text").to_pylist() for x in examples(text))
        while some := list(islice(found, 10_000)):
            rows, good = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(good, pa.float64())], ["x", "label"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    if max_texts is not None and (total := docs.select(id_column).count()) > max_texts:
        texts = texts.where(F.pmod(F.xxhash64("id"), F.lit(total)) < max_texts)
    found = written(texts.select("text").mapInArrow(run, "x array<double>, label double"), "candidates")
    back = F.pmod(F.xxhash64("x"), F.lit(3)) == 0
    learn = found.where(~back).select("label", array_to_vector("x").alias("features"))
    learn = learn.coalesce(max(2, found.count() // EXAMPLES_PER_TASK)).cache()
    sizes = [n for _, n in learn.groupBy("label").count().collect()]
    if len(sizes) < 2:
        return SpanModel()
    fitted = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, maxBins=max_bins(sum(sizes)), seed=seed).fit(learn)
    learn.unpersist()
    model = SpanModel(tuple((float(w), nodes(t)) for w, t in zip(fitted.treeWeights, fitted.trees)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("x").to_pylist()
                steps = np.floor(model.chances(rows) * 1000).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([int(r[0]) for r in rows], pa.int32()), pa.array(steps), batch.column("label")],
                                                 ["kind", "step", "label"])

    held = (found.where(back).mapInArrow(judge, "kind int, step int, label double").groupBy("kind", "step")
            .agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect())
    return model._replace(thresholds=tuple(
        _threshold([(r.step, r.good, r.n) for r in held if r.kind == k], precision) for k in range(len(KINDS))))


def _threshold(steps: list[tuple[int, float, int]], precision: float, least: int = 20) -> float:
    """The lowest chance at which the accepted are right often enough; 2 (never) if there is none.

    ``steps`` holds thousandths of a chance, and how many look-alikes there are right and in all.
    """
    found, right, total = 2.0, 0.0, 0
    for step, good, n in sorted(steps, reverse=True):
        right, total = right + good, total + n
        if total >= least and right >= precision * total:
            found = max(step / 1000, 0.5)
    return found


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(docs: DataFrame, model: SpanModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds ``base`` and ``spans`` (kind, start, end in code points) and the ``redacted`` text to every row.

    ``spans`` holds the base spans and the look-alikes that ``model`` accepts.  In
    ``redacted`` each stretch of spans is replaced by its kind in brackets; null stays null
    and counts as empty.  All columns of ``docs`` are kept, except that those three names
    are replaced; repeated rows get the same answer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("base", "spans", "redacted")]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            base, spans, redacted = [], [], []
            for text in part.column(text_column).to_pylist():
                one, every = find_spans(text or "", shared.value)
                base.append(as_rows(one))
                spans.append(as_rows(every))
                redacted.append(redact(text, every) if every else text)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(base, kind), pa.array(spans, kind), pa.array(redacted, pa.string())],
                [*part.schema.names, "base", "spans", "redacted"])

    rows = docs.select(kept)
    if dict(rows.dtypes)[text_column] != "string":
        rows = rows.withColumn(text_column, F.col(text_column).cast("string"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{columns}, base {SPANS}, spans {SPANS}, redacted string")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of overlapping spans replaced by the kind of its first one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def span_list(column: str):
    """``kind:start:end`` of every span in an array column, joined by commas."""
    return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def count_of(column: str, kind: str):
    """How many spans of ``kind`` an array column holds."""
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long")
