"""Collocations against brute force, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pedalflow.llm import phrases


def plain(rows, min_count: int, top: int) -> set[tuple]:
    counts, totals, found = {}, Counter(), set()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                own.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * own[q]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found |= {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Few words, so that many phrases repeat; with nulls, signs, odd blanks, copies and one long text."""
    rng = random.Random(8)
    words = ["ka", "Lo", "mi", "né", "ru", "to", "É", "x1", "(ka)", "a b", "new york city", "ka ka ka"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(n))
    made = [(rng.choice(["en", "fr", None]), text(rng.randint(0, 60))) for _ in range(200)]
    return made + [("en", None), ("xx", ""), (None, " ,"), ("fr", text(20_000))] + [made[0]] * 50


@pytest.mark.parametrize("shards, top", [(1, 2000), (2, 2000), (3, 25)])
def test_collocations_match_brute_force(spark, rows, shards, top):
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "n long, lang string, text string").repartition(5)
    found = [tuple(r) for r in phrases.collocations(docs, min_count=10, top=top, shards=shards).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 10, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
