"""The prefix trie of conversations against a plain one, on made-up chats."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pedalflow.llm import prefixes


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The nodes of the trie, built one prefix at a time."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    children, leaves, saved = ({p: 0 for p in members} for _ in range(3))
    for p, ids in members.items():
        if p:
            children[p[:-1]] += 1
    for p, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(ids) - 1) * words
    digest = lambda p: hashlib.sha256(",".join(str(i) for i in sorted(members[p]) if len(conversations[i]) == len(p)).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items())


def nodes(df) -> list[tuple]:
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def turns():
    """Chats from few openings: copies, truncated copies, one of 120 turns cut at many lengths, null roles and texts."""
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "one two", "one  two", "", None, "drei\nvier fünf"]))
    long = [say() for _ in range(120)]
    chats = [[say() for _ in range(rng.randint(1, 5))] for _ in range(400)] + [[("user", "hi"), ("assistant", "hello you")]] * 300
    chats += [long[:n] for n in range(1, 120, 7)] + [[("user", "hi"), say(), say(), say()] for _ in range(200)]
    ids = rng.sample(range(-500, 5000), len(chats))
    return [(i, n if n else None, role, text) for i, chat in zip(ids, chats) for n, (role, text) in enumerate(chat)]


def test_equals_plain_trie(spark, turns):
    own = {}
    for i, _, role, text in turns:
        own.setdefault(i, []).append((role or "", text or ""))
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(6)
    assert nodes(prefixes.prefix_nodes(prefixes.gathered(df))) == plain_nodes(own)


def test_runs_of_any_size_merge_to_the_same_trie(turns):
    own = {}
    for i, _, role, text in turns:
        own.setdefault(i, []).append((role or "", text or ""))
    want = plain_nodes(own)
    by_path = {}
    for i, chat in sorted(own.items()):
        path = b"".join(hashlib.sha256(repr(t).encode()).digest()[:16] + len(t[1].split()).to_bytes(4, "big") for t in chat)
        by_path.setdefault(path, []).append(i)
    found = [(p, min(ids), len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()) for p, ids in sorted(by_path.items())]
    for size in (20, 101, len(found)):
        parts = prefixes.pd.concat([nodes for k in range(0, len(found), size) for nodes in prefixes.peel(k, found[k:k + size])])
        edges = prefixes.pd.concat(prefixes.peel_shared([parts[parts["node"].notna()]]))
        over = {(r.run, r.node): r.conv_id for r in edges.itertuples()}
        got = [(r.conv_id, r.depth, over[r.run, r.parent] if r.parent else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
               for r in parts[parts["node"].isna()].itertuples()]
        got += [(r.conv_id, r.depth, r.parent_conv_id if r.depth else -1, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                for r in edges[edges["main"]].itertuples()]
        assert sorted(got) == want


def test_odd_conversations(spark):
    rows = [(1, None), (2, []), (None, [("user", "hi")]), (3, [(None, None)]), (4, [("", "")]), (5, [("user", "word " * 2_000_000)])]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>").selectExpr("*", "'x' as path", "0 as depth")
    want = plain_nodes({i: [(r or "", t or "") for r, t in turns or []] for i, turns in rows if i})
    assert nodes(prefixes.prefix_nodes(df)) == want
    assert prefixes.prefix_nodes(df.limit(0)).count() == 0
