"""Byte strings that earlier documents already hold, found with suffix arrays and cut out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, utf8
from pedalflow.llm.minimisers import RANGES, Units, covered, identified, mixed, packed, ranges, repeated_keys, with_spans

#: Bytes for which one suffix array is built.
SHARD_BYTES = 2 << 20
#: The smallest numbers of one to eight bytes.
_BYTE_LIMITS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def byte_units(texts: list[bytes]) -> Units:
    """Every byte as a unit of its own."""
    data = b"".join(texts)
    first = np.cumsum([0, *map(len, texts)])
    at = np.arange(len(data))

    def grams(size: int) -> np.ndarray:
        words = _words(np.frombuffer(data, np.uint8))
        count = max(len(data) - size + 1, 0)
        out = np.zeros(count, np.uint64)
        for skip in [*range(0, size - 7, 8), size - 8]:
            out = (out ^ words[skip:skip + count]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return mixed(out)

    return Units(data, at, at + 1, np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first)), first, grams)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number (0xFF beyond the end)."""
    padded = np.concatenate([data, np.full(8, 255, np.uint8)]).tobytes()
    out = np.empty(len(data) + 8 - len(data) % 8, np.uint64)
    for i in range(8):
        part = np.frombuffer(padded, ">u8", (len(padded) - i) // 8, i)
        out[i::8][: len(part)] = part[: len(out[i::8])]
    return out[: len(data)]


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key; equal keys share one."""
    order = np.argsort(keys)
    new = np.zeros(len(order), np.int64)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _grouped(at: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions ``at`` split by their byte, each group in the given order."""
    values = data[at]
    order = np.argsort(values, kind="stable")
    at, values = at[order], values[order]
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    for part, start in zip(np.split(at, cuts), [0, *cuts]):
        if len(part):
            yield int(values[start]), part


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` (UTF-8 bytes) ordered by the ``depth`` bytes that follow, by induced sorting.

    A suffix is S if it is smaller than the next one, else L.  Suffixes at leftmost S
    positions are sorted first: the substrings between them get ranks, and ranks of
    neighbours are paired until they tell all suffixes apart or span ``depth`` bytes.
    One pass over the buckets in rising order then places the L suffixes, one in falling
    order the S suffixes.  Each pass handles all members of a bucket together, runs of one
    byte included, so it takes linear time whatever the text.
    """
    data = np.append(data + np.uint8(1), np.uint8(0))  # an end that is smaller than any byte
    n = len(data)
    rises = np.ones(n, np.int8)
    rises[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    decides = np.where(rises != 0, np.arange(n), n)
    decides = np.minimum.accumulate(decides[::-1])[::-1]  # the next place where the byte changes
    small = rises[decides] > 0
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(left):
        length = np.minimum(np.diff(np.append(left, n - 1)) + 1, depth + 8)  # up to the next leftmost one, included
        words, rank = _words(data), np.zeros(len(left), np.int64)
        for skip in range(0, int(length.max()), 8):
            on = np.flatnonzero(length > skip)
            over = np.maximum(8 - (length[on] - skip), 0).astype(np.uint64)  # bytes beyond the substring
            word = words[left[on] + skip] | ((np.uint64(1) << (over * np.uint64(8))) - np.uint64(1))
            after = np.full(len(left), len(left))  # where a substring has ended, the end sorts last
            after[on] = _ranks(word)
            rank = _ranks(rank * (len(left) + 1) + after)
        reach = 1
        while reach * 2 < depth + 2 and rank.max() < len(left) - 1:
            after = np.zeros(len(left), np.int64)
            after[:-reach] = rank[reach:] + 1
            rank, reach = _ranks(rank * (len(left) + 1) + after), reach * 2
        left = left[np.argsort(rank)]

    steps = np.arange(n)
    steps -= np.maximum.accumulate(np.where(np.diff(data, prepend=data[:1]) != 0, steps, 0))  # since the byte changed
    edge = steps == 0  # the suffix before starts with another byte; ``with_runs`` adds those with the same one
    edge[0] = False
    after_small = edge & np.roll(small, 1)
    after_large = edge & ~after_small

    def induce(sources: np.ndarray, chosen: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
        """Hands out the suffixes one before the ``chosen`` ones of ``sources`` to the buckets of their bytes."""
        for value, part in _grouped(sources[chosen[sources]] - 1, data):
            buckets[value].append(part)

    def with_runs(fresh: np.ndarray) -> np.ndarray:
        """``fresh`` and all suffixes that start earlier in the same run of one byte, nearest first."""
        back = steps[fresh]
        if not back.any():
            return fresh
        at = np.repeat(np.arange(len(fresh)), back)
        back = np.arange(len(at)) - np.repeat(np.cumsum(back) - back, back) + 1
        order = np.argsort(back, kind="stable")
        return np.concatenate([fresh, (fresh[at] - back)[order]])

    none = np.zeros(0, np.int64)
    seeds = dict(_grouped(left, data))
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(256):
        members = with_runs(np.concatenate([none, *large[byte]]))
        induce(np.concatenate([members, seeds.get(byte, none)]), after_large, large)
        large[byte] = [members]
    falling: list[np.ndarray] = []
    small_ones: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(255, -1, -1):
        members = with_runs(np.concatenate([none, *small_ones[byte]]))
        falling += [members, large[byte][0][::-1]]
        induce(np.concatenate(falling[-2:]), after_small, small_ones)
    return np.concatenate(falling)[::-1]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For every position, how many bytes it shares with the suffix sorted before it, ``depth`` at most.

    The lengths are in text order (permuted).  Eight bytes are compared at a time, and only
    as far as they agree.
    """
    before = np.zeros(len(data), np.int64)
    before[order[1:]] = order[:-1]
    out = np.zeros(len(data), np.int64)
    at = np.delete(np.arange(len(data)), order[:1])
    words = np.append(_words(data), np.uint64(2 ** 64 - 1))
    for skip in [*range(0, depth - 7, 8), depth - 8]:
        differ = words[at + skip] ^ words[before[at] + skip]
        ends = differ != 0
        out[at[ends]] = skip + 8 - np.searchsorted(_BYTE_LIMITS, differ[ends], side="right")
        at = at[~ends]
    out[at] = depth
    return out


def earlier_windows(strings: list[bytes], ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each string, the starts of its windows that a string with a smaller id holds too."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([len(s) for s in strings])
    first = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(strings)), lengths)
    order = suffix_array(data, window)
    group = np.cumsum(common_prefixes(data, order, window)[order] < window)  # suffixes with the same window
    whole = np.arange(len(data)) + window <= (first + lengths)[owner]
    order, group = order[whole[order]], group[whole[order]]
    if not len(order):
        return [order] * len(strings)
    own = ids[owner[order]]
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.repeat(np.minimum.reduceat(own, cuts), np.diff(np.append(cuts, len(own))))
    later = np.sort(order[own > least])
    return np.split(later, np.searchsorted(later, first[1:])) if len(strings) > 1 else [later]


def earlier_in_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The ranges of windows that a smaller id holds too, among packed runs sorted by key and id.

    A run whose bytes an earlier one of its key has repeats as a whole.  Keys with several
    different runs are gathered until they fill a shard, for which a suffix array is built.
    Where one key alone exceeds a shard, it continues with those runs that brought windows
    not seen before.
    """
    whole: list[tuple[int, int, int, int]] = []  # id, checksum, first and last unit of runs that repeat as a whole
    group: dict[bytes, tuple[int, int]] = {}  # the different runs of the current key, with id and start
    shard: list[tuple[int, int, bytes, int]] = []
    size, limit, current = 0, SHARD_BYTES, None

    def settle(kept_from: int) -> tuple[pa.RecordBatch, list]:
        later = earlier_windows([h[2] for h in shard], np.array([h[0] for h in shard]), window)
        offsets = np.cumsum([0, *(len(h[2]) for h in shard)])
        found = [(h[0], h[3], part - offset + h[1]) for h, part, offset in zip(shard, later, offsets) if len(part)]
        kept = [h for i, (h, part) in enumerate(zip(shard, later)) if i >= kept_from and len(part) < len(h[2]) - window + 1]
        ids, sums = (np.repeat([f[i] for f in found], [len(f[2]) for f in found]).astype(np.int64) for i in (0, 1))
        return ranges(ids, sums, np.concatenate([np.zeros(0, np.int64), *(f[2] for f in found)]), window), kept

    begins = 0  # where the current key starts in the shard
    for batch in batches:
        for uid, check, start, key, run, known in zip(
                *(batch.column(c).to_pylist() for c in ("id", "checksum", "start", "key", "packed", "size"))):
            if known:
                whole.append((uid, check, start, start + known + window - 1))
            if run is None:
                continue
            if key != current:
                if len(shard) == begins + 1:  # nothing to compare it with
                    size -= len(shard.pop()[2])
                group, current = {}, key
                if size > limit:
                    yield settle(len(shard))[0]
                    shard, size = [], 0
                begins, limit = len(shard), SHARD_BYTES
            first = group.setdefault(run, (uid, start))
            if first[0] < uid:
                if not known:
                    whole.append((uid, check, start, start + len(run)))
                continue
            if size > limit:
                out, shard = settle(begins)
                size, begins = sum(len(h[2]) for h in shard), 0
                limit = SHARD_BYTES + 2 * size
                yield out
            shard.append((uid, start, run, check))
            size += len(run)
        if whole:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*whole), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                ["id", "checksum", "first", "last"])
            whole = []
    if len(shard) > 1:
        yield settle(len(shard))[0]


def without_earlier_strings(docs: DataFrame, window: int = 50, gram: int = 20, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Cuts every byte covered by ``window`` bytes that also start in a text with a smaller id.

    Returns ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches cut) and
    ``kept`` (the bytes left, which may start or end within a character).  The first text
    to hold a string keeps it; what repeats is judged on the texts as given, and never
    across texts.  Null texts are empty.  Ids are long; rows with the same id are no
    earlier than each other, so both stay, and are judged by their own texts.  Rows with a
    null id come back whole and hide nothing.  A very long text is cut whole, in the memory
    of one task.  Other columns are ignored.

    Windows travel to the bucket of their minimiser, packed by run, if that minimiser
    occurs in several texts.  A suffix array of each shard of buckets brings equal windows
    together.
    """
    texts = identified(docs, id_column, text_column)
    keys = repeated_keys(texts.where("id is not null"), byte_units, window, gram, across=True)
    runs = packed(texts, keys, byte_units, window, gram, first_stays=True)
    spans = runs.mapInArrow(lambda batches: earlier_in_buckets(batches, window), RANGES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            total, removed, count, kept = [], [], [], []
            texts = utf8(part.column("text"))
            for text, gone in zip(texts, covered(part, texts, [*map(len, texts)])):
                total.append(len(text))
                removed.append(0 if gone is None else int(gone.sum()))
                count.append(0 if gone is None else int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(text if gone is None else np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(x, pa.int64()) for x in (total, removed, count)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(texts, spans).mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
