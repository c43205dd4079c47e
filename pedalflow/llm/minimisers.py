"""Runs of neighbouring windows that share a minimiser, for finding repeated windows.

A window's minimiser is the smallest hash among its grams.  Equal windows have equal
minimisers, so a window can only repeat where its minimiser does, and windows that share
one can travel together to the place where they are compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, utf8

#: Odd, so that it can be divided by modulo 2^64.
_FACTOR = 0x9E3779B97F4A7C15
#: Text bytes that are hashed at once: so few that the arrays stay in the processor's cache.
SLICE_BYTES = 1 << 20
#: Bytes of rows that are packed at once on their way to other tasks.
BLOCK_BYTES = 16 << 20


class Units(NamedTuple):
    """The texts of a slice as one buffer of units (words or bytes)."""

    data: bytes  # the texts, one after another
    starts: np.ndarray  # where each unit starts
    ends: np.ndarray  # where each unit ends
    doc: np.ndarray  # the row that each unit belongs to
    first: np.ndarray  # the first unit of each row, and the number of units at the end
    grams: Callable[[int], np.ndarray] | None = None  # hashes of neighbouring units, where there is a quicker way


class Runs(NamedTuple):
    """Neighbouring windows of one text with one minimiser."""

    key: np.ndarray  # the minimiser's upper 48 bits: a chance meeting only means one more comparison
    start: np.ndarray  # the unit at which the first window starts
    size: np.ndarray  # how many windows
    repeats: np.ndarray  # whether the minimiser occurs again within the run


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that their order says nothing about the text."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def gram_hashes(units: Units, gram: int) -> np.ndarray:
    """A hash of the bytes of every ``gram`` neighbouring units, from sums over prefixes."""
    if len(units.starts) < gram:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(units.data, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(data)), out=sums[1:])
    start, end = units.starts[: len(units.starts) - gram + 1], units.ends[gram - 1:]
    return mixed((sums[end] - sums[start]) * _powers(pow(_FACTOR, -1, 1 << 64), len(data) + 1)[start])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    span = 1
    out = values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def runs(units: Units, window: int, gram: int) -> Runs:
    """The runs of all windows of ``window`` units that lie within one text."""
    width = window - gram + 1
    if len(units.starts) < window:
        return Runs(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))
    grams = units.grams(gram) if units.grams else gram_hashes(units, gram)
    least = smallest(grams, width)
    n = len(least)
    inside = units.doc[:n] == units.doc[window - 1: window - 1 + n]
    same = np.zeros(n, bool)  # continues the run before it
    same[1:] = (least[1:] == least[:-1]) & inside[:-1] & inside[1:] & (units.doc[1:n] == units.doc[: n - 1])
    start = np.flatnonzero(inside & ~same)
    stop = np.append(start[1:], n)
    left = np.zeros(n, bool)  # the gram just left behind was the minimiser, and there is another
    left[1:] = same[1:] & (grams[: n - 1] == least[: n - 1])
    counts = np.concatenate([[0], np.cumsum(left)])
    ends = np.concatenate([[0], np.cumsum(inside)])
    return Runs(least[start] >> np.uint64(16), start, ends[stop] - ends[start], counts[stop] > counts[start])


def blocks(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` in compressed blocks (``bucket``, ``block``), those of one bucket in one partition.

    The long column ``by`` sets a row's bucket and stays behind.  A block holds the rows of a
    few megabytes that belong to one bucket; that takes about half the space of single rows.
    """
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= BLOCK_BYTES:
                yield packed_blocks(held)
                held = []
        if held:
            yield packed_blocks(held)

    def packed_blocks(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        bucket = (mixed(np.asarray(table.column(by)).view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        at = np.argsort(bucket, kind="stable")
        table, bucket = table.drop_columns([by]).take(pa.array(at)).combine_chunks(), bucket[at]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        out = []
        for start, stop in zip(cuts, [*cuts[1:], len(bucket)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table.slice(start, stop - start))
            out.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.array(out, pa.binary())], ["bucket", "block"])

    return rows.mapInArrow(pack, "bucket int, block binary").repartition("bucket")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of blocks."""
    for batch in batches:
        for block in batch.column("block"):
            yield from pa.ipc.open_stream(block.as_buffer())


def _known_within(ids: np.ndarray, keys: np.ndarray, twice: np.ndarray, across: bool) -> pa.RecordBatch:
    """Runs of one slice with what the slice itself tells: keys that it repeats are known to be shared.

    Of the runs with one key only the first has to meet those of other slices; the others
    go by their id, so no bucket fills up with a key that very many texts hold.
    """
    order = np.lexsort((ids, keys))
    ids, keys, known = ids[order], keys[order], twice[order] & (not across)
    same = keys[1:] == keys[:-1]
    if across:
        new = np.append(True, ~same | (ids[1:] != ids[:-1]))[: len(keys)]
        ids, keys, known = ids[new], keys[new], known[new]
        same = keys[1:] == keys[:-1]
    known[1:] |= same
    known[:-1] |= same
    first = np.append(True, ~same)[: len(keys)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(first, keys, mixed(ids.view(np.uint64)).view(np.int64))), pa.array(first), pa.array(keys),
         pa.array(ids), pa.array(known)], ["by", "first", "key", "id", "known"])


def _shared_in_buckets(batches: Iterator[pa.RecordBatch], across: bool) -> Iterator[pa.RecordBatch]:
    """``id`` and ``key`` of the shared runs, from blocks that arrive sorted by bucket; one bucket is held at a time."""

    def settle(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches([*unpacked(held)])
        first, key, uid, known = (table.column(c).to_numpy() for c in ("first", "key", "id", "known"))
        at = np.flatnonzero(first)
        at = at[np.lexsort((uid[at], key[at]))]
        meets = (key[at[1:]] == key[at[:-1]]) & ((uid[at[1:]] != uid[at[:-1]]) | (not across))
        known = known.copy()
        known[at[1:][meets]] = True
        known[at[:-1][meets]] = True
        return pa.RecordBatch.from_arrays([pa.array(uid[known]), pa.array(key[known])], ["id", "key"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for i, bucket in enumerate(batch.column("bucket").to_pylist()):
            if held and held[-1].column("bucket")[0].as_py() != bucket:
                yield settle(held)
                held = []
            held.append(batch.slice(i, 1))
    if held:
        yield settle(held)


def identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` (long) and ``text`` of the documents.

    A text column that has the right name and type is taken as it is: an alias would keep
    Spark from seeing that two joins shuffle the same rows.
    """
    text = F.col(text_column)
    if text_column != "text" or dict(docs.dtypes)[text_column] != "string":
        text = text.cast("string").alias("text")
    return docs.select(F.col(id_column).cast("long").alias("id"), text)


def repeated_keys(docs: DataFrame, units: Callable[[list[bytes]], Units], window: int, gram: int,
                  across: bool) -> DataFrame:
    """``id`` and ``keys``: the minimisers of each text that occur elsewhere too.

    ``docs`` has ``id`` (long) and ``text``.  With ``across``, elsewhere means in a row
    with another id; without it, another place in the same text counts as well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            cut = units(utf8(part.column("text")))
            found = runs(cut, window, gram)
            yield _known_within(np.asarray(part.column("id"))[cut.doc[found.start]], found.key.view(np.int64), found.repeats, across)

    schema = "by long, first boolean, key long, id long, known boolean"
    met = blocks(docs.mapInArrow(run, schema), "by").sortWithinPartitions("bucket")
    return (met.mapInArrow(lambda batches: _shared_in_buckets(batches, across), "id long, key long")
            .groupBy("id").agg(F.collect_set("key").alias("keys")))


def checksums(texts: list[bytes]) -> np.ndarray:
    """Tells texts apart that share an id."""
    return np.array([zlib.crc32(text) for text in texts], np.uint32).view(np.int32)


def packed(docs: DataFrame, keys: DataFrame, units: Callable[[list[bytes]], Units], window: int, gram: int,
           first_stays: bool) -> DataFrame:
    """The windows that may repeat, packed as one string for each run, in the bucket of their minimiser.

    Returns ``id``, ``start`` (a unit of the text), ``key``, ``packed`` (the bytes of the run's
    windows), ``size`` and the text's ``checksum``, sorted by ``key`` and ``id`` in each partition.  Runs with the same
    bytes are compared once for each slice of texts: all but the one with the smallest id
    come back without ``packed`` and with their number of windows as ``size``, all known to
    repeat.  Unless ``first_stays``, so does the one that is packed.  A passage that a third of
    all texts share therefore reaches its bucket once for each slice, not once for each text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            texts = utf8(part.column("text"))
            cut = units(texts)
            found = runs(cut, window, gram)
            wanted = np.unique(np.concatenate([np.zeros(0, np.int64), part.column("keys").flatten().to_numpy()]))
            keep = np.isin(found.key.view(np.int64), wanted)
            key, start, size = found.key[keep].view(np.int64).copy(), found.start[keep], found.size[keep]
            rows = cut.doc[start]
            ids = np.asarray(part.column("id"))[rows]
            seen: dict[bytes, int] = {}
            strings: list[bytes | None] = [None] * len(ids)
            known = np.zeros(len(ids), np.int32)
            begin, end = cut.starts[start].tolist(), cut.ends[start + size + window - 2].tolist()
            for i in np.lexsort((start, ids)).tolist():
                string = cut.data[begin[i]: end[i]]
                j = seen.setdefault(string, i)
                if j == i or first_stays and ids[i] == ids[j]:
                    strings[i] = string
                else:
                    known[i] = size[i]
                    key[i] = ids[i]
                    if not first_stays:
                        known[j] = size[j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array((start - cut.first[rows]).astype(np.int64)), pa.array(key),
                 pa.array(strings, pa.binary()), pa.array(known), pa.array(checksums(texts)[rows]), pa.array(key)],
                ["id", "start", "key", "packed", "size", "checksum", "by"])

    schema = "id long, start long, key long, packed binary, size int, checksum int"
    found = docs.join(keys, "id").select("id", "text", "keys").mapInArrow(run, f"{schema}, by long")
    return blocks(found, "by").mapInArrow(unpacked, schema).sortWithinPartitions("key", "id")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``id``, ``text`` and the gathered ``spans`` of every id (null: none).

    Texts are joined as for ``packed``, so that Spark shuffles them once for both.  Spans are
    shuffled before they are gathered: as single rows they take a third of the space.
    """
    gathered = spans.repartition("id").groupBy("id").agg(F.collect_list(F.struct("checksum", "first", "last")).alias("spans"))
    found = docs.where("id is not null").join(gathered, "id", "left").select("id", "text", "spans")
    return found.unionByName(docs.where("id is null"), allowMissingColumns=True)


def ranges(ids: np.ndarray, sums: np.ndarray, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """Joins windows that start next to each other: ``id``, ``checksum``, ``first`` and ``last`` (exclusive) unit."""
    order = np.lexsort((starts, sums, ids))
    ids, sums, starts = ids[order], sums[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (sums[1:] != sums[:-1]) | (starts[1:] > starts[:-1] + 1)
    at = np.flatnonzero(new)
    last = starts[np.append(at[1:], len(ids)) - 1] if len(at) else starts
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[at]), pa.array(sums[at].astype(np.int32)), pa.array(starts[at]), pa.array(last + window)],
        ["id", "checksum", "first", "last"])


RANGES = "id long, checksum int, first long, last long"


def covered(part: pa.RecordBatch, texts: list[bytes], sizes: list[int]) -> Iterator[np.ndarray | None]:
    """Which of its units the ``spans`` of each text cover (null: none).

    An id's spans may come from several texts; each takes those with its own checksum.
    """
    column = part.column("spans")
    spans = column.flatten()
    sums, first, last = (spans.field(c).to_pylist() for c in ("checksum", "first", "last"))
    at = 0
    for text, size, count in zip(texts, sizes, pc.fill_null(pc.list_value_length(column), 0).to_pylist()):
        if not count:
            yield None
            continue
        gone, own = np.zeros(size, bool), checksums([text])[0]
        for i in range(at, at + count):
            if sums[i] == own:
                gone[first[i]: last[i]] = True
        at += count
        yield gone
