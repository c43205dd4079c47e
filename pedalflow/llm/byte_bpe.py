"""Byte-level BPE: texts to token ids with character offsets, and back to bytes."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pedalflow.llm.batches import slices, utf8
from pedalflow.llm.words import joined, split_words

#: First bytes of characters that are no white space: those of ASCII, and of U+00C0 to U+00FF.
VISIBLE = np.zeros(256, bool)
VISIBLE[[*range(0x21, 0x7F), 0xC3]] = True

#: Distinct pieces whose ids a worker remembers; beyond them it starts afresh.
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def build_tokenizer(rank_file: bytes) -> tuple[Tokenizer, list[bytes]]:
    """A tokenizer for a rank file (a base64 token and its rank on each line), and the bytes of each id.

    A rank file names tokens, not merges: any two neighbours that together are a token
    may merge, lowest rank first.  So every split of a token into two tokens is a merge,
    ordered by the rank of its result.  A piece that is a token itself is taken whole.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    shown = byte_characters()
    names = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = sorted(
        (rank, ranks[token[:i]], names[token[:i]], names[token[i:]])
        for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
    tokenizer = Tokenizer(models.BPE(
        vocab={names[t]: r for t, r in ranks.items()}, merges=[m[2:] for m in merges], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    back = {c: b for b, c in enumerate(shown)}
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for i, name in ((ranks[t], n) for t, n in names.items()):
        table[i] = bytes(back[c] for c in name)
    return tokenizer, table


def decode_ids(ids, table: list[bytes]) -> bytes:
    """The bytes of ``ids``.  A character split over several tokens is whole again once they are joined."""
    return b"".join(map(table.__getitem__, ids))


def token_spans(text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one code point of consecutive tokens that hold ``sizes`` bytes of ``text``.

    Tokens that share a split character all span that character.
    """
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    before = np.concatenate([np.zeros(1, np.int32), np.cumsum(begins, dtype=np.int32)])
    ends = np.cumsum(sizes, dtype=np.int64)
    return before[ends - sizes + 1] - 1, before[ends]


@lru_cache(maxsize=1)
def remembered(rank_file: bytes) -> dict[bytes, bytes]:
    """The ids of pieces that a Python worker has met, as 32-bit integers."""
    return {}


def encode_pieces(texts: list[bytes], tokenizer: Tokenizer, known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where those of each text end.

    The split pattern always cuts before a space that a visible character follows, so
    texts are taken apart there and every distinct piece is encoded once.
    """
    data, text_ends = joined(texts), np.cumsum([len(t) + 1 for t in texts])
    inside, cuts = np.ones(len(data), bool), np.zeros(len(data), bool)
    inside[text_ends - 1] = False
    cuts[:-1] = (data[:-1] == 32) & VISIBLE[data[1:]]
    starts, codes, pieces = split_words(data, inside, cuts)
    pieces = pieces.to_pylist()
    if len(known) + len(pieces) > REMEMBERED:
        known.clear()
    new = [p for p in pieces if p not in known]
    for piece, found in zip(new, tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
        known[piece] = array("i", found.ids).tobytes()
    ids = [known[p] for p in pieces]
    sizes = np.array([len(x) // 4 for x in ids], np.int64)
    table = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
    ends = np.append(0, np.cumsum(sizes[codes]))[np.searchsorted(starts, text_ends)]
    return table.take(pa.array(codes)).flatten().to_numpy(), ends


def encode_batch(part: pa.RecordBatch, tokenizer: Tokenizer, known: dict[bytes, bytes], sizes: np.ndarray | None = None) -> pa.RecordBatch:
    """Adds ``ids`` to a batch with a ``text`` and, given the byte ``sizes`` of all tokens, ``starts`` and ``ends``."""
    texts = utf8(part.column("text"))
    ids, ends = encode_pieces(texts, tokenizer, known)
    columns = {"ids": ids}
    if sizes is not None:
        spans = [token_spans(text, sizes[found]) for text, found in zip(texts, np.split(ids, ends[:-1]))]
        columns |= {name: np.concatenate([np.zeros(0, np.int32), *values]) for name, values in zip(("starts", "ends"), zip(*spans))}
    lengths = pa.array(np.append(0, ends), pa.int32())
    for name, values in columns.items():
        part = part.append_column(name, pa.ListArray.from_arrays(lengths, pa.array(values, pa.int32())))
    return part


def encoded(docs: DataFrame, rank_file: bytes, finish: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch] | None = None,
            schema: str | None = None, offsets: bool = True, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``id`` (from ``id_column``), ``ids`` and, with ``offsets``, ``starts`` and
    ``ends``: the code points that each token spans.  ``finish`` may turn each encoded
    batch, given the bytes of all tokens, into rows of ``schema`` within the same task.
    Null and empty texts have no tokens; other columns are ignored; repeated rows are
    encoded each time.  The vocabulary travels to the executors as one broadcast of
    fixed size, so they need no files.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        tokenizer, table = build_tokenizer(ranks.value)
        sizes = np.array([len(token) for token in table], np.int64) if offsets else None
        for part in slices(batches, "text", 1 << 20):
            part = encode_batch(part, tokenizer, remembered(ranks.value), sizes)
            yield finish(part, table) if finish else part.drop_columns(["text"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spans = ", starts array<int>, ends array<int>" if offsets else ""
    return rows.mapInArrow(run, schema or f"id {kind}, ids array<int>{spans}")


def decoded(tokens: DataFrame, rank_file: bytes, id_column: str = "id", ids_column: str = "ids") -> DataFrame:
    """``id_column`` and ``bytes``: the joined bytes of each row's ``ids_column`` (null: empty)."""
    ranks = tokens.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = build_tokenizer(ranks.value)[1]
        for batch in batches:
            out = [decode_ids(ids or [], table) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "bytes"])

    rows = tokens.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bytes binary").withColumnRenamed(
        "id", id_column)
