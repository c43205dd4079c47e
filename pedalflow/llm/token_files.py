"""Token ids of documents in Parquet files that can be read in part.

Each file holds a run of documents in ascending id order: the ids as a list column
(dictionary encoded: two bytes or less for a vocabulary of 50,000), and beside it the
document's id, its number of tokens and the tokens before it in the file (delta encoded).
Small row groups and pages with indexes let a reader fetch a range of documents, or the
counts alone, without the rest.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalflow.llm.batches import slices, utf8
from pedalflow.llm.byte_bpe import byte_characters
from pedalflow.llm.words import joined, split_words

#: Distinct words whose ids a worker remembers; beyond them it starts afresh.
REMEMBERED = 1_000_000

#: Kinds of bytes.  Between an ASCII letter and an ASCII sign a word tokenizer always cuts, but for the apostrophe of "'s".
BLANK, LETTER, SIGN = range(1, 4)
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t\n\v\f\r")] = BLANK
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(string.punctuation.replace("'", "").encode())] = SIGN

#: Words that only need lower case before the tokenizer's merges apply.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordEncoder:
    """Encodes whole texts with a lower-casing BPE that drops white space, each distinct word once.

    Such a tokenizer never joins characters across a blank, so the ids of a text are
    those of its words in a row.  The strings of special tokens count as plain text.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.byte_names = dict(enumerate(byte_characters()))
        self.known: dict[bytes, bytes] = {}

    def ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        others, model = [], self.tokenizer.model
        for word in words:
            if word not in self.known:
                if PLAIN.fullmatch(name := word.decode()):
                    tokens = model.tokenize(name.lower().encode().decode("latin-1").translate(self.byte_names))
                    self.known[word] = array("i", [t.id for t in tokens]).tobytes()
                else:
                    others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            self.known[word] = array("i", found.ids).tobytes()
        return [self.known[w] for w in words]

    def encode(self, texts: list[bytes], end_id: int) -> pa.ListArray:
        """The ids of each text, ``end_id`` after them."""
        data = joined(texts)
        kinds = KINDS[data]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = kinds[1:] + kinds[:-1] == LETTER + SIGN
        starts, codes, words = split_words(data, kinds != BLANK, cuts)
        text_ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
        ids = [*self.ids_of_words(words.to_pylist()), array("i", [end_id]).tobytes()]
        sizes = np.array([len(x) // 4 for x in ids])
        table = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        codes = np.insert(codes, text_ends, len(words))
        ends = np.cumsum(sizes[codes])[text_ends + np.arange(len(texts))]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), table.take(pa.array(codes)).flatten())


@lru_cache(maxsize=1)
def encoder(tokenizer_json: bytes) -> WordEncoder:
    """The encoder that a Python worker keeps for all its tasks."""
    return WordEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: bytes, end_id: int = 1, id_column: str = "doc_id",
                 text_column: str = "text", row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Writes the token ids of every whole text, ``end_id`` after each, to new Parquet files under ``path``.

    Documents are dealt out by ranges of their id, so file numbers (``shard``) and the
    rows in each file ascend with it.  Null ids come first; rows that share an id are
    ordered by a hash of their text; null and empty texts hold ``end_id`` alone; other
    columns are ignored.  Memory depends on the longest text, not on the size of a file.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")).withColumn(
        "tie", F.xxhash64("text"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, shard = 0, TaskContext.get().partitionId()
        for part in slices(batches, "text", 2 << 20):
            ids = encoder(tokenizer.value).encode(utf8(part.column("text")), end_id)
            counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), shard, np.int32)), part.column("doc_id"), pa.array(starts), pa.array(counts), ids],
                ["shard", "doc_id", "start", "n_tokens", "ids"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    writer = ordered.mapInArrow(run, f"shard int, doc_id {kind}, start long, n_tokens long, ids array<int>").write
    for column in ("doc_id", "start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")  # leaves delta encoding
    writer.options(**{"parquet.writer.version": "v2", "parquet.block.size": str(row_group_bytes),
                      "parquet.page.size": str(page_bytes), "parquet.page.row.count.limit": "5000"}).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of files that ``write_tokens`` made.

    ``start`` counts the tokens of all documents before.  Select columns or filter on
    ``doc_id`` to read only those columns, row groups and pages.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))  # one row for each file
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
