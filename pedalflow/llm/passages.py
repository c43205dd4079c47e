"""Word passages that occur more than once, found with super-k-mers and cut out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, utf8
from pedalflow.llm.minimisers import RANGES, Units, covered, identified, packed, ranges, repeated_keys, with_spans

#: Windows that are sorted at once; a bucket with more keeps one of each kind between sorts.
SORTED_AT_ONCE = 200_000


def word_units(texts: list[bytes]) -> Units:
    """The words of each text between ASCII white space, joined by one space."""
    lines = [b" ".join(text.split()) for text in texts]
    data = b"\n".join(lines) + b"\n"
    gaps = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero((gaps == 32) | (gaps == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    real = ends > starts  # a text without words leaves an empty line
    doc = np.cumsum(gaps[ends] == 10) - (gaps[ends] == 10)
    starts, ends, doc = starts[real], ends[real], doc[real]
    return Units(data, starts, ends, doc, np.searchsorted(doc, np.arange(len(texts) + 1)))


def _settled(windows: list[tuple], found: list[tuple[int, int, int]]) -> list[tuple]:
    """Sorts windows so that equal ones meet; adds those that repeat to ``found`` and keeps one of each kind."""
    windows.sort()
    kept = []
    for text, same in groupby(windows, key=lambda x: x[0]):
        same = list(same)
        if len(same) > 1:
            found += [x[1:4] for x in same if not x[4]]
            kept.append((*same[0][:4], True))
        else:
            kept.append(same[0])
    return kept


def repeated_in_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The ranges of repeated windows among packed runs that arrive sorted by key."""
    found: list[tuple[int, int, int]] = []  # id, checksum and start of windows
    windows: list[tuple] = []
    runs: dict[bytes, tuple[int, int, int] | None] = {}  # the different runs of the current key
    held, limit = None, SORTED_AT_ONCE
    for batch in batches:
        for uid, check, start, key, run, size in zip(
                *(batch.column(c).to_pylist() for c in ("id", "checksum", "start", "key", "packed", "size"))):
            found += [(uid, check, start + i) for i in range(size)]
            if run is None:
                continue
            if key != held:
                _settled(windows, found)
                windows, held, limit, runs = [], key, SORTED_AT_ONCE, {}
            if run in runs:  # repeats as a whole, and so does the first one like it
                for place in ((uid, check, start), runs[run]):
                    found += [(*place[:2], place[2] + i) for i in range(run.count(b" ") + 2 - window)] if place else []
                runs[run] = None
                continue
            runs[run] = (uid, check, start)
            cuts = [-1, *np.flatnonzero(np.frombuffer(run, np.uint8) == 32).tolist(), len(run)]
            windows += [(run[cuts[i] + 1: cuts[i + window]], uid, check, start + i, size > 0) for i in range(len(cuts) - window)]
            if len(windows) > limit:
                windows = _settled(windows, found)
                limit = SORTED_AT_ONCE + 2 * len(windows)
        if len(found) > SORTED_AT_ONCE:
            yield ranges(*np.array(found, np.int64).T, window)
            found = []
    _settled(windows, found)
    if found:
        yield ranges(*np.array(found, np.int64).T, window)


def without_repeated_passages(docs: DataFrame, window: int = 35, gram: int = 6, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """Cuts every word covered by ``window`` words that also start anywhere else.

    Words lie between ASCII white space.  Returns ``id_column``, ``n_words``, ``n_removed``
    and ``kept``, the words left, joined by one space.  All copies of a passage go; what
    repeats is judged on the texts as given.  Null and blank texts have no words.  Ids are
    long; rows that repeat an id are judged by their own texts, and those that repeat both
    count as two places.  Rows with a null id come back whole and count as no place.  A very
    long text is cut whole, in the memory of one task.  Other columns are ignored.

    Neighbouring windows with the same minimiser travel as one packed string to its bucket,
    where sorting them shows which are equal.  Windows whose minimiser occurs once can't
    repeat and stay where they are.
    """
    texts = identified(docs, id_column, text_column)
    keys = repeated_keys(texts.where("id is not null"), word_units, window, gram, across=False)
    runs = packed(texts, keys, word_units, window, gram, first_stays=False)
    spans = runs.mapInArrow(lambda batches: repeated_in_buckets(batches, window), RANGES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            total, removed, kept = [], [], []
            texts = utf8(part.column("text"))
            split = [text.split() for text in texts]
            for words, gone in zip(split, covered(part, texts, [*map(len, split)])):
                total.append(len(words))
                removed.append(0 if gone is None else int(gone.sum()))
                kept.append(b" ".join(words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return with_spans(texts, spans).mapInArrow(
        cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
