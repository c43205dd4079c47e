"""Text quality from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import slices, utf8, written
from pedalflow.llm.trees import max_bins, nodes, paths

STATISTICS = ("n_words", "word_length", "distinct_words", "top_word", "distinct_lines", "line_words",
              "upper", "digits", "symbols", "commas_stops", "beyond_ascii")
#: Labelled texts whose statistics one task holds while a model is fitted, about.
TEXTS_PER_TASK = 200_000

_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_STOPS = b",.;:?"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS)
_ASCII = bytes(range(128))


def statistics_of(text: bytes) -> tuple[float, ...]:
    """The ``STATISTICS`` of a UTF-8 text; shares of nothing are 0."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    counts = Counter(words)
    n, size = max(len(words), 1), max(len(text), 1)
    without = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    return (len(words), sum(map(len, words)) / n, len(counts) / n, max(counts.values(), default=0) / n,
            len(set(lines)) / max(len(lines), 1), len(words) / max(len(lines), 1), without(_UPPER), without(_DIGITS),
            without(_SYMBOLS), without(_STOPS), len(text.translate(None, _ASCII)) / size)


def _statistics(texts: pa.Array) -> list[pa.Array]:
    found = np.array([statistics_of(x) for x in utf8(texts)], np.float64)
    return [pa.array(x) for x in np.ascontiguousarray(found.T)]


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the ``STATISTICS`` of every whole text (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), *_statistics(part.column("text"))], ["id", *STATISTICS])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{s} double" for s in STATISTICS)
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


class RuleModel(NamedTuple):
    """Weighted rules; each is a conjunction of (statistic, at most, threshold)."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self) -> Column:
        """The chance of the good class as a column expression over the statistics."""
        total = reduce(lambda a, b: a + b, [F.when(_holds(rule), F.lit(w)).otherwise(0.0) for w, rule in self.rules],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule) -> Column:
    return reduce(lambda a, b: a & b, [F.col(s) <= limit if below else F.col(s) > limit for s, below, limit in rule])


def fit_rules(labelled: DataFrame, label_column: str = "label", id_column: str = "doc_id",
              max_rows: int | None = None, trees: int = 20, depth: int = 3, penalty: float = 0.002,
              seed: int = 42) -> RuleModel:
    """Fits a model to statistics with a 0/1 ``label_column``.

    The paths of shallow random trees are read as rules; a logistic regression with an
    absolute (lasso) penalty then weighs them and sets most weights to zero.  Every row
    with a label takes part, unless ``max_rows`` asks for about so many, chosen by a hash of
    ``id_column``.  With no labels left every score is 0.5, with one kind of label
    that kind is certain.
    """
    rows = labelled.where(F.col(label_column).isNotNull()).select(
        id_column, F.col(label_column).cast("double").alias("label"), *STATISTICS)
    total, least, most = rows.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
    if not total or least == most:
        return RuleModel(0.0 if not total else 40.0 * (2 * most - 1), ())
    if max_rows is not None and total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64(id_column), F.lit(total)) < max_rows)
        total = max_rows
    rows = written(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
                   .coalesce(max(2, total // TEXTS_PER_TASK)), "rules")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, maxBins=max_bins(total), seed=seed).fit(rows)
    named = {tuple((STATISTICS[f], below, limit) for f, below, limit in path) for t in forest.trees for path in paths(nodes(t))}
    rules = sorted(named)
    if not rules:
        return RuleModel(float(np.log((share := rows.agg(F.avg("label")).first()[0]) / (1 - share))), ())
    on = F.array(*[F.when(_holds(rule), 1.0).otherwise(0.0) for rule in rules])
    from pyspark.ml.functions import array_to_vector

    held = rows.select("label", array_to_vector(on).alias("features"))
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False).fit(held)
    weights = model.coefficients.toArray()
    return RuleModel(float(model.intercept), tuple((float(w), r) for w, r in zip(weights, rules) if w))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", **options) -> DataFrame:
    """``id_column``, ``score`` (0 to 1, higher is better) and the statistics of every text.

    ``labels`` holds ``id_column`` and a 0/1 ``label_column`` for the texts to learn from.
    Only statistics of the whole text enter a score, so null, empty and repeated texts are
    scored like any other, and columns besides the two named ones are ignored.
    """
    found = written(text_statistics(docs, id_column, text_column), "statistics")
    labelled = found.join(labels.select(id_column, F.col(label_column).alias("label")), id_column)
    model = fit_rules(labelled, id_column=id_column, **options)
    return found.select(id_column, model.score().alias("score"), *STATISTICS)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "quality", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more.

    ``labels`` is as for ``quality_scores``.  Every row is judged by its own text, so null
    and repeated ids do no harm.  The statistics are taken a second time beside the rows
    that they judge: that costs less than a join, which would shuffle all texts.
    """
    found = text_statistics(docs, id_column, text_column)
    labelled = found.join(labels.select(id_column, F.col(label_column).alias("label")), id_column)
    model = fit_rules(written(labelled, "statistics"), id_column=id_column, **options)
    names = [f"c{i}" for i in range(len(docs.columns))]  # whatever the columns are called
    text = names[docs.columns.index(text_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, *_statistics(part.column(text))], [*names, *STATISTICS])

    rows = docs.toDF(*names)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema] + [f"{s} double" for s in STATISTICS])
    return rows.mapInArrow(run, schema).where(model.score() >= least).select(names).toDF(*docs.columns)
