"""Toxicity: a conditional random field tags toxic words; a document's score sums up its tags."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedrank.llm import crf
from feedrank.llm.samples import labelled_sample
from feedrank.llm.text_arrays import add_text_columns, text_bytes

#: A word counts as toxic in a toxic training document if it, or its first four or five bytes, are so many times
#: likelier in toxic documents than in clean ones, and lie in this share of the toxic documents at least.
LIFT, LEAST_SHARE = 12, 0.01
_CUES = [k for k, f in enumerate(crf.FEATURES) if f in ((0, 0), (0, 4), (0, 5))]


@dataclass
class ToxicityModel:
    """The word tagger, and a logistic curve from a document's tags to its score."""

    tagger: crf.Tagger
    curve: np.ndarray

    def score(self, words: crf.Words, toxic: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability that each document is toxic."""
        return 1 / (1 + np.exp(-_evidence(words, toxic, n_rows) @ self.curve))


def _evidence(words: crf.Words, toxic: np.ndarray, n_rows: int) -> np.ndarray:
    """For each text: one, its strongest tag, and the log of the sum of its likely tags."""
    most = np.zeros(n_rows)
    np.maximum.at(most, words.rows, toxic)
    likely = np.bincount(words.rows, np.where(toxic > 0.3, toxic, 0), minlength=n_rows)
    return np.stack([np.ones(n_rows), most, np.log1p(likely)], 1)


def _word_labels(words: crf.Words, toxic: np.ndarray) -> np.ndarray:
    """Labels of the words of documents whose own labels are ``toxic``."""
    n = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())])
    gold = np.zeros(len(words.rows), bool)
    for k in _CUES:
        pairs = np.unique(words.rows.astype(np.int64) * crf.BUCKETS + words.features[:, k])
        rows, buckets = pairs // crf.BUCKETS, pairs % crf.BUCKETS
        clean, bad = (np.bincount(buckets[toxic[rows] == y], minlength=crf.BUCKETS) for y in (False, True))
        cue = ((bad + 0.1) / n[1] > LIFT * (clean + 0.5) / n[0]) & (bad >= max(2, LEAST_SHARE * n[1]))
        cue[0] = False
        gold |= cue[words.features[:, k]]
    return gold & toxic[words.rows]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 700) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``: 0 or 1), about ``per_label`` of each."""
    sample = labelled_sample(docs, "toxic", per_label, labels)
    toxic = np.array(sample["label"].to_pylist(), np.int64) > 0
    words = crf.read_words(*text_bytes(sample["text"].combine_chunks()))
    gold = _word_labels(words, toxic).astype(np.int64) if len(toxic) else np.zeros(0, np.int64)
    tagger = crf.train(words, gold, 2, rounds=25)
    curve = np.array([-4.0, 4.0, 2.0])
    if len(set(toxic)) == 2:
        x = _evidence(words, tagger.marginals(words)[:, 1], len(toxic))
        weight = np.where(toxic, len(toxic) / toxic.sum(), len(toxic) / (~toxic).sum()) / 2
        for _ in range(30):  # Newton's steps with a small penalty
            p = 1 / (1 + np.exp(-x @ curve))
            slope = x.T @ (weight * (toxic - p)) - 0.1 * curve
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return ToxicityModel(tagger, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` to every document, from its whole text alone.

    Spans are neighbouring words tagged as toxic, as (start, end) in
    characters.  A null or empty text has no span and the score of a text
    without any toxic word.
    """
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    fields = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))])

    def compute(column: pa.Array) -> list:
        data, offsets = text_bytes(column)
        words = crf.read_words(data, offsets)
        toxic = model.tagger.marginals(words)[:, 1]
        tagged = toxic > 0.5
        _, start, end, borders = crf.label_runs(words, tagged, data, offsets, tagged)
        return [model.score(words, toxic, len(column)), crf.span_lists(borders, start=start, end=end)]

    return add_text_columns(docs, compute, fields, keep)
