"""Language identification: a conditional random field labels every word, also where a text switches language."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedrank.llm import crf
from feedrank.llm.samples import labelled_sample
from feedrank.llm.text_arrays import add_text_columns, count_between, text_bytes

UNKNOWN = "und"
#: Training stretches are put together from pieces of this many words, so that language changes are seen.
PIECE = 16


@dataclass
class LanguageModel:
    """The languages, in label order, and the tagger that tells them apart."""

    languages: list[str]
    tagger: crf.Tagger


def fit_languages(docs: DataFrame, per_language: int = 120) -> LanguageModel:
    """Learn from documents with ``doc_id``, ``text`` and ``lang``.

    At most about ``per_language`` documents of each language are used.  The
    words of a document carry its language; pieces of different documents are
    joined in a fixed random order, which shows the model switches of language.
    """
    sample = labelled_sample(docs, "lang", per_language)
    languages = sorted(set(sample["label"].to_pylist()))
    words = crf.read_words(*text_bytes(sample["text"].combine_chunks()))
    gold = np.array([languages.index(x) for x in sample["label"].to_pylist()], np.int64)[words.rows]
    pieces = np.arange(0, len(gold), PIECE)
    order = np.random.default_rng(7).permutation(pieces)[:, None] + np.arange(PIECE)
    order = order[order < len(gold)]
    mixed = replace(words, features=words.features[order], rows=np.arange(len(order)) // crf.STRETCH)
    return LanguageModel(languages, crf.train(mixed, gold[order], len(languages), rounds=20))


def _has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def _predict(model: LanguageModel, column: pa.Array) -> list:
    data, offsets = text_bytes(column)
    if not model.languages:
        return [pa.array([UNKNOWN] * len(column)), np.zeros(len(column)), np.zeros(len(column))]
    words = crf.read_words(data, offsets)
    sizes = words.ends - words.starts
    shares = model.tagger.marginals(words) * sizes[:, None]
    sure = np.bincount(words.rows, shares.max(1), minlength=len(column)) / np.maximum(1, np.bincount(words.rows, sizes, minlength=len(column)))
    total = np.stack([np.bincount(words.rows, s, minlength=len(column)) for s in shares.T], 1)
    sums = total.sum(1)
    best = total.argmax(1)
    score = total[np.arange(len(best)), best] / np.maximum(sums, 1e-9)
    plain = count_between(((data | 32) >= 97) & ((data | 32) <= 122), offsets[:-1], offsets[1:])
    known = plain > 0
    for row in np.flatnonzero(~known & (sums > 0)):  # no ASCII letter: look for letters of other scripts
        known[row] = _has_letter(column[int(row)].as_py())
    names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
    return [pa.array(names, pa.string()), np.where(known, np.clip(score, 0, 1), 0.0), np.where(known, np.clip(sure, 0, 1), 0.0)]


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certainty`` to every document, from its whole text alone.

    The score is the mean probability of the language over the text's letters;
    the certainty is that of each word's own likeliest language, which is also
    high for a text in several known languages.  A text that is null or has no
    letter is ``und`` with both 0, as is every text when the model has seen no
    labelled document.
    """
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("certainty", T.DoubleType())])
    return add_text_columns(docs, lambda column: _predict(model, column), fields, keep)


def language_spans(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: stretches of words of one language, as (start, end, lang) in characters.

    A text without letters has no span.
    """
    item = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                         T.StructField("lang", T.StringType())])

    def compute(column: pa.Array) -> list:
        data, offsets = text_bytes(column)
        words = crf.read_words(data, offsets)
        labels = model.tagger.marginals(words).argmax(1) if model.languages else np.zeros(0, int)
        words = words if model.languages else replace(words, rows=words.rows[:0])
        first, start, end, borders = crf.label_runs(words, labels, data, offsets)
        names = np.array(model.languages, object)[labels[first]] if len(first) else []
        return [crf.span_lists(borders, start=start, end=end, lang=pa.array(names, pa.string()))]

    return add_text_columns(docs, compute, T.StructType([T.StructField("spans", T.ArrayType(item))]), keep)
