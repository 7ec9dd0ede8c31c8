"""Bounded, repeatable samples of labelled documents for fitting the text models on Spark's driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def chosen_rows(table: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of their ``doc_id``; rows without a label are left out."""
    table = table.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in table.groupBy(label).count().collect()}
    if not counts:
        return table.limit(0)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(_STEPS, per_label * _STEPS // n))))
    return table.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < share[F.col(label)])


def labelled_sample(docs: DataFrame, label: str, per_label: int, labels: DataFrame | None = None) -> pa.Table:
    """About ``per_label`` whole documents of each value of ``label``, chosen by a hash of their id.

    The label is a column of ``docs`` or, with ``doc_id``, of ``labels``; then
    only the chosen ids meet the documents.  Rows without a text or a label are
    left out.  Returns columns ``text`` and ``label``, in order of ``doc_id``.
    """
    if labels is None:
        sample = chosen_rows(docs.where("text is not null").select("doc_id", "text", label), label, per_label)
    else:
        chosen = F.broadcast(chosen_rows(labels.select("doc_id", label), label, per_label))  # about per_label ids of each label
        sample = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    return sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).select(["text", label]).rename_columns(["text", "label"])
