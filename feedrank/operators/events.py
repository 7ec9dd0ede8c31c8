"""The action log as an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedrank.sources.store import Store

LOG = "action_log"
EVENT_COLUMNS = ["event_id", "user_id", "item_id", "action", "ts"]


def append_actions(store: Store, batch: DataFrame, writer: str, number: int) -> DataFrame:
    """Append the new events of a batch to the stored table ``action_log`` and return the log.

    The first batch begins the log.  A retry of the same ``number`` by the same
    ``writer`` adds nothing, and events that earlier batches delivered are left
    out, so every event_id is stored once.
    """
    new = batch.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])
    if LOG in store.names():
        new = new.join(store.read(LOG).select("event_id"), "event_id", "left_anti").select(*EVENT_COLUMNS)
    store.append(LOG, new, writer, number)
    return store.read(LOG)
