"""Streams over the action log: rating messages, mark changes and running counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.operators.engagement import MARK_CODES, action_score
from feedrank.streaming.common import ARRIVAL, compactions, read_batches, run_until_idle, write_batch


def rating_message(user_id: str = "user_id", item_id: str = "item_id", score: str = "score", ts: str = "ts"):
    """``user|item|score|seconds``: score with one decimal, seconds = floor of the epoch time."""
    micros = F.unix_micros(ts)
    seconds = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    return F.concat_ws("|", F.col(user_id).cast("string"), F.col(item_id).cast("string"),
                       F.format_string("%.1f", F.col(score)), seconds.cast("string"))


def publish_stream(actions: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Turn each distinct rating-emitting action into one message (key event_id) in ``out_dir``.

    Copies of an event are removed with keyed state on event_id; the file sink
    commits each batch atomically through its log, so after a restart no
    message is lost or written twice.  A Kafka sink is the same writer with
    ``format("kafka")``.
    """
    emitting = (actions.filter(F.col("user_id").isNotNull()).dropDuplicates(["event_id"])
                .withColumn("score", action_score()).filter(F.col("score").isNotNull()))
    messages = emitting.select("event_id", rating_message().alias("value"))
    run_until_idle(messages.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


MARK_OUT = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("delta", T.IntegerType()), T.StructField("ts", T.TimestampType()),
])
MARK_KEY = ["user_id", "item_id", "kind"]
MARK_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("last", T.StructType([T.StructField("ts", T.TimestampType()),
                                        T.StructField("event_id", T.LongType()),
                                        T.StructField("is_set", T.BooleanType())])),
])
COUNTS = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("collects", T.LongType()),
])


def mark_events(actions: DataFrame) -> DataFrame:
    """Like / collect set and undo events of known readers, with ``kind`` and ``is_set``."""
    kind = F.lit(None).cast("string")
    is_set = F.lit(None).cast("boolean")
    for name, (set_code, undo_code) in MARK_CODES.items():
        kind = F.when(F.col("action").isin(set_code, undo_code), F.lit(name)).otherwise(kind)
        is_set = F.when(F.col("action") == set_code, True).when(F.col("action") == undo_code, False).otherwise(is_set)
    return (actions.filter(F.col("user_id").isNotNull()).withColumn("kind", kind).withColumn("is_set", is_set)
            .filter(F.col("kind").isNotNull()))


def read_mark_state(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """Per (reader, article, kind): the latest applied (ts, event_id, is_set).

    The state of a key is the maximum of (ts, event_id, is_set) over all its
    events: an event is applied only when it is later than every event seen
    before it, so an ignored event never raises the maximum.  That makes the
    state a mergeable aggregate: each batch writes its own maxima, and every
    so often a compaction folds them into a new folder.
    """
    deltas = read_batches(spark, f"{out_dir}/state", MARK_STATE)
    marks = compactions(spark, f"{out_dir}/state_compacted")
    if before_batch is not None:
        marks = [m for m in marks if m < before_batch]
        deltas = deltas.filter(F.col("batch_id") < before_batch)
    parts = deltas.drop("batch_id")
    if marks:
        upto = max(marks)
        parts = spark.read.schema(MARK_STATE).parquet(f"{out_dir}/state_compacted/upto={upto}").unionByName(
            deltas.filter(F.col("batch_id") > upto).drop("batch_id"))
    return parts.groupBy(*MARK_KEY).agg(F.max("last").alias("last"))


def mark_changes_in_batch(events: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, new state maxima) of one batch of mark events given the prior state.

    In arrival order per key, an event is applied when its (ts, event_id) is
    above both the prior state and every earlier event of the batch; an
    applied event is a change when its ``is_set`` differs from the previous
    applied one (or from the prior state).  Window functions over the batch,
    no per-key Python.
    """
    at = F.struct("ts", "event_id")
    prior = state.select(*MARK_KEY, F.struct(F.col("last.ts").alias("ts"), F.col("last.event_id").alias("event_id"))
                         .alias("_prior_at"), F.col("last.is_set").alias("_prior_set"))
    x = events.join(prior, MARK_KEY, "left")
    arrival = Window.partitionBy(*MARK_KEY).orderBy(*ARRIVAL)
    x = x.withColumn("_earlier", F.max(at).over(arrival.rowsBetween(Window.unboundedPreceding, -1)))
    bound = F.greatest(F.col("_prior_at"), F.col("_earlier"))
    applied = x.filter(bound.isNull() | (at > bound))
    before = F.coalesce(F.lag("is_set").over(arrival), F.col("_prior_set"), F.lit(False))
    changes = (applied.withColumn("_before", before).filter(F.col("is_set") != F.col("_before"))
               .select("event_id", "user_id", "item_id", "kind",
                       F.when(F.col("is_set"), 1).otherwise(-1).cast("int").alias("delta"), "ts"))
    maxima = events.groupBy(*MARK_KEY).agg(F.max(F.struct("ts", "event_id", "is_set")).alias("last"))
    return changes, maxima


def _mark_step(spark: SparkSession, events: DataFrame, out_dir: str, batch_id: int,
               compact_every: int) -> DataFrame:
    """Apply one batch: write its changes and state maxima; returns the changes as written."""
    keys = events.select(*MARK_KEY).distinct()
    state = read_mark_state(spark, out_dir, before_batch=batch_id).join(keys, MARK_KEY, "left_semi")
    changes, maxima = mark_changes_in_batch(events, state)
    write_batch(changes, f"{out_dir}/marks", batch_id)
    write_batch(maxima, f"{out_dir}/state", batch_id)
    if (batch_id + 1) % compact_every == 0:
        (read_mark_state(spark, out_dir, before_batch=batch_id + 1).write.mode("overwrite")
         .parquet(f"{out_dir}/state_compacted/upto={batch_id}"))
    return spark.read.schema(MARK_OUT).parquet(f"{out_dir}/marks/batch_id={batch_id}")


def marks_stream(actions: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                 compact_every: int = 50) -> None:
    """Write +1 / -1 per effective like or collect change of an action stream to ``out_dir/marks``.

    Each micro-batch reads the state of only the keys it touches, and replays
    of a batch read the state as it was before that batch, so a retried batch
    writes the same changes again.
    """
    spark = actions.sparkSession
    events = mark_events(actions).select("event_id", *MARK_KEY, "is_set", "ts", *ARRIVAL)

    def step(batch: DataFrame, batch_id: int) -> None:
        _mark_step(spark, batch, out_dir, batch_id, compact_every)

    run_until_idle(events.writeStream.foreachBatch(step), checkpoint, trigger)


def read_marks(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/marks", MARK_OUT).drop("batch_id")


def counters_stream(actions: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                    compact_every: int = 50) -> None:
    """Running views, likes and collects per article from an action stream.

    Copies of an event are dropped with keyed state on event_id.  Each batch
    runs the mark step (its own state and changes under ``out_dir``) and then
    writes, to a separate counts table, per-article increments: view events
    (anonymous included), the batch's like and collect changes, and zero rows
    for articles with mark events, so every article with activity has a row.
    Increments add up, so the current counters are a sum over the table; every
    ``compact_every`` batches the totals so far are stored, and later sums begin
    there.
    """
    spark = actions.sparkSession
    events = actions.dropDuplicates(["event_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            marks = mark_events(batch).select("event_id", *MARK_KEY, "is_set", "ts", *ARRIVAL)
            changes = _mark_step(spark, marks, out_dir, batch_id, compact_every)
            zero = F.lit(0).cast("bigint")
            views = batch.filter(F.col("action") == "view").select(
                "item_id", F.lit(1).cast("bigint").alias("views"), zero.alias("likes"), zero.alias("collects"))
            touched = marks.select("item_id", zero.alias("views"), zero.alias("likes"), zero.alias("collects"))
            deltas = changes.select(
                "item_id", zero.alias("views"),
                F.when(F.col("kind") == "like", F.col("delta")).otherwise(0).cast("bigint").alias("likes"),
                F.when(F.col("kind") == "collect", F.col("delta")).otherwise(0).cast("bigint").alias("collects"))
            counts = views.unionByName(touched).unionByName(deltas).groupBy("item_id").agg(
                *[F.sum(c).alias(c) for c in ("views", "likes", "collects")])
            write_batch(counts, f"{out_dir}/counts", batch_id)
            if (batch_id + 1) % compact_every == 0:
                read_counters(spark, out_dir, batch_id).write.mode("overwrite").parquet(f"{out_dir}/totals/upto={batch_id}")
        finally:
            batch.unpersist()

    run_until_idle(events.writeStream.foreachBatch(step), checkpoint, trigger)


def read_counters(spark: SparkSession, out_dir: str, through_batch: int | None = None) -> DataFrame:
    """Current counters per article: the latest stored totals and the increments of later batches.

    With ``through_batch``, the counters as that batch leaves them.
    """
    counts, marks = read_batches(spark, f"{out_dir}/counts", COUNTS), compactions(spark, f"{out_dir}/totals")
    if through_batch is not None:
        counts, marks = counts.where(F.col("batch_id") <= through_batch), [m for m in marks if m < through_batch]
    if marks:
        totals = spark.read.schema(COUNTS).parquet(f"{out_dir}/totals/upto={max(marks)}")
        counts = totals.unionByName(counts.where(F.col("batch_id") > max(marks)).drop("batch_id"))
    return counts.groupBy("item_id").agg(*[F.sum(c).alias(c) for c in ("views", "likes", "collects")])
