"""Reader engagement: view statistics, active marks, implicit and explicit ratings, counters.

The action log is the largest table.  Everything keyed by reader and article
is computed on one hash partitioning by ``(user_id, item_id)``: copies of an
event share that key, so de-duplication, the mark windows and the view
aggregate all run without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores the server records for each action code; undo codes record nothing
# and any other code scores OTHER_ACTION_SCORE.
ACTION_SCORES = {"view": 5.0, "like": 15.0, "collect": 25.0}
UNDO_ACTIONS = ("unlike", "uncollect")
OTHER_ACTION_SCORE = 6.0

# Mark kinds and the action codes that set and undo them.
MARK_CODES = {"like": ("like", "unlike"), "collect": ("collect", "uncollect")}


def pair_events(actions: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Distinct events of known readers, hash-partitioned by (user_id, item_id).

    ``codes`` keeps these actions only; the filter reaches the table scan.
    """
    if codes:
        actions = actions.filter(F.col("action").isin(codes))
    return (actions.filter(F.col("user_id").isNotNull())
            .repartition("user_id", "item_id")
            .dropDuplicates(["user_id", "item_id", "event_id"]))


def distinct_events(actions: DataFrame) -> DataFrame:
    """One row per event_id (copies of an event are identical rows)."""
    return actions.dropDuplicates(["event_id"])


def view_stats(actions: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """First view, last view, span in ms and view count per (user_id, item_id)."""
    events = pair_events(actions, ["view"]) if events is None else events
    return (events.filter(F.col("action") == "view")
            .groupBy("user_id", "item_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n"))
            .select("user_id", "item_id", "first_ts", "last_ts",
                    (F.unix_millis("last_ts") - F.unix_millis("first_ts")).alias("span_ms"), "n"))


def boundary_views(actions: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """The earliest and latest view event per pair, by (ts, event_id).

    One aggregate with min / max of a (ts, event_id) struct replaces two
    ranking windows and their joins.
    """
    events = pair_events(actions, ["view"]) if events is None else events
    ends = (events.filter(F.col("action") == "view")
            .groupBy("user_id", "item_id")
            .agg(F.min(F.struct("ts", "event_id")).alias("first"),
                 F.max(F.struct("ts", "event_id")).alias("last")))
    both = ends.select("user_id", "item_id", F.explode(F.array(
        F.struct(F.lit("first").alias("which"), F.col("first").alias("e")),
        F.struct(F.lit("last").alias("which"), F.col("last").alias("e")))).alias("b"))
    return both.select("user_id", "item_id", F.col("b.which").alias("which"),
                       F.col("b.e.event_id").alias("event_id"), F.col("b.e.ts").alias("ts"))


def mark_events(events: DataFrame) -> DataFrame:
    """Set and undo events of every mark kind, with ``kind`` and ``is_set``."""
    kind = F.lit(None).cast("string")
    is_set = F.lit(None).cast("boolean")
    for name, (set_code, undo_code) in MARK_CODES.items():
        kind = F.when(F.col("action").isin(set_code, undo_code), F.lit(name)).otherwise(kind)
        is_set = F.when(F.col("action") == set_code, F.lit(True)).when(
            F.col("action") == undo_code, F.lit(False)).otherwise(is_set)
    return (events.withColumn("kind", kind).withColumn("is_set", is_set)
            .filter(F.col("kind").isNotNull()))


def active_marks(actions: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Current likes and collects per (user_id, item_id, kind) with the time the mark was set.

    Replaying a key's events in (ts, event_id) order, a repeated set and an
    undo while unset change nothing, so the final state is "set" exactly when
    some set follows the last undo, and the mark's time is the earliest such set.
    """
    events = pair_events(actions, [c for pair in MARK_CODES.values() for c in pair]) if events is None else events
    marks = mark_events(events).withColumn("_at", F.struct("ts", "event_id"))
    key = Window.partitionBy("user_id", "item_id", "kind")
    last_undo = F.max(F.when(~F.col("is_set"), F.col("_at"))).over(key)
    live = (marks.withColumn("_last_undo", last_undo)
            .filter(F.col("is_set") & (F.col("_last_undo").isNull() | (F.col("_at") > F.col("_last_undo")))))
    return live.groupBy("user_id", "item_id", "kind").agg(F.min("ts").alias("ts"))


def engagement_features(actions: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """View statistics of each viewed pair with its active like and collect times.

    One pass over the pair-partitioned events: a window per pair finds each
    kind's last undo, and one aggregate takes the view statistics and the
    earliest set after that undo.  No join, no second shuffle.
    """
    events = pair_events(actions) if events is None else events
    pair = Window.partitionBy("user_id", "item_id")
    x = events.select("user_id", "item_id", "action", "ts", F.struct("ts", "event_id").alias("_at"))
    for kind, (_, undo_code) in MARK_CODES.items():
        x = x.withColumn(f"_undo_{kind}", F.max(F.when(F.col("action") == undo_code, F.col("_at"))).over(pair))
    is_view = F.col("action") == "view"
    aggs = [F.min(F.when(is_view, F.col("ts"))).alias("first_ts"),
            F.max(F.when(is_view, F.col("ts"))).alias("last_ts"),
            F.count_if(is_view).alias("n")]
    for kind, (set_code, _) in MARK_CODES.items():
        undo = F.col(f"_undo_{kind}")
        live = (F.col("action") == set_code) & (undo.isNull() | (F.col("_at") > undo))
        aggs.append(F.min(F.when(live, F.col("ts"))).alias(f"{kind}_ts"))
    stats = x.groupBy("user_id", "item_id").agg(*aggs).filter(F.col("n") > 0)
    return stats.select("user_id", "item_id", "first_ts", "last_ts",
                        (F.unix_millis("last_ts") - F.unix_millis("first_ts")).alias("span_ms"),
                        "n", "like_ts", "collect_ts")


def _log2_16(x):
    return F.log2(x + F.lit(16.0))


def implicit_ratings(actions: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """One implicit rating per viewed (user_id, item_id).

    Times are epoch milliseconds, ``div`` is integer division, f(x) = log2(x + 16):
    view = 10 + (n > 1 ? f((span div 1000) div n) : 0); like = 1.1 f(|like - mid| / 1000);
    collect = 1.2 f(|collect - mid| / 1000), mid = first + span div 2; the score is
    rounded half-up to 4 places.  ``ts`` is the latest contributing event time.
    """
    f = engagement_features(actions, events)
    first_ms = F.unix_millis("first_ts")
    mid = first_ms + F.expr("span_ms div 2")
    view = F.lit(10.0) + F.when(F.col("n") > 1, _log2_16(F.expr("(span_ms div 1000) div n"))).otherwise(0.0)
    like = F.when(F.col("like_ts").isNotNull(),
                  F.lit(1.1) * _log2_16(F.abs(F.unix_millis("like_ts") - mid) / F.lit(1000.0))).otherwise(0.0)
    collect = F.when(F.col("collect_ts").isNotNull(),
                     F.lit(1.2) * _log2_16(F.abs(F.unix_millis("collect_ts") - mid) / F.lit(1000.0))).otherwise(0.0)
    return f.select("user_id", "item_id", F.round(view + like + collect, 4).alias("score"),
                    F.greatest("last_ts", "like_ts", "collect_ts").alias("ts"))


def action_score(action: str = "action"):
    """Score recorded for an action code, null for undo codes."""
    expr = F.when(F.col(action).isin(*UNDO_ACTIONS), F.lit(None).cast("double"))
    for code, score in ACTION_SCORES.items():
        expr = expr.when(F.col(action) == code, F.lit(score))
    return expr.otherwise(F.lit(OTHER_ACTION_SCORE))


def action_ratings(actions: DataFrame) -> DataFrame:
    """The explicit rating the server records for each action event of a known reader."""
    return (distinct_events(actions.filter(F.col("user_id").isNotNull()))
            .select("event_id", "user_id", "item_id", action_score().alias("score"), "ts")
            .filter(F.col("score").isNotNull()))


def item_counters(articles: DataFrame, actions: DataFrame) -> DataFrame:
    """Views, likes and collects of every article, counting only real state changes.

    Views count distinct view events, anonymous ones included.  Likes and
    collects count readers whose mark is currently set.  Both are aggregated
    with map-side partial counts, so a viral article does not skew a task.
    """
    views = (actions.filter(F.col("action") == "view")
             .groupBy("item_id").agg(F.count_distinct("event_id").alias("views")))
    marks = (active_marks(actions).groupBy("item_id")
             .agg(F.count_if(F.col("kind") == "like").alias("likes"),
                  F.count_if(F.col("kind") == "collect").alias("collects")))
    return (articles.select("item_id", "ts")
            .join(views, "item_id", "left").join(marks, "item_id", "left")
            .select("item_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("views", "likes", "collects")], "ts"))
