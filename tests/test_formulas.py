"""Hand-worked cases for the scoring formulas and the rules on marks, boards and lists."""

import datetime as dt
import math

import pytest

from feedrank.operators import engagement as E
from feedrank.operators import ratings as R

BASE = dt.datetime(2024, 1, 1)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def actions(spark, rows):
    """rows: (user_id, item_id, action, seconds); event ids follow row order."""
    data = [(i + 1, u, it, a, at(s)) for i, (u, it, a, s) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id long, user_id long, item_id long, action string, ts timestamp")


@pytest.mark.parametrize("views,like,collect,score", [
    ([0], None, None, 10.0),
    ([0, 0], None, None, 14.0),
    ([0, 32], None, None, 15.0),
    ([0, 1, 5.999], None, None, 14.0875),
    ([0], 16, None, 15.5),
    ([0], None, 48, 17.2),
    ([0, 32], 32, 64, 27.7),
    ([0], 2_160_000, None, 33.1469),
])
def test_implicit_rating_cases(spark, views, like, collect, score):
    for user in (7, -2147483648):  # a negative id must not disturb the pair key
        rows = [(user, 1, "view", s) for s in views]
        if like is not None:
            rows.append((user, 1, "like", like))
        if collect is not None:
            rows.append((user, 1, "collect", collect))
        out = E.implicit_ratings(actions(spark, rows)).collect()
        assert len(out) == 1 and out[0]["user_id"] == user
        assert out[0]["score"] == pytest.approx(score, abs=1e-9)


def test_implicit_rating_needs_a_view(spark):
    assert E.implicit_ratings(actions(spark, [(1, 1, "like", 5)])).count() == 0


def test_repeated_event_rows_change_nothing(spark):
    rows = [(1, 1, "view", 0), (1, 1, "view", 32), (1, 1, "like", 32)]
    once = actions(spark, rows)
    twice = once.unionByName(once)
    assert sorted(E.implicit_ratings(once).collect()) == sorted(E.implicit_ratings(twice).collect())


@pytest.mark.parametrize("events,expected", [
    ([("like", 1), ("like", 2)], 1),
    ([("like", 1), ("unlike", 2)], None),
    ([("like", 1), ("unlike", 2), ("like", 3), ("like", 4)], 3),
    ([("unlike", 1)], None),
])
def test_active_marks(spark, events, expected):
    df = actions(spark, [(1, 1, a, s) for a, s in events])
    marks = E.active_marks(df).collect()
    counters = E.item_counters(spark.createDataFrame([(1, at(0))], "item_id long, ts timestamp"), df).collect()
    if expected is None:
        assert marks == [] and counters[0]["likes"] == 0
    else:
        assert [(m["kind"], m["ts"]) for m in marks] == [("like", at(expected))]
        assert counters[0]["likes"] == 1


def test_upsert_keeps_latest_score_and_first_time(spark):
    df = spark.createDataFrame([(1, 1, 5.0, at(1)), (1, 1, 15.0, at(2)), (1, 2, 3.0, dt.datetime(1970, 1, 1)),
                                (1, 2, 4.0, at(9))], "user_id long, item_id long, score double, ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = {r["item_id"]: (r["score"], r["ts"]) for r in R.upsert_ratings(df).collect()}
    assert out == {1: (15.0, at(1)), 2: (4.0, at(9))}
    assert sorted(R.upsert_ratings(R.upsert_ratings(df)).collect()) == sorted(R.upsert_ratings(df).collect())


def test_page_recs_slices_after_the_offset(spark):
    from feedrank.operators.ranking import flatten_recs, nest_recs, page_recs
    recs = spark.createDataFrame([(1, r, 10 + r, 1.0 / r) for r in range(1, 9)] + [(2, 1, 5, 0.5)],
                                 "item_id long, rank int, rec_id long, score double")
    keys = spark.createDataFrame([(1,), (1,), (3,)], "item_id long")
    got = sorted((r["item_id"], r["rank"]) for r in page_recs(recs, keys, offset=2, n=3).collect())
    assert got == [(1, 3), (1, 4), (1, 5)]
    nested = nest_recs(recs, keys=spark.createDataFrame([(1,), (2,), (4,)], "item_id long"))
    lists = {r["item_id"]: [x["rank"] for x in r["recs"]] for r in nested.collect()}
    assert lists == {1: list(range(1, 9)), 2: [1], 4: []}
    assert sorted(flatten_recs(nested).collect()) == sorted(recs.collect())
