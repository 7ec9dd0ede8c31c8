"""Exports and account lookups on small made-up tables."""

import json

from feedrank.operators import users


def test_readers_are_found_by_id(spark):
    readers = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "user_id long, username string")
    keys = spark.createDataFrame([(2,), (2,), (None,), (7,)], "user_id long")
    assert sorted(r["username"] for r in users.lookup_users(readers, keys, by="id").collect()) == ["b", "c"]
