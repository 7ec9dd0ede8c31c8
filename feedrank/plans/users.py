"""Reader account jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import users as U
from feedrank.session import fresh_folder, materialize
from feedrank.sources import sinks
from feedrank.sources.tables import table


def lookup_users(spark: SparkSession, tables_dir: str, by: str = "name",
                 keys: DataFrame | None = None) -> DataFrame:
    """Readers matching ``keys``: usernames (by default those of the sign-ups) or, with ``by="id"``, user_ids."""
    if keys is None:
        if by != "name":
            raise ValueError("looking up readers by id needs a table of user_id keys")
        keys = table(spark, tables_dir, "signups").select("username")
    return U.lookup_users(table(spark, tables_dir, "readers"), keys, by)


def add_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register sign-ups; writes the new reader table and the rejected requests."""
    out_dir = fresh_folder(spark, "add_users")
    readers = table(spark, tables_dir, "readers")
    decisions = materialize(U.registration_decisions(readers, table(spark, tables_dir, "signups")), "signup_decisions")
    sinks.overwrite_table(decisions.filter(F.col("reason").isNotNull()), f"{out_dir}/rejected_signups")
    return spark.read.parquet(sinks.overwrite_table(U.add_users(readers, decisions), f"{out_dir}/readers"))


def update_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the latest profile change of each existing reader."""
    return U.update_preferences(table(spark, tables_dir, "readers"), table(spark, tables_dir, "preference_changes"))


# Expected-result SQL (DuckDB dialect) for tests.

LOOKUP_USERS_SQL = """
SELECT * FROM readers WHERE username IN (SELECT username FROM signups WHERE username IS NOT NULL)
"""

UPDATE_PREFERENCES_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, change_id DESC) AS pos
           FROM preference_changes)
SELECT r.user_id, r.username, r.age, coalesce(c.first, r.first) AS first, r.ts,
       CASE WHEN c.pref_genres IS NOT NULL THEN c.pref_genres ELSE r.pref_genres END AS pref_genres
FROM readers r LEFT JOIN (SELECT * FROM c WHERE pos = 1) c USING (user_id)
"""

# Java String.hashCode over UTF-16 units (supplementary characters as surrogate pairs), as a signed int.
_JAVA_HASH_SQL = """
CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END
""".format(h="""list_reduce(list_prepend(0::BIGINT, flatten(list_transform(string_split(username, ''), lambda c:
    CASE WHEN unicode(c) > 65535 THEN [55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) - 65536) % 1024]
         ELSE [unicode(c)] END))), lambda h, u: (h * 31 + u) % 4294967296)""")

ADD_USERS_SQL = f"""
WITH r AS (SELECT *, {_JAVA_HASH_SQL} AS new_id FROM signups WHERE username IS NOT NULL AND username <> ''),
c AS (SELECT * FROM r WHERE username NOT IN (SELECT username FROM readers)
                        AND new_id NOT IN (SELECT user_id FROM readers)),
a AS (SELECT *, row_number() OVER (PARTITION BY new_id ORDER BY ts, request_id) AS pos FROM c)
SELECT user_id, username, age, first, ts, pref_genres FROM readers
UNION ALL
SELECT new_id, username, 18, true, ts, []::VARCHAR[] FROM a WHERE pos = 1
"""
