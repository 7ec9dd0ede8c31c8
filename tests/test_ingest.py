"""Article, rating and catalogue lines, and reader registration rules."""

import datetime as dt

from feedrank.functions.text import java_string_hash
from feedrank.operators import users as U
from feedrank.sources import feeds as FD


def lines(spark, texts, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")


def test_article_lines(spark):
    # Made-up feed lines for the test, including deliberately malformed ones.
    df = lines(spark, [
        "id,category,timeline,origin,keywords,title,content",
        "1, tech ,2022/4/5 9:03,wire,a|b|,Title,Body",
        "2,tech,2022/04/05 09:03,wire,a,Title,one,two",
        "3,tech,2022/04/05 09:03,wire,a,Title,",
        "4,tech,soon,wire,a,Title,Body",
        "x5,tech,2022/04/05 09:03,wire,a,Title,Body",
        "6,tech,2022/04/05 09:03:00,wire,a,Title,Body",
        "",
        "7,tech,2022-02-30 09:03,wire,a,Title,Body\r",
    ])
    parsed = FD.parse_article_lines(df)
    reasons = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert reasons == {1: "header", 2: None, 3: None, 4: "content", 5: "time", 6: "id", 7: "time",
                       8: "fields", 9: "time"}
    rows = {r["item_id"]: r for r in FD.accepted_articles(parsed).collect()}
    assert rows[1]["category"] == "tech" and rows[1]["keywords"] == ["a", "b"]
    assert rows[1]["ts"] == dt.datetime(2022, 4, 5, 9, 3) and rows[1]["timeline"] == "2022-04-05 09:03"
    assert rows[2]["content"] == "one,two"
    cut = {r["item_id"]: r["content"] for r in FD.accepted_articles(FD.parse_article_lines(df, True)).collect()}
    assert cut[2] == "one"


def test_later_line_wins(spark):
    df = lines(spark, ["1,a,2022/4/5 9:03,o,k,T,first", "1,b,2022/4/5 9:03,o,k,T,second"])
    assert [r["content"] for r in FD.accepted_articles(FD.parse_article_lines(df)).collect()] == ["second"]


def test_rating_lines(spark):
    # Made-up rating lines for the test, including deliberately malformed ones.
    df = lines(spark, ["userId,newsId,score,timestamp", " 1 , 2 , 4.5 , 1700000000 ", "1,2,4.5,1700000000000",
                       "1,2,NaN,1700000000", "1,2,4.5", "", "-3,2,1,1700000000"])
    ok = [(r["user_id"], r["item_id"], r["score"]) for r in FD.accepted_ratings(FD.parse_rating_lines(df)).collect()]
    assert ok == [(1, 2, 4.5), (-3, 2, 1.0)]


def test_java_string_hash(spark):
    df = spark.createDataFrame([("admin",), ("新闻",), ("polygenelubricants",), ("Aa",), ("BB",)], "s string")
    got = [r[0] for r in df.select(java_string_hash(df.s)).collect()]
    assert got == [92668751, 845387, -2147483648, 2112, 2112]


def test_registration(spark):
    # Made-up accounts and sign-up names for the test.
    readers = spark.createDataFrame([(92668751, "admin", 30, False, dt.datetime(2020, 1, 1), ["x"])],
                                    "user_id long, username string, age int, first boolean, ts timestamp, "
                                    "pref_genres array<string>")
    signups = spark.createDataFrame(
        [(1, "Aa", dt.datetime(2024, 1, 1)), (2, "BB", dt.datetime(2024, 1, 2)), (3, "admin", dt.datetime(2024, 1, 3)),
         (4, "", dt.datetime(2024, 1, 4)), (5, None, dt.datetime(2024, 1, 5)), (6, "Aa", dt.datetime(2024, 1, 6)),
         (7, "new", dt.datetime(2024, 1, 7))], "request_id long, username string, ts timestamp")
    decisions = {r["request_id"]: r["reason"] for r in U.registration_decisions(readers, signups).collect()}
    assert [k for k, v in sorted(decisions.items()) if v is None] == [1, 7]
    out = U.add_users(readers, U.registration_decisions(readers, signups)).collect()
    added = {r["username"]: r for r in out if r["username"] != "admin"}
    assert set(added) == {"Aa", "new"} and added["Aa"]["user_id"] == 2112 and added["Aa"]["age"] == 18
    assert added["Aa"]["first"] is True and added["Aa"]["pref_genres"] == []


def test_reading_text_files(spark, scratch_dir):
    # Made-up article file for the test.
    import os
    os.makedirs(f"{scratch_dir}/articles")
    with open(f"{scratch_dir}/articles/a.csv", "w") as f:
        f.write("id,category,timeline,origin,keywords,title,content\n1,tech,2022/4/5 9:03,o,k1|k2,T,body, more\nbad\n")
    articles, rejects = FD.read_articles(spark, f"{scratch_dir}/articles")
    assert [(r["item_id"], r["content"]) for r in articles.collect()] == [(1, "body, more")]
    assert sorted((r["line_no"], r["reason"]) for r in rejects.collect()) == [(1, "header"), (3, "fields")]
