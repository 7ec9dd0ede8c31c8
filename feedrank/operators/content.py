"""Content features: categories, keyword tokens, term frequencies and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.functions.text import keyword_token_array, split_nonempty
from feedrank.operators.ranking import top_k_per_key
from feedrank.operators.similarity import TermGraph, rare_terms_first, sparse_cosine_join, unit_postings

# Hash buckets of the content recommender's term vectors.
NUM_FEATURES = 800


def categories(articles: DataFrame) -> DataFrame:
    """Distinct space-separated category names; exact, case-sensitive."""
    return (articles.select(F.explode(split_nonempty(F.col("category"), " ")).alias("category"))
            .distinct())


def keyword_tokens(articles: DataFrame) -> DataFrame:
    """(item_id, pos, token) for each lower-cased keyword token, in order."""
    return articles.select("item_id", F.posexplode(keyword_token_array(F.col("keywords"))).alias("pos", "token"))


def term_bucket(token, num_features: int):
    """Non-negative remainder of Spark's Murmur3 (x86, 32-bit, seed 42) hash of the token's UTF-8 bytes."""
    return F.pmod(F.hash(token), F.lit(num_features))


def term_frequencies(articles: DataFrame, num_features: int | None = None) -> DataFrame:
    """Token count per (item_id, term); terms are exact tokens or decimal bucket numbers.

    Tokens are hash-partitioned by article, so the count and the norms later
    computed per article need no further shuffle.
    """
    tokens = articles.select("item_id", F.explode(keyword_token_array(F.col("keywords"))).alias("token"))
    term = F.col("token") if num_features is None else term_bucket(F.col("token"), num_features).cast("string")
    return tokens.groupBy("item_id", term.alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def tfidf(articles: DataFrame, num_features: int | None = None) -> DataFrame:
    """(item_id, term, tf, df, weight) with weight = tf ln((N + 1) / (df + 1)).

    N counts every article, with or without tokens; it is one scalar, read
    from the Parquet footers when ``articles`` is a plain scan.  Document
    frequencies are a per-term aggregate joined back; AQE broadcasts the
    vocabulary when it is small and splits a very common term otherwise.
    """
    n_docs = articles.count()
    tf = term_frequencies(articles, num_features)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (tf.join(df, "term")
            .select("item_id", "term", "tf", "df",
                    (F.col("tf") * F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))).alias("weight")))


def top_keywords(postings: DataFrame, k: int = 1) -> DataFrame:
    """The k highest-weight terms per article, ties by term in code-point order."""
    return top_k_per_key(postings, ["item_id"], [F.col("weight").desc(), F.col("term").asc()], k).select(
        "item_id", "rank", "term", "weight")


def content_neighbours(articles: DataFrame, num_features: int | None = NUM_FEATURES,
                       min_score: float = 0.4, top_k: int | None = None, ranked: bool = True) -> DataFrame:
    """Similar articles by cosine of keyword TF-IDF vectors (hashed, or exact with ``None``)."""
    postings = tfidf(articles, num_features).select("item_id", "term", "weight")
    return sparse_cosine_join(postings, min_score=min_score, top_k=top_k, ranked=ranked)


def content_graph(articles: DataFrame, num_features: int | None = NUM_FEATURES, min_score: float = 0.4) -> TermGraph:
    """The edges of :func:`content_neighbours`, computed only where they are looked up."""
    postings = tfidf(articles, num_features).select("item_id", "term", "weight")
    return TermGraph(rare_terms_first(unit_postings(postings)), min_score)
