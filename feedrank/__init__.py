"""feedrank: recommendation and engagement analytics for a news store, on Spark.

From an article catalogue, a reader action log (views, likes, collects), stored
ratings and a rating message stream, feedrank derives implicit ratings,
popularity boards, similar-article lists (co-occurrence, keyword TF-IDF, latent
factors), ALS recommendations and real-time per-reader lists.  Every operator is
a ``DataFrame -> DataFrame`` function; ``feedrank.plans`` wires them into jobs
that read a folder of Parquet tables, and ``feedrank.streaming`` runs the
incremental versions with Structured Streaming.
"""

__version__ = "0.1.0"
