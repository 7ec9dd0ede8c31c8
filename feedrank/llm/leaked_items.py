"""Benchmark items inside documents, also when their numbers, names or units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.llm.graphs import sized
from feedrank.session import materialize

WINDOW = 8
#: Literal words that a benchmark window needs, so that tables of numbers or names match nothing.
LEAST_LITERALS = 4
#: An item has leaked if half of its windows are found, or this many.
LEAST_SHARE, ENOUGH_WINDOWS = 0.5, 12
#: Share of the item's numbers, names and units that must each have one counterpart in the document.
LEAST_CONSISTENT = 0.7
#: Words that count as units of measurement.
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "kmh", "mph", "ft", "lb", "lbs", "oz",
         "inch", "inches", "feet", "miles", "meters", "metres", "kilometers", "kilometres", "grams", "kilograms", "liters",
         "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent"]


def _words(text: Column) -> Column:
    """Runs of letters and digits."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _slot(word: Column) -> Column:
    """The typed placeholder of a number, unit or capitalised word, else the word itself."""
    first = F.substring(word, 1, 1)
    return (F.when(first.between("0", "9"), "<number>").when(word.isin(UNITS), "<unit>")
            .when(first != F.lower(first), "<name>").otherwise(word))


def _windows(keys: Column) -> Column:
    """Hashes of all windows of ``WINDOW`` words; none if there are fewer words.  ``keys`` must be a plain column."""
    places = F.when(F.size(keys) >= WINDOW, F.sequence(F.lit(1), F.size(keys) - (WINDOW - 1)))
    return F.transform(places, lambda i: F.xxhash64(F.slice(keys, i, WINDOW)))


def _each_window(texts: DataFrame, at: str, *keep: str) -> DataFrame:
    """A row for each of the one or two hashes of each window of ``words``, with its place.

    One is that of the template words.  The other is that of the words in lower
    case, of which only numbers and units are replaced, so that texts in other
    capitals match as well.
    """
    both = F.arrays_zip(_windows(F.col("keys")).alias("template"), _windows(F.col("lower_keys")).alias("lower"))
    return (texts.withColumns({"keys": F.transform("words", lambda w: F.xxhash64(_slot(w))),
                               "lower_keys": F.transform("words", lambda w: F.xxhash64(_slot(F.lower(w))))})
            .select(*keep, F.posexplode(both).alias(at, "both"))
            .select(*keep, at, "both", F.explode(F.when(F.col("both.template") == F.col("both.lower"), F.array("both.lower"))
                                                 .otherwise(F.array("both.template", "both.lower"))).alias("window")))


def _occurrences(at: Column, item_at: Column, n_words: Column) -> Column:
    """Names of the groups of matches to which a match belongs.

    The windows of one occurrence lie at one distance from those of the item,
    or at nearly one if words were added or left out.  Distances within half an
    item's length share one of two overlapping ranges.  The last group has all
    matches in the document, for items that are spread over it.
    """
    apart, half = at - item_at, F.ceil(n_words / 2)
    near = lambda shift: F.floor((apart + shift) / (2 * half)).cast("long")
    groups = [apart.cast("long"), near(F.lit(0)), near(half), F.lit(0).cast("long")]
    return F.array(*(F.struct(F.lit(k).alias("kind"), g.alias("range")) for k, g in enumerate(groups)))


def find_leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find items of ``benchmark`` (item_id, text) in documents (doc_id, text).

    Numbers, units and capitalised words are replaced by typed placeholders on
    both sides, and windows of eight such template words are joined by hash;
    windows that are equal but for capitals, numbers and units match as well.
    Each occurrence of an item in a document is judged by itself.  It counts if
    enough of the item's windows occur there and the item's numbers, names and
    units map to the document's one by one.
    Returns one row for each pair, for the most complete occurrence: ``doc_id``,
    ``item_id``, ``n_windows`` found, ``coverage`` of the item's windows,
    ``consistency`` of the placeholders and ``verbatim`` (all of them unchanged
    but for capitals).  Null and empty texts, items of fewer than eight words,
    and documents without an id match nothing.
    """
    literals = f"size(filter(slice(words, item_at + 1, {WINDOW}), w -> {{}} and not (w rlike '^[0-9]')))"
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).dropDuplicates()
    items = materialize(
        _each_window(items, "item_at", "item_id", "words")
        .withColumn("template", F.expr(literals.format("w = lower(w)")) >= LEAST_LITERALS)
        .where(F.col("template") | ((F.col("window") == F.col("both.lower")) & (F.expr(literals.format("true")) >= LEAST_LITERALS)))
        .drop("both"), "benchmark_windows")
    # windows full of names are found in lower case only, so they do not count against the others
    count = lambda only=None: F.count_distinct("item_at" if only is None else F.when(F.col(only), F.col("item_at")))
    sizes = items.groupBy("item_id").agg(count().alias("of_windows"), count("template").alias("of_templates"),
                                         F.first("words").alias("item_words"))
    share = F.greatest(F.col("n_windows") / F.col("of_windows"), F.try_divide("n_templates", "of_templates"))
    enough = (share >= LEAST_SHARE) | (F.col("n_windows") >= ENOUGH_WINDOWS)
    counts = [count().alias("n_windows"), count("template").alias("n_templates")]

    found = (_each_window(docs.select("doc_id", _words(F.col("text")).alias("words")), "at", "doc_id")
             .join(sized(items.select("item_id", "item_at", "window", "template")), "window")
             .groupBy("doc_id", "item_id")
             .agg(F.collect_set(F.struct("at", "item_at", "template")).alias("places"), *counts))
    found = materialize(found.join(sized(sizes), "item_id").where(enough).select("doc_id", "item_id", "places"), "benchmark_matches")

    sizes = sized(sizes)
    found = (found.select("doc_id", "item_id", F.explode("places").alias("place")).select("doc_id", "item_id", "place.*")
             .join(sizes.select("item_id", F.size("item_words").alias("n_words")), "item_id")
             .withColumn("occurrence", F.explode(_occurrences(F.col("at"), F.col("item_at"), F.col("n_words"))))
             .groupBy("doc_id", "item_id", "occurrence").agg(F.collect_set(F.struct("at", "item_at")).alias("places"), *counts)
             .join(sizes, "item_id").where(enough).withColumn("coverage", share))

    texts = docs.join(sized(found.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = texts.select("doc_id", _words(F.col("text")).alias("doc_words"))
    pairs = F.flatten(F.transform("places", lambda p: F.transform(F.sequence(F.lit(1), F.lit(WINDOW)), lambda k: F.struct(
        F.get("item_words", p["item_at"] + k - 1).alias("item"), F.get("doc_words", p["at"] + k - 1).alias("doc")))))
    slots = F.filter(F.array_distinct(pairs), lambda p: _slot(p["item"]) != p["item"])
    slots = F.array_distinct(F.transform(slots, lambda p: F.struct(F.lower(p["item"]).alias("item"), F.lower(p["doc"]).alias("doc"))))
    consistency = F.when(F.size("slots") == 0, 1.0).otherwise(F.size(F.array_distinct("slots.item")) / F.size("slots"))
    best = F.struct("n_windows", "verbatim", "consistency", "coverage")
    return (found.join(texts, "doc_id").withColumn("slots", slots)
            .withColumns({"consistency": consistency, "verbatim": ~F.exists("slots", lambda p: p["item"] != p["doc"])})
            .where(F.col("consistency") >= LEAST_CONSISTENT)
            .groupBy("doc_id", "item_id").agg(F.max(best).alias("best"))
            .select("doc_id", "item_id", "best.n_windows", "best.coverage", "best.consistency", "best.verbatim"))
