"""URL filters: explicit rules first, then the labelled purity of a host's path templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Path segments with more different siblings than this are variable.
MAX_SIBLINGS = 50
#: Labelled urls that a parent's rate counts for, standard errors within which branches are merged, and the
#: smoothed share of blocked urls from which a template is rejected.
PRIOR, SIMILAR, REJECT = 5.0, 2.0, 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    parts = [F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path start, such as ``example.org/es/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, start = rule.split("/", 1)
        fits = ((host == at) | host.endswith("." + at)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _template(path: Column) -> Column:
    """Path segments, with digits as ``#`` and long random-looking names as ``@``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("^(?=.*[0-9])[0-9a-fA-F-]{16,}$"), "@")
                       .otherwise(F.regexp_replace(s, "[0-9]+", "#")))


def judge_templates(urls: DataFrame) -> DataFrame:
    """Learn for every (host, template) whether to reject it, from urls with ``host``, ``template`` and ``label``.

    ``label`` is 1 for blocked, 0 for allowed and null for unknown.  Segments
    with many siblings become wildcards.  Branches of a parent whose share of
    blocked urls does not differ clearly from that of the parent are merged
    with it.  All shares are smoothed towards the level above.
    """
    leaves = (urls.groupBy("host", "template")
              .agg(F.count("label").alias("known"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked")))
    steps = (leaves.select("host", "template", F.posexplode_outer("template").alias("depth", "segment"))
             .withColumn("parent", F.array_join(F.expr("slice(template, 1, coalesce(depth, 0))"), "/")))
    wide = (steps.groupBy("host", "parent").agg(F.approx_count_distinct("segment").alias("siblings"))
            .where(F.col("siblings") > MAX_SIBLINGS).select("host", "parent", F.lit(True).alias("wide")))
    general = (steps.join(wide, ["host", "parent"], "left")
               .withColumn("segment", F.when(F.col("wide"), "*").otherwise(F.col("segment")))
               .groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("depth", "segment"))).alias("steps"))
               .select("host", "template", F.col("steps.segment").alias("general")))
    leaves = (leaves.join(general, ["host", "template"])
              .withColumn("branch", F.array_join("general", "/"))
              .withColumn("parent", F.expr("array_join(slice(general, 1, greatest(size(general) - 1, 0)), '/')")))

    def share(level: DataFrame, keys: list[str], name: str, above: str) -> DataFrame:
        """Smoothed share of blocked urls by ``keys``; branches like the level above take its share."""
        known, blocked = F.sum("known"), F.sum("blocked")
        sums = level.groupBy(*keys, above).agg(known.alias("n"), blocked.alias("b"))
        up = F.col(above)
        own = (F.col("b") + PRIOR * up) / (F.col("n") + PRIOR)
        error = F.sqrt((up * (1 - up) + 0.01) / F.greatest(F.col("n"), F.lit(1)))
        alike = F.abs(F.col("b") - F.col("n") * up) <= SIMILAR * error * F.col("n")
        return level.join(sums.select(*keys, F.when(alike, up).otherwise(own).alias(name)), keys)

    total = leaves.agg((F.sum("blocked") / F.sum("known")).alias("all"))  # a single row
    level = leaves.crossJoin(F.broadcast(total)).withColumn("all", F.coalesce("all", F.lit(0.0)))
    level = share(level, ["host"], "by_host", "all")
    level = share(level, ["host", "parent"], "by_parent", "by_host")
    level = share(level, ["host", "parent", "branch"], "purity", "by_parent")
    return level.select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``purity`` and ``verdict`` to pages with a ``url``.

    ``rules`` maps a rule to ``allow`` or ``block``; the longest that fits
    decides.  The urls that rules decide are the labelled examples from which
    the templates of all other urls are judged: ``block`` if their smoothed
    share of blocked examples is at least ``REJECT``, else ``allow``.  A null
    url has an empty host and path.  Input columns with those names are
    replaced.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("rule", "purity", "verdict", "template").withColumns({"host": host, "path": path})
    verdicts = F.create_map(*(F.lit(x) for item in rules.items() for x in item))
    pages = (pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("template", _template(F.col("path"))))
    label = (verdicts[F.col("rule")] == "block").cast("int")
    learned = judge_templates(pages.select("host", "template", label.alias("label")))
    learned_verdict = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return (pages.join(learned, ["host", "template"], "left")
            .withColumn("verdict", F.coalesce(verdicts[F.col("rule")], learned_verdict)).drop("template"))
