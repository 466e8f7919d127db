"""Judge urls by a list of rules and by mined combinations of their parts.

Which parts of a url tell bad pages apart is learned: FP-growth finds frequent sets of parts
among labelled urls, and those that nearly always go with the bad label become rules.  A rule
is looked up by one of its parts, so a url meets only the rules that can fit it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from obslake.llm.columns import set_aside

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BAD = "bad"


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?`` or ``#``; A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From after the host to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (like ``example.org/en/``) that fits: its host is the url's or
    a parent domain, and the url's path starts with its path."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def parts(url: Column) -> Column:
    """Domains, path segments and query parameters of a url, each once."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("host "), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    segments = F.transform(F.split(path_of(url), "/"), lambda s: F.concat(F.lit("path "), s))
    query = F.transform(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda s: F.concat(F.lit("query "), s))
    return F.array_distinct(F.filter(F.concat(domains, segments, query), lambda s: ~s.rlike("^(host|path|query) $")))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_rows: int = 20, min_confidence: float = 0.9) -> DataFrame:
    """Sets of url parts that go with ``bad``, from the columns ``url`` and ``bad``.

    A set counts if it occurs with the label in the share ``min_support`` of all labelled urls and
    in ``min_rows`` of them, and is bad with ``min_confidence``.  Rows without url or label are
    left out.  Returns ``when`` (the parts), ``confidence`` and ``support``.
    """
    rows = labelled.where("url IS NOT NULL AND bad IS NOT NULL")
    items = rows.select(F.concat(parts(F.col("url")), F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    n = items.count()
    if not n:
        return labelled.sparkSession.createDataFrame([], "when array<string>, confidence double, support double")
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, min_rows / n)), minConfidence=min_confidence).fit(items)
    return mined.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD))).select(F.col("antecedent").alias("when"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: dict[str, str], mined: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the listed rule that fits, else null) and
    ``verdict``: the rule's, else ``block`` if a mined rule fits, else ``allow``.

    A null url, or one without ``://``, has no host or path and is allowed.  Columns of those
    names are replaced.
    """
    pages, columns = set_aside(pages.drop("host", "path", "rule", "verdict"), "url")
    urls = pages.where("url IS NOT NULL").select("url").distinct().select("url", parts(F.col("url")).alias("_parts"))
    # A rule is looked up by its rarest part, so that no part that most urls have brings them all.
    each = urls.select("url", "_parts", F.explode("_parts").alias("_part"))
    named = mined.select("when", F.explode("when").alias("_part"))
    common = each.join(named.select("_part").distinct(), "_part").groupBy("_part").agg(F.count("*").alias("n"))
    index = named.join(common, "_part", "left").groupBy("when").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "_part")).alias("r")).select("when", "r._part")
    met = each.join(index, "_part")
    blocked = met.where(F.size(F.array_except("when", "_parts")) == 0).select("url").distinct().withColumn("_blocked", F.lit(True))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    out = pages.join(blocked, "url", "left").withColumns({"host": host, "path": path})
    out = out.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    listed = reduce(lambda c, r: c.when(F.col("rule") == r[0], r[1]), rules.items(), F.when(F.lit(False), ""))
    out = out.withColumn("verdict", F.coalesce(listed, F.when(F.col("_blocked"), "block").otherwise("allow")))
    return out.select(*columns, "host", "path", "rule", "verdict")
