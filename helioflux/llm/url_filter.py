"""Judge URLs by short lists of rules and by token combinations learnt from labelled URLs.

A URL becomes a set of tokens: host labels and their parts, path segments
and query names.  FP-growth finds the combinations that go with blocked
URLs.  Those with enough support and confidence become rules, unless a part of
the combination does as well.  Each rule is indexed under its rarest token,
and a URL meets only the rules of its own tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import prepare, stored

#: (verdict, host, path): fits the host and its subdomains if the URL's path starts with the path.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MIN_CONFIDENCE, MIN_URLS = 0.8, 10
BLOCKED = "=blocked"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL, marked by where they stand; numbers are left out."""
    def parts(text: Column, pattern: str, mark: str) -> Column:
        return F.transform(F.filter(F.split(text, pattern), lambda t: t.rlike("[^0-9]")),
                           lambda t: F.concat(F.lit(mark), t))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    hyphened = F.array_join(F.filter(F.split(host_of(url), r"\."), lambda t: t.contains("-")), "-")
    return F.array_distinct(F.concat(parts(host_of(url), r"\.", "host:"), parts(hyphened, "-", "word:"),
                                     parts(path_of(url), "/", "path:"),
                                     parts(F.regexp_replace(query, "=[^&]*", ""), "&", "query:")))


def learn_combinations(labelled: DataFrame, min_confidence: float = MIN_CONFIDENCE,
                       min_urls: int = MIN_URLS) -> DataFrame:
    """Token combinations that mark blocked URLs: tokens, anchor (the rarest token), confidence, urls.

    ``labelled`` has ``url`` and boolean ``blocked``; rows with a null in
    either are left out.  A combination needs ``min_urls`` blocked URLs, however
    many others there are.  No labels give no combinations.
    """
    urls = labelled.filter("url is not null and blocked is not null")
    items = urls.select(url_tokens(F.col("url")).alias("tokens"), "blocked").select(F.when(
        F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    items = stored(items.filter(F.size("items") > 0), "url-items")
    none = items.sparkSession.createDataFrame([], "tokens array<string>, anchor string, confidence double, urls double")
    total = items.count()
    if not total:
        return none
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_urls - 0.5) / total),
                     minConfidence=min_confidence).fit(items)
    found = model.associationRules.filter(F.array_contains("consequent", BLOCKED)).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", (F.col("support") * total).alias("urls"))
    found = stored(found, "url-rules")
    # a longer combination stays only if it is surer than each one that it contains
    shorter = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    subsets = found.withColumn("left_out", F.explode("tokens")).withColumn("part", F.array_except(
        "tokens", F.array("left_out"))).join(shorter, "part").filter("part_confidence >= confidence")
    found = found.join(subsets.select("tokens").distinct(), "tokens", "left_anti")
    counts = items.select(F.explode("items").alias("token")).groupBy("token").count()
    anchor = found.select("tokens", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens").agg(
        F.min_by("token", F.struct("count", "token")).alias("anchor"))
    return found.join(anchor, "tokens").select(none.columns)


def judge_urls(urls: DataFrame, combinations: DataFrame, host_rules: tuple = HOST_RULES) -> DataFrame:
    """One row per row of ``urls``: page_id, host, path, rule, verdict, blocked_by.

    The longest host rule that fits decides; ``rule`` names it.  Else the
    verdict is ``block`` if the URL has all tokens of a learnt combination,
    which ``blocked_by`` names, and ``allow`` if not.  A null URL or one
    without ``://`` has an empty host and path and is allowed.  Repeated rows
    get equal answers; other columns are ignored.
    """
    prepare(urls.sparkSession)
    rows = urls.select("page_id", F.col("url").cast("string").alias("url"))
    index = combinations.select("anchor", F.col("tokens").alias("needed"), "confidence")
    tokens = rows.select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    hits = tokens.withColumn("anchor", F.explode("tokens")).join(index, "anchor")
    hits = hits.filter(F.size(F.array_except("needed", "tokens")) == 0).groupBy("url").agg(
        F.max_by(F.array_join("needed", " "), F.struct("confidence", "needed")).alias("blocked_by"))
    judged = rows.join(hits, "url", "left").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule = verdict = None
    for decision, host, path in sorted(host_rules, key=lambda r: -len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, host + path) if rule is None else rule.when(fits, host + path)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    learnt = F.when(F.col("blocked_by").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", (F.lit(None).cast("string") if rule is None else rule).alias("rule"),
                         (learnt if verdict is None else F.coalesce(verdict, learnt)).alias("verdict"), "blocked_by")
