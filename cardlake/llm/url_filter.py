"""Filter of web addresses by site rules and mined token combinations.

Rules given by hand judge the addresses they fit.  Those judgements are the labels from which
frequent-pattern mining learns which combinations of address tokens are blocked or allowed.
Rules below the least support or confidence are pruned, as are longer ones that are no more
confident than a part of them.  An inverted index lists each rule under the rarest of its tokens, so an
address is compared only with the few rules that share an uncommon token with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.7
VERDICTS = ("allow", "block")

#: (verdict, host, path): fits the host and its subdomains where the path starts like the rule's.
SITE_RULES: tuple[tuple[str, str, str], ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def _site_rule(rules: Sequence[tuple[str, str, str]], value: int) -> Column:
    """The verdict (0) or the text (1) of the longest rule that fits ``host`` and ``path``, or NULL."""
    fitting = [F.when(((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p),
                      F.lit((verdict, h + p)[value]))
               for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _tokens(url: Column) -> Column:
    """Parts of an address that other addresses share: domain endings, site names, path words, ending, query names."""
    labels = F.split("host", r"\.")
    size = F.size(labels)
    words = F.filter(F.split("path", "/"), lambda w: w != "")
    names = F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("([^=&]+)="), F.lit(1))
    parts = F.concat(
        F.array(F.concat(F.lit("end:"), F.element_at(labels, -1)),
                F.when(size >= 2, F.concat(F.lit("site:"), F.array_join(F.slice(labels, F.greatest(size - 1, F.lit(1)), 2), "."))),
                F.when(size >= 3, F.concat(F.lit("sub:"), labels[0])),
                F.when(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})$", 1) != "",
                       F.concat(F.lit("type:"), F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})$", 1)))),
        F.transform(words, lambda w: F.concat(F.lit("path:"), F.lower(w))),
        F.transform(names, lambda n: F.concat(F.lit("query:"), F.lower(n))))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda t: t.isNotNull())))


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """``tokens, verdict, confidence, support`` mined from rows of ``tokens`` and ``verdict``."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), F.col("verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    found = (model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
             .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"),
                     "confidence", "support"))
    rules = store(found, "url-rules")
    # A rule goes when a part of its tokens already decides as surely; at least one token is shared then.
    parts = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"),
                         F.col("tokens")[0].alias("token"))
    longer = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
    needless = longer.join(parts, "token").where(
        (F.col("verdict") == F.col("same")) & (F.col("sure") >= F.col("confidence")) & (F.size("part") < F.size("tokens"))
        & (F.size(F.array_except("part", "tokens")) == 0)).select("tokens", "verdict")
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES, id_col: str = "page_id",
               url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict, mined``, one row per row of ``pages``.

    ``rule`` is the site rule that decided, else NULL.  ``mined`` holds the tokens of the mined rule
    that decided, else NULL.  Addresses that neither fits, such as NULL and those without ``://``,
    get the verdict ``otherwise``.  An empty table gives an empty result; further columns are ignored.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host(F.col(url_col)).alias("host"),
                          path(F.col(url_col)).alias("path"))
    judged = store(parsed.select("page_id", "host", "path", _site_rule(rules, 1).alias("rule"), _site_rule(rules, 0).alias("by_rule"),
                                 _tokens(F.col("url")).alias("tokens")), "url-tokens")
    mined = mine_rules(judged.where("by_rule IS NOT NULL").select("tokens", F.col("by_rule").alias("verdict")))
    open_sets = store(judged.where("by_rule IS NULL").select("tokens").distinct(), "url-token-sets")
    used = open_sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    # Rules with a token that no open address holds drop out of one of these joins or of the last one.
    index = (mined.select(F.explode("tokens").alias("token"), F.col("tokens").alias("needs"), "verdict", "confidence", "support").join(used, "token")
             .groupBy("needs", "verdict").agg(F.min(F.struct("uses", "token")).getField("token").alias("token"), F.first("confidence").alias("confidence"), F.first("support").alias("support")))
    decided = (open_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .where(F.size(F.array_except("needs", "tokens")) == 0).groupBy("tokens")
               .agg(F.max(F.struct("confidence", F.size("needs").alias("size"), "support", "verdict", "needs")).alias("best")))
    decided = store(decided, "url-verdicts")  # joined as a plain table, whose skewed partitions Spark can split
    return (judged.join(decided, "tokens", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", "best.verdict", F.lit(otherwise)).alias("verdict"),
        F.when(F.col("by_rule").isNull(), F.col("best.needs")).alias("mined")))
