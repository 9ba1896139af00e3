"""Judge urls by pattern rules, with each rule's regular expression run on few urls only.

Each rule names words that every url it fits must hold. The rule is filed under the word
that is rarest among the urls to be judged; a url's own words then fetch its candidate
rules, and only their expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.runtime import checked_broadcast, new_work_dir, write_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression on host and path, the words it needs, and what it decides.

    Of the rules that fit a url the one with the highest ``rank`` decides. ``name`` is
    reported; a general pattern has none.
    """

    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int = 0
    name: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """Rule for a host with its subdomains and the start of the path, such as ``example.org/es/``."""
    host, slash, path = site.partition("/")
    # a word that ends the rule may go on in the url, so it can't serve for look-up
    words = re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", (site + ("" if slash else "/")).translate(
        str.maketrans(_UPPER, _LOWER)))
    return UrlRule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words), verdict, len(site), site)


#: Sites to take or leave.
SITES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
         site_rule("allow", "com/fr/"), site_rule("block", "com/de/"))
#: Pages without running text, whatever the site: forms, feeds and shop baskets.
PAGES = (
    UrlRule(r"/wp-login\.php$", ("wp", "login", "php"), "block"),
    UrlRule(r"/xmlrpc\.php$", ("xmlrpc", "php"), "block"),
    UrlRule(r"/add-to-cart(?:/|$)", ("add", "to", "cart"), "block"),
    UrlRule(r"/cgi-bin/", ("cgi", "bin"), "block"),
    UrlRule(r"/feed/(?:rss|atom)2?/?$", ("feed",), "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://`` or for a null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _words(place: Column) -> Column:
    """Distinct words of a host and path; the empty word stands for rules that need none."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.translate(place, _UPPER, _LOWER), "[^a-z0-9]+")))


def _index(places: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """One row for each rule, filed under its word that is rarest in ``places``."""
    spark = places.sparkSession
    table = spark.createDataFrame(
        [(k, r.pattern, r.verdict, r.rank, r.name, sorted(set(r.words)) or [""]) for k, r in enumerate(rules)],
        "rule_no int, pattern string, verdict string, rank int, name string, words array<string>")
    needed = checked_broadcast(table.select(F.explode("words").alias("word")).distinct())
    seen = places.select(F.explode(_words(F.col("place"))).alias("word")).join(needed, "word").groupBy("word").count()
    filed = table.withColumn("word", F.explode("words")).join(seen, "word", "left")
    first = filed.groupBy("rule_no").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word")).alias("rarest"))
    return table.join(first, "rule_no").select("rule_no", "pattern", "verdict", "rank", "name", F.col("rarest.word").alias("word"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url_col: str = "url",
               into: str = "url_check") -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule (null for none or a general pattern) and verdict.

    A url that no rule fits, null and empty ones among them, gets the ``default`` verdict.
    Each distinct url is judged once.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    places = pages.select(F.concat(host, path).alias("place")).distinct()
    index = checked_broadcast(_index(places, rules))
    candidates = places.select("place", F.explode(_words(F.col("place"))).alias("word")).join(index, "word")
    fitting = candidates.where(F.regexp_like("place", F.col("pattern")))
    best = fitting.groupBy("place").agg(F.max(F.struct("rank", F.struct("name", "verdict").alias("r"))).alias("_best"))
    # written, so that a url with very many pages can be spread over tasks in the join
    best = write_table(best.select(F.col("place").alias("_place"), "_best.r"), new_work_dir(spark, "url-verdicts"))
    # the page stays in one column, whatever its own columns are called
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != into]).alias("_page")
    judged = pages.select(kept, host.alias("_host"), path.alias("_path"))
    joined = judged.join(best, F.concat("_host", "_path") == best["_place"], "left")
    return joined.select("_page.*", F.struct(
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("r.name").alias("rule"),
        F.coalesce("r.verdict", F.lit(default)).alias("verdict")).alias(into))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every stored page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITES + PAGES).select("page_id", "url_check.*")
