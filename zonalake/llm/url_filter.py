"""Judge URLs by host and path rules, and by a weighted vocabulary.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. URLs without a rule are
searched for terms with one pass of an Aho-Corasick automaton. A term counts
only as a whole word of the URL. One strict term is enough to block; soft
terms are common in harmless URLs too, so it takes several different ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.sources.tables import read_table

STRICT_TERMS = ("adult", "casino", "escorts", "hentai", "malware", "phishing", "porn", "porno", "spam", "viagra", "warez", "xxx")
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "cracked", "dating", "deals", "free", "jackpot", "keygen", "loans",
              "nude", "pharmacy", "pills", "poker", "replica", "sex", "slots", "torrent", "track", "win")

# (host, start of the path, verdict)
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...], soft_needed: int) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, 1))
    for term in strict:
        found.add_word(term, (term, soft_needed))
    found.make_automaton()
    return found


def term_weight(url: str, strict: tuple[str, ...], soft: tuple[str, ...], soft_needed: int) -> int:
    """Weight of the different terms that stand in the URL as whole words."""
    if not strict and not soft:
        return 0
    url = url.lower()
    weights = {}
    for end, (term, weight) in _automaton(strict, soft, soft_needed).iter(url):
        start = end - len(term) + 1
        if not url[start - 1:start].isalnum() and not url[end + 1:end + 2].isalnum():
            weights[term] = weight
    return sum(weights.values())


def has_blocked_terms(url: Column | str, strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
                      soft_needed: int = 2) -> Column:
    """True where a URL holds a strict term or `soft_needed` different soft ones; false for null."""
    terms = *(tuple(t.lower() for t in some if t) for some in (strict, soft)), soft_needed

    @F.arrow_udf("boolean")
    def judge(urls: pa.Array) -> pa.Array:
        return pa.array([term_weight(u or "", *terms) >= soft_needed for u in urls.to_pylist()], pa.bool_())
    return judge(url)


def url_host(url: str) -> Column:
    """Host with A to Z in lower case, empty without `://` or for null."""
    rest = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """Path without query and fragment, empty without `://` or for null."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url", strict: Iterable[str] = STRICT_TERMS,
                soft: Iterable[str] = SOFT_TERMS, soft_needed: int = 2) -> DataFrame:
    """Add `host`, `path`, `rule` (null where none fits) and `verdict` (allow or block).

    Without a fitting rule, one `strict` term or `soft_needed` different `soft` ones block. Terms
    are compared in lower case; a term in both lists is strict, and empty ones count for nothing.

    Null, empty and malformed URLs have no host, match no rule and are judged
    by their terms alone. Columns of `pages` with these names are replaced.
    """
    fitting = F.lit(None).cast("string")
    verdict = F.when(has_blocked_terms(F.col(url), strict, soft, soft_needed), "block").otherwise("allow")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        fitting = F.when(fits, host + path).otherwise(fitting)
        verdict = F.when(fits, says).otherwise(verdict)
    return (pages.withColumns({"host": url_host(url), "path": url_path(url)})
            .withColumns({"rule": fitting, "verdict": verdict}))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
