"""Blocking pages by URL: host and path rules, then a list of single URLs.

Rules are few and become one conditional expression.  URLs that no rule decides
are looked up in a list that may be long.  A Bloom filter of the list, divided
into blocks of fixed size, is sent to every task and lets most pages pass where
they are; only possible hits are joined with the list itself, which removes
false alarms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystone.llm.tables import blocks_for, filter_bits, filter_block, has_bit, materialize

# The filter sent to every task has at most this many blocks of 4 KB (32 MB).
MAX_FILTER_BLOCKS = 8_192

ALLOW, BLOCK = "allow", "block"

# (host and path, verdict): a rule fits its host and all subdomains.
RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, in
    lower-case ASCII; empty without ``://`` or for NULL."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for the addresses of one page: host and path without a leading
    ``www.``, closing slashes or campaign parameters; empty if there is no host."""
    query = F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_"))
    path = F.regexp_replace(url_path(url), "/+$", "")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), path)
    return F.when(url_host(url) == "", "").when(F.size(kept) == 0, page).otherwise(
        F.concat(page, F.lit("?"), F.array_join(F.array_sort(kept), "&")))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]], result: int) -> Column:
    """The text (``result`` 0) or verdict (1) of the longest rule that fits,
    NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, _, rule_path = rule[0].partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, rule[result]).otherwise(found)
    return found


def listed_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """``(block, bitmap)``: a blocked Bloom filter of the 64-bit column ``key``."""
    return (keys.select(filter_block(F.col("key"), blocks).alias("block"),
                        F.explode(F.array(*filter_bits(F.col("key")))).alias("bit"))
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    The longest fitting rule decides.  Otherwise a page is blocked if its
    canonical URL is that of a URL in ``listed`` (its first column), and else
    allowed.  NULL URLs and those without a host are never listed.  Repeated
    rows are judged alike; other columns of ``pages`` are ignored.
    """
    url = F.col(url_col)
    keys = materialize(listed.select(canonical_url(F.col(listed.columns[0])).alias("listed_url"))
                       .where("listed_url != ''").distinct()
                       .withColumn("key", F.xxhash64("listed_url")))
    blocks = blocks_for(keys.count(), MAX_FILTER_BLOCKS)
    named = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"),
                         url_path(url).alias("path"), canonical_url(url).alias("canonical"))
    ruled = named.select("*", longest_rule(F.col("host"), F.col("path"), rules, 0).alias("rule"),
                         longest_rule(F.col("host"), F.col("path"), rules, 1).alias("verdict"),
                         F.xxhash64("canonical").alias("key"))
    first, second = filter_bits(F.col("key"))
    checked = materialize(
        ruled.join(F.broadcast(listed_filter(keys, blocks)),
                   filter_block(F.col("key"), blocks) == F.col("block"), "left")
        .withColumn("maybe", F.col("verdict").isNull() & has_bit(F.col("bitmap"), first)
                    & has_bit(F.col("bitmap"), second))
        .select("page_id", "host", "path", "rule", "verdict", "canonical", "maybe"))
    passed = checked.where("NOT maybe").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
    looked_up = (checked.where("maybe")
                 .join(keys.select("listed_url"), F.col("canonical") == F.col("listed_url"), "left")
                 .select("page_id", "host", "path", "rule",
                         F.when(F.col("listed_url").isNull(), ALLOW).otherwise(BLOCK).alias("verdict")))
    return passed.unionByName(looked_up)
