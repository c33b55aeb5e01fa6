"""URL filtering: rules by host and path first, then a list of URLs.

The list may be large, so it is reduced to a blocked Bloom filter: every listed URL sets a
few bits of one 64-bit block. The filter has a fixed number of blocks and goes to every
task. URLs that miss a bit are surely not listed; only the others are joined with the list
itself, which removes the filter's false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 131,072 blocks of 64 bits: 2 MB as rows, however long the list is.
BLOCKS = 1 << 17
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased;
    empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def canonical_url(url: str) -> Column:
    """Host, path and query without scheme, ``www.``, fragment, tracking parameters and a
    closing slash, so that spellings of one address are equal."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(?<=[?&])(?:{TRACKING})=[^&]*(?:&|$)", ""), "[?&]$", "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/$", ""), query)


def _block(url: str) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS)).cast("int")


def _mask(url: str) -> Column:
    """Four bits of a block, chosen by a second hash."""
    code = F.xxhash64(url, F.lit(1))
    bits = [F.expr("1L")] * 4
    for i in range(4):
        bits[i] = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(code, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_blocks(listed: DataFrame, url: str) -> DataFrame:
    """The filter as a table ``block``, ``bits`` of at most ``BLOCKS`` rows."""
    return listed.select(_block(url).alias("block"), _mask(url).alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("bits"))


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url", listed_col: str = "url"
) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for each row of ``pages``.

    A rule (host, path, verdict) fits its host and all subdomains where the URL's path starts
    with the rule's. Of the rules that fit, the longest decides; ``rule`` is its host and
    path. Without one, ``rule`` is null, and URLs that are ``listed`` are blocked, compared in
    canonical form. A URL that is null or has no ``://`` has an empty host and path and is
    allowed. Repeated rows are judged each; nulls and repeats in ``listed`` change nothing.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    rows = rows.select("id", "url", url_host("url").alias("host"), url_path("url").alias("path"))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        name, verdict = F.when(fits, F.lit(host + path)).otherwise(name), F.when(fits, F.lit(decision)).otherwise(verdict)
    rows = rows.select("id", "host", "path", name.alias("rule"), verdict.alias("ruled"), canonical_url("url").alias("canonical"))

    known = listed.select(canonical_url(listed_col).alias("listed")).where("listed <> ''").distinct()
    # The filter has at most BLOCKS rows.
    rows = rows.withColumn("block", _block("canonical")).join(F.broadcast(bloom_blocks(known, "listed")), "block", "left")
    possible = F.col("ruled").isNull() & F.coalesce(F.col("bits").bitwiseAND(_mask("canonical")) == _mask("canonical"), F.lit(False))
    clear = rows.where(~possible).withColumn("verdict", F.coalesce("ruled", F.lit("allow")))
    hits = rows.where(possible).join(known, F.col("canonical") == F.col("listed"), "left")
    hits = hits.withColumn("verdict", F.when(F.col("listed").isNull(), "allow").otherwise("block"))
    columns = [F.col("id").alias(id_col), "host", "path", "rule", "verdict"]
    return clear.select(*columns).unionByName(hits.select(*columns))
