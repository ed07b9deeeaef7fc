"""URL filters: host and path rules first, then a list of blocked addresses.

The list may be of any size. A blocked Bloom filter of it, of bounded size, is sent to all
tasks and settles most addresses where they are read; only possible hits are joined with the
list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import saved

# A block is four 64-bit words, 256 bits; each address sets BITS of them in one block.
WORDS = 4
BITS = 8
BITS_PER_ADDRESS = 12
# Blocks at most: 32 bytes each, so the filter never exceeds 32 MB, however long the list. A
# longer list means more false positives, which the join removes.
MAX_BLOCKS = 1 << 20
# Parameters that do not change what an address shows.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """An address without scheme, ``www.``, fragment, tracking parameters and final slash."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.regexp_like(p, F.lit(f"^{TRACKING}(?:=|$)")))), "&")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"/+$", ""))
    return F.when(url.contains("://"), F.concat(page, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(F.lit(""))))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (host, path, verdict) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    found = [F.when(fits(h, p), F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for h, p, verdict in rules]
    return F.array_max(F.array_compact(F.array(*found)))


def _place(address: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """An address's block, and its bits in each of the block's words."""
    bits = F.xxhash64(F.lit("bits"), address)
    words = [F.lit(0).cast("long")] * WORDS
    for i in range(BITS):
        # Eight bits of the hash choose one of 256: two for the word, six within it.
        value = F.shiftrightunsigned(bits, 8 * i).bitwiseAND(F.lit(255))
        bit = F.expr("1L")
        for w in range(WORDS):
            chosen = F.when(F.shiftright(value, 6) == w, F.call_function("shiftleft", bit, value.bitwiseAND(F.lit(63)).cast("int"))).otherwise(F.lit(0).cast("long"))
            words[w] = words[w].bitwiseOR(chosen)
    return F.pmod(F.xxhash64(F.lit("block"), address), F.lit(n_blocks)).cast("int"), words


def bloom_blocks(addresses: DataFrame, n_blocks: int) -> DataFrame:
    """A blocked Bloom filter of ``addresses`` (address): one row per block that has bits set."""
    block, words = _place(F.col("address"), n_blocks)
    return addresses.select(block.alias("block"), *(w.alias(f"word_{i}") for i, w in enumerate(words))).groupBy("block").agg(*(F.bit_or(f"word_{i}").alias(f"word_{i}") for i in range(WORDS)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked_urls: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Allow or block each url of ``pages`` (page_id, url); one row per input row.

    ``rules`` decide first; what no rule fits is blocked if its canonical form is that of a
    row in ``blocked_urls`` (url), else allowed. ``host`` and ``path`` are empty for a null
    url or one without ``://``, which are allowed. Other columns are ignored.
    """
    url = F.col("url")
    listed = saved(blocked_urls.select(canonical_url(url).alias("address")).where("address IS NOT NULL").distinct(), "blocked-urls")
    n_blocks = min(max_blocks, 1 + listed.count() * BITS_PER_ADDRESS // (64 * WORDS))
    block, words = _place(F.col("address"), n_blocks)
    parsed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("address"))
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("block", F.when(F.col("found").isNull() & F.col("address").isNotNull(), block))
    # At most max_blocks rows of 36 bytes.
    filtered = ruled.join(F.broadcast(bloom_blocks(listed, n_blocks)), "block", "left")
    has_bits = F.lit(True)
    for i, word in enumerate(words):
        has_bits &= F.col(f"word_{i}").bitwiseAND(word) == word
    judged = saved(filtered.select("page_id", "host", "path", "address", "found", F.coalesce(has_bits, F.lit(False)).alias("possible")), "filtered-urls")
    # A plain scan on both sides, so that Spark can split an address that many pages share.
    hits = judged.where("possible").join(listed.withColumn("listed", F.lit(True)), "address", "left")
    verdict = lambda blocked: F.coalesce(F.col("found")["verdict"], F.when(blocked, "block").otherwise("allow")).alias("verdict")
    columns = ["page_id", "host", "path", F.col("found")["rule"].alias("rule")]
    return judged.where("NOT possible").select(*columns, verdict(F.lit(False))).unionByName(hits.select(*columns, verdict(F.col("listed"))))
