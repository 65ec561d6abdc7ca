"""Allow or block URLs by a list of rules, with a blocked Bloom filter before an exact hash join.

A rule is a canonical URL: a host and the beginning of a path.  A page's URL is cut into the
canonical URLs that could be on the list: as many last labels of its host, and as many first
characters of its path, as some rule has.  The Bloom filter passes on those that may be listed; a
hash join with the rules keeps those that are.  Everything runs in Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter bits for each rule, bits in a block, and bits that a rule sets in its block.
BITS_PER_RULE, BLOCK_BITS, SET_BITS = 16, 64, 4
#: The filter's greatest size, 8 MB.  With more rules it passes more URLs on to the join, no fewer.
MOST_BLOCKS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z), and the path without query and fragment.  Both are empty for a
    null URL and one without ``://``."""
    scheme_end = F.locate("://", url)
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _listed_part(shape: Column) -> Column:
    """The last labels of the host and first characters of the path; null if there are too few."""
    enough = (_labels(F.col("host")) >= shape.labels) & (F.length("path") >= shape.length)
    host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape.labels)
    return F.when(enough, F.concat(host, F.substring("path", 1, shape.length)))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    h, bits = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for k in range(SET_BITS):
        place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def _bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter: an array with the bits of each block."""
    held = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(held, "block", "left").select(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("at"))
    return filled.agg(F.sort_array(F.collect_list("at")).alias("filter")).select(F.transform("filter", lambda at: at.bits).alias("filter"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Every row of ``pages`` with its host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict.  A rule fits its host and all subdomains, if
    the URL's path starts with the rule's; hosts are compared in lower case.  The longest fitting
    rule gives the verdict, of equally long ones that with the longest host.  URLs that no rule fits
    get the verdict ``otherwise`` and a null rule, as do null and empty URLs and those without
    ``://``.  A rule listed twice with different verdicts has the greatest of them; one with a null
    host, path or verdict, or an empty host, fits nothing.

    Each row of ``pages`` gives one row, repeated rows too, and keeps its columns; those named host,
    path, rule or verdict are replaced.  Very long URLs are judged whole.
    """
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    listed = rules.select(host.alias("host"), "path", "verdict").where("host <> '' and path is not null and verdict is not null")
    listed = listed.groupBy(F.concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("verdict"), F.max(_labels(F.col("host"))).alias("labels"), F.max(F.length("path")).alias("length"))
    # One row for each pair of a number of host labels and a path length, not for each rule.
    shapes = listed.groupBy("labels", "length").count().collect()
    blocks = max(1, min(MOST_BLOCKS, sum(s["count"] for s in shapes) * BITS_PER_RULE // BLOCK_BITS))

    given = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.struct(*given).alias("page"), F.monotonically_increasing_id().alias("row"), host.alias("host"), path.alias("path"))
    keys = F.array().cast("array<string>")
    if shapes:
        each = F.array(*(F.struct(F.lit(s.labels).alias("labels"), F.lit(s.length).alias("length")) for s in shapes))
        keys = F.array_compact(F.transform(each, _listed_part))
    bloom = _bloom_filter(listed, blocks).scalar()
    maybe = F.filter("keys", lambda k: F.get(F.col("filter"), _block(k, blocks)).bitwiseAND(_bits(k)) == _bits(k))
    tried = urls.withColumn("keys", keys).withColumn("filter", bloom).withColumn("keys", maybe).drop("filter")

    # No rule starts with a slash: URLs that are not listed are spread over all tasks by their row.
    hits = tried.select("*", F.explode_outer("keys").alias("key")).withColumn("key", F.coalesce("key", F.concat(F.lit("/"), "row")))
    hits = hits.join(listed, "key", "left")
    rule = F.when(F.col("verdict").isNotNull(), F.struct(F.length("key").alias("size"), F.length("key") - F.col("length"), F.col("key").alias("rule"), "verdict"))
    best = hits.groupBy("row").agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"), F.max(rule).alias("best"))
    return best.select("page.*", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
