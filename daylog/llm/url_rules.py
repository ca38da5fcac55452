"""Allow and block rules for urls, matched by a sort-merge sweep.

A rule names a host and a path prefix; it fits that host and all its subdomains
when the url's path starts with the rule's path. The longest fitting rule
(characters of host and path together, then of the host) decides.

Every url is probed once per host it could be ruled by (its own and each parent
domain). Under the canonical key (reversed host labels, path) a rule covers the
interval of keys that begin with it, and such intervals nest or are disjoint.
Rules and probes are merged in key order; a running window hands every probe the
stack of rules that were open at the last rule start before it, and the longest
of them that still covers the probe wins.

The sweep runs in `n_slices` independent slices. Probes are dealt to slices by a
hash, so one host with most of the urls spreads evenly, and each slice sweeps all
rules; the rule table therefore never has to fit into a task's memory.

Defined results: a null url, or one without `://`, has an empty host and path and
gets the default verdict. Repeated rows stay repeated. Repeated rules count once
(of rules with equal host and path, the one whose action sorts first). Only
`page_id` and `url` are read, so further columns cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Host part after the first `://`, ASCII letters lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to `?`, `#` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """`www.example.com` as `com.example.www`, so that a domain and its subdomains sort together."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules open at its start: itself and the shorter prefixes of its path."""
    rules = (
        rules.select("host", "path", "action")
        .where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.min("action").alias("action"))
    )
    outer = rules.select(
        "host",
        F.col("path").alias("open_path"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            F.col("path"),
            F.concat("host", "path").alias("rule"),
            F.col("action"),
        ).alias("entry"),
    )
    prefixes = rules.select(
        "host",
        "path",
        F.explode(F.expr("transform(sequence(0, length(path)), n -> left(path, n))")).alias("open_path"),
    )
    return (
        prefixes.join(outer, ["host", "open_path"])
        .groupBy("host", "path")
        .agg(F.sort_array(F.collect_list("entry"), asc=False).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", n_slices: int = 256) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict) for every row of `pages`.

    `rules` has host, path and action columns. `rule` is the deciding rule's host
    and path, or null where none fits and `default` is the verdict.
    """
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    urls = (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .groupBy("page_id", "host", "path")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(labels), F.lit(deepest)))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    probes = urls.select("*", F.explode(domains).alias("domain")).select(
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(n_slices)).cast("int").alias("slice"),
        reversed_host(F.col("domain")).alias("domain_key"),
        F.col("path").alias("key_path"),
        F.lit(1).alias("is_probe"),
        F.struct("page_id", "host", "path", "n_rows").alias("page"),
    )
    starts = rule_stacks(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"),
        reversed_host(F.col("host")).alias("domain_key"),
        F.col("path").alias("key_path"),
        F.lit(0).alias("is_probe"),
        F.struct(reversed_host(F.col("host")).alias("domain_key"), "stack").alias("open"),
    )
    sweep = (
        Window.partitionBy("slice")
        .orderBy("domain_key", "key_path", "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = probes.unionByName(starts, allowMissingColumns=True).select(
        "page", "domain_key", "key_path", F.last("open", ignorenulls=True).over(sweep).alias("open")
    )
    fitting = F.when(
        F.col("open.domain_key") == F.col("domain_key"),
        F.get(F.filter("open.stack", lambda r: F.startswith(F.col("key_path"), r["path"])), F.lit(0)),
    )
    return (
        swept.where("page is not null")
        .select("page.*", fitting.alias("best"))
        .groupBy("page_id", "host", "path", "n_rows")
        .agg(F.max("best").alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.action", F.lit(default)).alias("verdict"),
            F.explode(F.array_repeat(F.lit(True), F.col("n_rows").cast("int"))).alias("row"),
        )
        .drop("row")
    )
