"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path. It covers that host and all its
subdomains. Hosts are written backwards (`com.example.www`), so each rule is an
interval of the sorted keys (host, path): everything from the rule's own key up
to the last key that starts with it. Intervals of one host are nested or apart.

The join sorts rules and URLs together and sweeps over them once. The rule
passed last holds, on its stack, every rule it is nested in; the innermost one
whose path starts the URL's path is the match. A URL is looked up once for each
parent domain that could own a rule, and the longest match of all wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkpost.llm.columns import lower_ascii


def url_host(url: Column) -> Column:
    """Lower-case text after the first `://` up to `/`, `?`, `#` or the end; empty without `://`."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def backwards(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def nested_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct (host, path) with its stack: itself and the rules around it, innermost first.

    Rules given twice count once; if their verdicts differ, `block` wins.
    """
    own = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(backwards(F.split("host", r"\.")).alias("owner"), "path")
        .agg(
            F.max("verdict").alias("verdict"),
            F.max(F.concat("host", "path")).alias("rule"),
        )
    )
    inner = own.select(
        "owner",
        F.col("path").alias("inner_path"),
        F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"),
    ).select("owner", "inner_path", F.expr("left(inner_path, n)").alias("path"))
    entry = F.struct(F.length("path").alias("path_length"), "path", "rule", "verdict")
    return (
        inner.join(own, ["owner", "path"])
        .groupBy("owner", F.col("inner_path").alias("path"))
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack"))
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", slices: int = 32
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages`.

    rules: rows of (host, path, verdict). The longest rule (host and path
    together) that fits wins, a tie goes to the longer host. `rule` is null and
    `verdict` is `default` where none fits. Null URLs and URLs without `://`
    have an empty host and path. Repeated rows stay; columns of `pages` that
    have one of the four names are replaced.

    slices: a host's URLs are dealt to so many sweeps, each with a copy of that
    host's rules, so one host with a large share of all URLs is no bottleneck.
    """
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    split = split.drop("rule", "verdict")
    stacks = nested_rules(rules)
    deepest = rules.select(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0

    labels = F.split("host", r"\.")
    lookups = (
        split.select("host", "path")
        .distinct()
        .select(
            "host",
            "path",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(labels), F.lit(deepest)))),
                    lambda n: backwards(F.slice(labels, -n, n)),
                )
            ).alias("owner"),
            F.pmod(F.xxhash64("host", "path"), F.lit(slices)).cast("int").alias("slice"),
        )
    )
    events = lookups.withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(
        stacks.select(
            F.lit(None).cast("string").alias("host"),
            "path",
            "owner",
            F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
            "stack",
        )
    )
    sweep = (
        Window.partitionBy("owner", "slice")
        .orderBy("path", F.col("host").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fitting = F.filter(F.col("passed"), lambda r: F.startswith(F.col("path"), r["path"]))
    matched = (
        events.withColumn("passed", F.last("stack", ignorenulls=True).over(sweep))
        .where(F.col("host").isNotNull())
        .withColumn("fit", F.get(fitting, F.lit(0)))
        .where(F.col("fit").isNotNull())
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    F.length("fit.rule").alias("length"),
                    F.length("owner").alias("host_length"),
                    F.col("fit.rule").alias("rule"),
                    F.col("fit.verdict").alias("verdict"),
                )
            ).alias("best")
        )
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    judged = split.join(matched, ["host", "path"], "left")
    others = [c for c in split.columns if c not in ("host", "path")]
    return judged.select(*others, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
