"""URL filtering by learned path templates.

The paths of each host form a tree. Segments that vary (numbers, dates, long codes) become
wildcards. A URL is judged by the labels of the URLs with the same full template. If they don't
settle it, the nearest large branch above judges by the labels of what no larger branch below
covers: its own URLs and its small branches. The blocked labels of the small branch that has
most of them don't count there, so no single branch condemns its neighbours. Large sibling
branches whose labels don't differ by more than chance are merged. A template is rejected if its
smoothed share of blocked labels is high; without such evidence it is allowed.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import land

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Levels of the tree; deeper segments belong to the branch above them.
DEPTH = 6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain and starts the path."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        out = F.when(fits, rule).otherwise(out)
    return out


def branches(path: Column) -> Column:
    """The path's branches from the root down, with variable segments as wildcards."""
    segments = F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, DEPTH)
    general = F.transform(segments, lambda s: F.when(s.rlike("[0-9%]") | (F.char_length(s) > 24), "*").otherwise(s))
    return F.transform(
        F.sequence(F.lit(0), F.size(general)),
        lambda n: F.concat(F.lit("/"), F.array_join(F.slice(general, F.lit(1), n), "/")),
    )


def merge_siblings(tree: pd.DataFrame, z: float) -> pd.DataFrame:
    """Pool the labels of sibling branches of one host that differ by no more than chance."""
    rows = []
    for _, level in tree.groupby("parent", sort=False):
        known = level[level.labelled > 0].assign(rate=lambda d: d.blocked / d.labelled).sort_values(["rate", "branch"])
        pools: list[list] = []
        for row in known.itertuples():
            if pools:
                blocked, labelled, names = pools[-1]
                share = (blocked + row.blocked) / (labelled + row.labelled)
                error = math.sqrt(share * (1 - share) * (1 / labelled + 1 / row.labelled))
                if row.rate - blocked / labelled <= z * error:
                    pools[-1] = [blocked + row.blocked, labelled + row.labelled, [*names, row.branch]]
                    continue
            pools.append([row.blocked, row.labelled, [row.branch]])
        rows += [(name, blocked, labelled) for blocked, labelled, names in pools for name in names]
    return pd.DataFrame(rows, columns=["branch", "blocked", "labelled"])


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    min_share: float = 0.02, purity: float = 0.8, prior: float = 0.1, weight: float = 4.0, z: float = 1.96,
) -> DataFrame:
    """Judge every URL by the longest fitting rule, or else by its path template.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``. URLs that a rule fits are the labels
    from which templates learn. A template is blocked if ``(blocked + prior * weight) /
    (labelled + weight)`` reaches ``purity``. Branches with less than ``min_share`` of a host's
    URLs are pooled under the branch above, which bounds the tree of each host. Returns
    ``page_id, host, path, rule, template, verdict``. A null URL, or one without ``://``, has an
    empty host and path and is judged like any other; repeated rows stay repeated.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    says = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    urls = land(urls.withColumn("says", says).withColumn("branches", branches(F.col("path"))), "urls")

    counts = urls.select("host", "says", F.posexplode("branches").alias("depth", "branch")).groupBy("host", "depth", "branch").agg(
        F.count("*").alias("n"), F.count("says").alias("labelled"), F.count_if(F.col("says") == "block").alias("blocked")
    )
    counts = land(counts, "branches")
    whole = counts.where("depth = 0").select("host", F.col("n").alias("urls"))
    sized = counts.join(whole, "host").withColumn("large", F.col("n") >= min_share * F.col("urls"))
    above = F.coalesce(F.nullif(F.regexp_replace("branch", "/[^/]*$", ""), F.lit("")), F.lit("/"))
    sized = sized.withColumn("parent", F.when(F.col("depth") > 0, above).otherwise(""))
    covered = sized.where("depth > 0").groupBy("host", F.col("parent").alias("branch")).agg(
        F.sum(F.when(F.col("large"), F.col("labelled")).otherwise(0)).alias("labelled_below"),
        F.sum(F.when(F.col("large"), F.col("blocked")).otherwise(0)).alias("blocked_below"),
        F.max(F.when(~F.col("large"), F.col("blocked")).otherwise(0)).alias("most"),
    )
    rest = [
        (F.col(c) - F.coalesce(f"{c}_below", F.lit(0)) - F.coalesce("most", F.lit(0))).alias(c) for c in ("blocked", "labelled")
    ]
    tree = sized.where("large").join(covered, ["host", "branch"], "left").select("host", "parent", "branch", *rest)

    def merge(host: pd.DataFrame) -> pd.DataFrame:
        return merge_siblings(host, z).assign(host=host.host.iloc[0])[["host", "branch", "blocked", "labelled"]]

    merged = tree.groupBy("host").applyInPandas(
        merge, "host string, branch string, blocked long, labelled long"
    )
    share = (F.col("blocked") + prior * weight) / (F.col("labelled") + weight)
    verdicts = tree.select("host", "branch").join(merged, ["host", "branch"], "left").groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("branch", F.coalesce(share >= purity, F.lit(False))))).alias("blocks")
    )
    kept = F.filter("branches", lambda b: F.map_contains_key("blocks", b))
    full = urls.where("says IS NOT NULL").groupBy("host", F.element_at("branches", -1).alias("full")).agg(
        F.count("*").alias("labelled"), F.count_if(F.col("says") == "block").alias("blocked")
    )
    settled = F.when(share >= purity, "block").when(F.col("blocked") < purity * F.col("labelled"), "allow")
    full = full.select("host", "full", settled.alias("settled")).where("settled IS NOT NULL")
    judged = urls.withColumn("full", F.element_at("branches", -1)).join(full, ["host", "full"], "left").join(verdicts, "host", "left")
    above = F.element_at(kept, -1)
    template = F.when(F.col("settled").isNotNull(), F.col("full")).otherwise(above)
    learned = F.coalesce("settled", F.when(F.col("blocks")[above], "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", template.alias("template"), F.coalesce("says", learned).alias("verdict"))
