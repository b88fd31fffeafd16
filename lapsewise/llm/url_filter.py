"""Verdicts on URLs: a list of rules, and association rules mined from what the list decides.

URLs that the list decides are the labels. FP-growth mines which combinations of URL tokens go
with which verdict. Rules that are frequent and certain enough are kept, unless a shorter one says
the same at least as surely, and judge all other URLs through an inverted index: each rule is
filed under one token, so a URL only meets the rules of its own tokens.

All tokens of a URL take part. Tokens that occur in exactly the same labelled URLs say the same, so
one of them stands for all: a long address that is often repeated adds one item, not the 2^n
combinations of its tokens. The number of mined rules is bounded by the least support, not by the
number of URLs.

Defined results: a null URL, or one without ``://``, has an empty host and path, and no rule
fits it; a URL that no rule of either kind fits is allowed. Rows are judged one by one.
"""

from __future__ import annotations

import json
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCK, ALLOW = "verdict=block", "verdict=allow"
LEAST_SUPPORT = 0.005  # share of the labelled URLs that a mined combination needs


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda n: F.coalesce(F.regexp_extract(url, ADDRESS, n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and words of the path; numbers are left out."""
    words = F.split(F.concat_ws("/", F.regexp_replace(host, r"\.", "/"), F.lower(path)), r"[^\p{L}\p{N}_-]+")
    return F.array_distinct(F.filter(words, lambda w: (w != "") & ~w.rlike(r"^\d+\z")))


def inseparable_tokens(labelled: DataFrame, least_support: float) -> dict[str, str]:
    """Frequent tokens that occur in exactly the same URLs as another one, and the token that stands for them."""
    least = least_support * labelled.count()
    found = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens", "verdict").alias("url")).groupBy(
        "token").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("url").cast("decimal(38,0)")).alias("urls"))
    same = found.where(F.col("n") >= least).groupBy("n", "urls").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return {t: r["tokens"][0] for r in same.where(F.size("tokens") > 1).collect() for t in r["tokens"][1:]}


def replaced(tokens: Column, stand_ins: dict[str, str]) -> Column:
    """Distinct ``tokens``, each as the one that stands for it."""
    names = F.from_json(F.lit(json.dumps(stand_ins)), "map<string,string>")
    return F.array_distinct(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(names, t), t)))


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = 0.8) -> list[dict]:
    """Association rules from ``tokens`` to ``verdict``, without those a shorter rule covers."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    if baskets.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    rows = model.associationRules.where(F.col("consequent")[0].isin(BLOCK, ALLOW)).select(
        "antecedent", (F.col("consequent")[0] == BLOCK).alias("block"), "confidence").collect()
    kept: list[dict] = []
    for row in sorted(rows, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        rule = {"tokens": sorted(row["antecedent"]), "block": row["block"], "confidence": row["confidence"]}
        if not any(k["block"] == rule["block"] and k["confidence"] >= rule["confidence"]
                   and set(k["tokens"]) <= set(rule["tokens"]) for k in kept):
            kept.append(rule)
    return kept


def mined_verdict(tokens: Column, rules: list[dict]) -> Column:
    """Whether the surest rule that fits says block; null when none fits."""
    index: dict[str, list[dict]] = {}
    filed = {t: sum(t in r["tokens"] for r in rules) for r in rules for t in r["tokens"]}
    for rule in rules:
        index.setdefault(min(rule["tokens"], key=lambda t: (filed[t], t)), []).append(rule)
    entry = "array<struct<confidence:double,block:boolean,tokens:array<string>>>"
    held = F.from_json(F.lit(json.dumps(index)), f"map<string,{entry}>")
    met = F.flatten(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(held, t), F.array().cast(entry))))
    fitting = F.filter(met, lambda r: F.size(F.array_except(r["tokens"], tokens)) == 0)
    return F.array_max(fitting)["block"]


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict. ``rules`` maps host/path to a verdict."""
    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    labelled = rows.select("tokens", listed.alias("verdict")).where("verdict is not null")
    stand_ins = inseparable_tokens(labelled, LEAST_SUPPORT)
    mined = mine_rules(labelled.withColumn("tokens", replaced(F.col("tokens"), stand_ins)), LEAST_SUPPORT)
    rows = rows.withColumn("tokens", replaced(F.col("tokens"), stand_ins))
    return rows.select("page_id", "host", "path", "rule", F.coalesce(listed, F.when(
        mined_verdict(F.col("tokens"), mined), "block").otherwise("allow")).alias("verdict"))
