"""URL filtering by explicit rules and empirical Bayes host reputation, implemented in pure Spark SQL.

A host's bad-page rate has a beta prior whose mean is the posterior mean of its registered domain. Likewise, the
domain's prior comes from its public suffix, and the suffix's from all pages. Each level's prior strength is estimated
from the variance between siblings. Hosts with few labelled pages therefore shrink towards their parent's rate, while
hosts with many are scored mostly on their own data.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sqrt,
    struct,
    translate,
    when,
    xxhash64,
)

from chatgauge.frames import broadcast_if_small
from chatgauge.llm.scratch import lasting, scratch

# Common multi-label public suffixes. For any other host, the suffix is its last label.
LONG_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.vn gov.uk org.uk".split()
)

_WEAKEST_PRIOR = 2.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0
# Entities for reserved HTML characters, in the order they must be unescaped.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&#39;": "'",
    "&amp;": "&",
}


class Rule(NamedTuple):
    """An ``allow`` or ``block`` verdict for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Mark each page's ``url`` as allowed or blocked, learning host reputation from ``outcomes`` (``url``, ``bad``).

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is blocked when its
    host's bad-page rate exceeds ``max_bad_share`` with the given posterior ``confidence``.

    Adds or overwrites ``host``, ``path``, ``rule`` (host and path of the matched rule, or null), ``verdict``, and the
    host's ``bad_share`` and ``bad_share_bound``. URLs that are null or lack ``://`` map to the empty host, which is
    scored like any other. Null outcomes are ignored and duplicates are each counted; with no outcomes, only rules can
    block a page. All pages are preserved, and empty input gives an empty result.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    reputation = host_reputation(
        outcomes.select("url", "bad").union(unlabelled), confidence, long_suffixes
    )
    host, path = host_and_path(col("url"))
    # Both join inputs are plain scans, so AQE can split a skewed host when there are too many hosts to broadcast.
    parsed = pages.select(
        struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    scored = parsed.join(
        broadcast_if_small(reputation.select("host", "bad_share", "bad_share_bound")),
        "host",
        "left",
    )

    matched_rule = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.host + rule.path))):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(is_match, rule_struct).otherwise(matched_rule)
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    output_cols = {name: col(name) for name in ("host", "path")}
    output_cols |= {
        "rule": matched_rule["rule"],
        "verdict": coalesce(matched_rule["verdict"], reputation_verdict),
    }
    output_cols |= {name: col(name) for name in ("bad_share", "bad_share_bound")}
    page = reduce(
        lambda acc, field: acc.withField(*field), output_cols.items(), col("page")
    )
    return scored.select(page.alias("page")).select("page.*")


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Return a materialised table with one row per host in ``url``, including hosts whose outcomes are all null.

    Columns are ``host``, ``domain``, ``suffix``, the ``labelled`` and ``bad`` page counts, the posterior mean
    ``bad_share``, and ``bad_share_bound``, its Wilson lower bound computed from the posterior pseudo-counts.
    """
    host = host_and_path(col("url"))[0].alias("host")
    counts = outcomes.groupBy(host).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("labelled", "bad")]
    with scratch(outcomes.sparkSession) as materialise:
        hosts = materialise(
            counts.withColumns(_domain_and_suffix(col("host"), long_suffixes))
        )
        domains = materialise(hosts.groupBy("suffix", "domain").agg(*sums))
        suffixes = materialise(domains.groupBy("suffix").agg(*sums))
        n_labelled, n_bad = suffixes.agg(*sums).first()
        global_prior = lit((n_bad + 1) / (n_labelled + 2))
        posteriors = _with_posterior(
            suffixes.withColumn("prior", global_prior),
            estimate_prior_strength(suffixes, []),
        )
        for level, parent_keys in (
            (domains, ["suffix"]),
            (hosts, ["suffix", "domain"]),
        ):
            priors = broadcast_if_small(
                materialise(
                    posteriors.select(*parent_keys, col("bad_share").alias("prior"))
                )
            )
            posteriors = _with_posterior(
                level.join(priors, parent_keys),
                estimate_prior_strength(level, parent_keys),
            )

        z = NormalDist().inv_cdf(confidence)
        share = col("bad_share")
        weight = col("weight")
        margin = z * sqrt(weight * share * (1 - share) + z * z / 4)
        lower_bound = ((weight * share + z * z / 2 - margin) / (weight + z * z)).alias(
            "bad_share_bound"
        )
        return lasting(
            posteriors.select(
                "host", "domain", "suffix", "labelled", "bad", "bad_share", lower_bound
            )
        )


def _domain_and_suffix(host: Column, long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract a host's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)$")
    suffix_pattern = "|".join([*map(re.escape, long_suffixes), r"[^.]*"])
    domain = regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))$", 1
    )
    return {
        "domain": when(is_ip_address, hostname).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(
            regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})$", 1)
        ),
    }


def estimate_prior_strength(level: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength of the parent prior, as a pseudo-count of pages, by the method of moments.

    In a beta-binomial model with prior strength ``s``, the intraclass correlation of a child's pages is
    ``1 / (s + 1)``. It is estimated from the overdispersion between siblings, pooled over all parents.
    """
    sibling_groups = level.filter("labelled > 0").groupBy(*parent_keys)
    moments = sibling_groups.agg(
        expr("count(*) - 1 AS freedom"),
        expr("sum(bad) / sum(labelled) * (1 - sum(bad) / sum(labelled)) AS variance"),
        expr(
            "sum(pow(bad, 2) / labelled) - pow(sum(bad), 2) / sum(labelled) AS scatter"
        ),
        expr("sum(labelled) - sum(pow(labelled, 2)) / sum(labelled) AS reach"),
    )
    excess, scale = moments.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (reach - freedom))"
    ).first()
    if scale is None or scale < 1e-9:
        return _USUAL_PRIOR
    return max(_WEAKEST_PRIOR, 1 / max(excess / scale, 1 / (_STRONGEST_PRIOR + 1)) - 1)


def _with_posterior(level: DataFrame, strength: float) -> DataFrame:
    weight = col("labelled") + strength
    return level.withColumns(
        {"bad_share": (col("bad") + strength * col("prior")) / weight, "weight": weight}
    )


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``bad`` (toxic or low quality) for each page whose article matches a labelled document.

    The article is the text of the page's ``<article>`` element without its heading. Matching ignores whitespace. If
    several labels apply, the page is bad if any of them is. Empty texts and null labels are ignored.
    """

    def replace_all(text: Column, replacements: dict[str, str]) -> Column:
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
        )

    def fingerprint(text: Column) -> Column:
        return xxhash64(
            replace_all(coalesce(text, lit("")), dict.fromkeys(" \t\r\n", ""))
        ).alias("fingerprint")

    bad_flags = labels.select(
        "doc_id", greatest(col("toxic") == 1, col("quality") == 0).alias("bad")
    ).dropna()
    labelled = docs.select("doc_id", fingerprint(col("text"))).join(
        bad_flags.distinct(), "doc_id"
    )
    doc_hashes = lasting(labelled.groupBy("fingerprint").agg(F.max("bad").alias("bad")))
    article = regexp_extract("html", r"(?is)<article\b[^>]*>(.*)</article>", 1)
    body = replace_all(
        regexp_replace(article, r"(?is)<h1\b.*?</h1>|<[^<>]*>", ""), _HTML_ENTITIES
    )
    page_hashes = lasting(pages.select("url", fingerprint(body)))
    return page_hashes.join(
        doc_hashes.filter(col("fingerprint") != xxhash64(lit(""))), "fingerprint"
    ).select("url", "bad")
