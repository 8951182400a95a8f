"""Allow or block pages using host and path rules.

Reversing the labels of ``blog.example.org`` gives ``org.example.blog.``, so a domain is a prefix
of all its subdomains. One prefix join (``prefix_join``) finds the rule domains that match each
host, and a second finds the longest matching rule path within each domain. Both run on distinct
keys, so even a heavily skewed host or URL is a single row. There is no limit on the rule count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.llm.prefix_join import SEPARATOR, with_matching_prefixes
from wanderscore.llm.urls import lower_ascii, url_host, url_path
from wanderscore.operators.joins import lookup_join
from wanderscore.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule (host plus path) takes
    precedence; ties are broken in favour of ``block``, then the longer host. Rules without a host
    or verdict are ignored, and a rule without a path matches every path.

    If no rule matches, e.g. for a null or malformed URL, ``rule`` is null and the verdict is
    ``default``. Long URLs are not truncated. Duplicate rows are preserved, and empty input
    produces an empty result.
    """
    parsed_pages = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    with Workspace() as workspace:
        normalized_rules = workspace.materialize(_normalize_rules(rules))
        distinct_urls = workspace.materialize(
            parsed_pages.select("host", "path").distinct()
        )

        hosts = (
            distinct_urls.select("host")
            .distinct()
            .withColumn("key", _reverse_domain("host").cast("binary"))
        )
        domain_matches = with_matching_prefixes(
            workspace.materialize(hosts),
            normalized_rules.select(F.col("domain").alias("prefix")),
        )
        # Append the host so that keys stay distinct when many sites share the same path.
        key = F.concat(
            _domain_path_key("domain", "path").cast("binary"),
            F.lit(SEPARATOR),
            F.col("host").cast("binary"),
        )
        lookup_keys = (
            lookup_join(distinct_urls, domain_matches, ["host"], "inner")
            .select("host", "path", F.explode("stack").alias("domain"))
            .select("host", "path", key.alias("key"))
        )
        longest_matches = with_matching_prefixes(
            workspace.materialize(lookup_keys), normalized_rules
        ).select("host", "path", F.try_element_at("stack", F.lit(-1)).alias("prefix"))
        decisions = materialize(
            lookup_join(longest_matches, normalized_rules, ["prefix"], "inner")
            .groupBy("host", "path")
            .agg(F.max("decision").alias("decision"))
        )
    return lookup_join(parsed_pages, decisions, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        "decision.rule",
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``prefix`` with its ``domain`` and a ``decision`` that sorts by precedence."""
    valid_verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule has the unknown verdict "), "verdict")
    )
    cleaned = rules.where((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        valid_verdict.otherwise(verdict_error).alias("verdict"),
        lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rule = F.concat("host", "path")
    decision = F.struct(
        F.length(rule).alias("length"),
        "verdict",
        F.length("host").alias("host_length"),
        rule.alias("rule"),
    )
    return (
        cleaned.withColumn("domain", _reverse_domain("host"))
        .groupBy("domain", _domain_path_key("domain", "path").alias("prefix"))
        .agg(F.max(decision).alias("decision"))
    )


def _reverse_domain(host_col: str) -> Column:
    """Reverse the order of a host's labels and append a trailing dot."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _domain_path_key(domain_col: str, path_col: str) -> Column:
    """Build a path key scoped to one domain. Hosts have no slashes, so subdomain keys never match."""
    return F.concat(domain_col, F.lit("/"), path_col)
