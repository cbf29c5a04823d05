"""URL filtering with allowlists and blocklists of any size.

Each URL is expanded into every *expression* (a host suffix followed by a path prefix) whose label
count and path length occur in the rules. Expressions are equi-joined to rules on the first four
bytes of their SHA-256 digests, and each match is verified against the full digest.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_on, lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# These limits bound the number of (label count, path length) combinations among the rules.
_MAX_LABELS, _MAX_PATH_LENGTH = 127, 8192


def build_url_rules(
    spark: SparkSession, allowlist: Iterable[str], blocklist: Iterable[str]
) -> DataFrame:
    """Build the rules table from two short lists of expressions such as ``example.org/news/``."""
    rules = [(rule, ALLOW) for rule in allowlist] + [
        (rule, BLOCK) for rule in blocklist
    ]
    rules_array = F.array(
        *(F.struct(F.lit(rule), F.lit(verdict)) for rule, verdict in rules)
    )
    rules_df = spark.range(1).select(
        F.inline(rules_array.cast("array<struct<rule:string,verdict:string>>"))
    )
    host, path = (
        F.regexp_extract("rule", r"(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    return rules_df.select(host.alias("host"), path.alias("path"), "verdict")


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Classify ``pages`` (page_id, url) using ``rules`` (host, path, verdict).

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The
    longest rule takes precedence; ties go to block rules, then to the longer host. Host matching
    is ASCII case-insensitive. Nothing else is normalised, so a port is part of the host.

    Returns:
        For each row of ``pages``: ``page_id``, ``host``, ``path``, the best matching ``rule`` or
        null, and its ``verdict``, or ``default`` if no rule matches.

    A URL that is null or lacks ``://`` has an empty host and path. Rows with null or duplicate ids
    are each classified by their own URL, and other columns are ignored. A rule without a host or a
    verdict never matches, a null path is treated as empty, and duplicate rules have no effect.

    Raises:
        ValueError: if a rule has over 127 labels or a path of over 8,192 characters.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.col("verdict") == BLOCK,
        F.length("host"),
        rule.alias("rule"),
        "verdict",
    )
    hashed_rules = _with_digest(rules, rule).select(
        "prefix", F.col("digest").alias("rule_digest"), precedence.alias("fit")
    )
    best_matches = (
        lookup_join(
            _candidate_url_expressions(urls, rules), hashed_rules, ["prefix"], "inner"
        )
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(*urls.columns)
        .agg(F.max("fit").alias("fit"))
    )
    return join_on(urls, best_matches, urls.columns, "left", null_safe=True).select(
        *urls.columns,
        "fit.rule",
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
    )


def _candidate_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into a hashed expression per applicable rule label count and path length."""
    n_labels = F.size(F.split("host", r"\."))
    path_length = F.length("path")
    rule_depths, rule_path_lengths = rules.agg(
        F.collect_set(F.least(n_labels, F.lit(_MAX_LABELS + 1))),
        F.collect_set(F.least(path_length, F.lit(_MAX_PATH_LENGTH + 1))),
    ).first()
    if _MAX_LABELS + 1 in rule_depths or _MAX_PATH_LENGTH + 1 in rule_path_lengths:
        raise ValueError(
            f"a rule may have {_MAX_LABELS} labels and a path of {_MAX_PATH_LENGTH}"
        )

    def explode_up_to(values: list[int], limit: Column) -> Column:
        return F.explode(
            F.filter(F.lit(values).cast("array<int>"), lambda n: n <= limit)
        )

    candidates = urls.withColumn("depth", explode_up_to(rule_depths, n_labels))
    candidates = candidates.withColumn(
        "end", explode_up_to(rule_path_lengths, path_length)
    )
    host_suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    return _with_digest(candidates, F.concat(host_suffix, F.left("path", "end")))


def _with_digest(df: DataFrame, expression: Column) -> DataFrame:
    hashed_df = df.withColumn("digest", F.unhex(F.sha2(expression, 256)))
    return hashed_df.withColumn("prefix", F.substring("digest", 1, 4))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
