"""URL filtering with rules indexed by their rarest literal token, using only DataFrame functions.

Each rule is indexed by a token that every matching URL must contain, choosing the least frequent among the input URLs.
URLs are joined to candidate rules on their tokens, and regular expressions are evaluated only for those candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    struct,
    when,
)

from chubasco.llm.frames import ascii_lower, unique_column_name
from chubasco.runtime import materialize_and_clean_up, materialize_lookup, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if missing."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and the next `?` or `#`; empty if missing."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def _glob_to_regex(glob_col: str, wildcard_regex: str) -> Column:
    escaped = regexp_replace(glob_col, r"[\\^$.|?+()\[\]{}]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each `rule` with its `verdict`, a regular `expression` over host and path, and its literal `tokens`."""
    rules = (
        rules.select(ascii_lower(col("host")).alias("host"), "path", "verdict")
        .fillna("", ["path"])
        .dropna()
    )
    host_regex = _glob_to_regex("host", "[^/]*")
    path_regex = _glob_to_regex("path", ".*")
    # Paths match by prefix, so a rule's last token may be partial, like a token adjacent to a wildcard.
    parts = split(concat("host", "path", lit("*")), "[^A-Za-z0-9*]+")
    return rules.distinct().select(
        concat("host", "path").alias("rule"),
        "verdict",
        concat(
            lit(r"(?s)^(?:[^/]*\.)?"), host_regex, lit("(?![^/])"), path_regex
        ).alias("expression"),
        F.filter(parts, lambda part: ~part.contains("*")).alias("tokens"),
    )


def _explode_tokens(tokens: Column) -> Column:
    """Explode `tokens` plus an empty token, which lets rules without a literal token join to every URL."""
    return explode(array_union(tokens, array(lit("")))).alias("token")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent `token` in `url_tokens`, preferring the longest on ties."""
    rule_tokens = _compile_rules(rules).select(
        "rule", "verdict", "expression", _explode_tokens(col("tokens"))
    )
    frequencies = (
        url_tokens.join(
            materialize_lookup(rule_tokens.select("token").distinct()), "token"
        )
        .groupBy("token")
        .count()
    )
    rarest = "min((coalesce(count, 0) AS urls, -length(token) AS brevity, token)).token AS token"
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rule", "verdict", "expression")
        .agg(expr(rarest))
    )


def _select_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    tokens = materialize(addresses.distinct()).select(
        "address", _explode_tokens(split("address", "[^A-Za-z0-9]+"))
    )
    matches = tokens.join(
        materialize_lookup(index_rules(rules, tokens)), "token"
    ).filter(regexp_like("address", "expression"))
    is_block_rule = (col("verdict") == BLOCK).alias("blocks")
    precedence = struct(length("rule").alias("size"), is_block_rule, "rule", "verdict")
    return matches.groupBy("address").agg(F.max(precedence).alias("winner"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and the `verdict`.

    `rules` can have any number of (`host`, `path`, `verdict`) rows. A rule matches its host and all subdomains when
    its path is a prefix of the URL's, and `*` is a wildcard in either field. The longest rule takes precedence, with
    ties going to block rules. Rules without a host or verdict are ignored; a rule without a path matches every path.

    If no rule matches, `rule` is null and the verdict is `default`, except that null URLs and URLs without a host are
    blocked. Duplicate rows get identical results. Existing columns with these four names are overwritten.
    """
    parsed_df = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    address = concat("host", "path")
    best_rules = materialize_and_clean_up(
        pages.sparkSession,
        lambda: _select_best_rules(parsed_df.select(address.alias("address")), rules),
    )
    key_col = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "winner")
    verdict = coalesce(
        col(match_col).verdict, when(col("host") == "", BLOCK).otherwise(default)
    )
    # Force a sort-merge join: `best_rules` grows with `pages`, but compresses well enough to look broadcastable.
    joined_df = parsed_df.withColumn(key_col, address).join(
        best_rules.toDF(key_col, match_col).hint("merge"), key_col, "left"
    )
    return joined_df.withColumns(
        {"rule": col(match_col).rule, "verdict": verdict}
    ).drop(key_col, match_col)
