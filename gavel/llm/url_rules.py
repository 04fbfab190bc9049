"""Match URLs against any number of pattern rules without evaluating every rule on every URL.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. Joining a URL's
tokens to that index yields its candidate rules, and only their regular expressions are evaluated.

A pattern is a host, optionally followed by a path, as in `example.org/es/`. It matches that host
and its subdomains, and its path is matched as a prefix. `*` matches any characters within the host
or the path, and `^` matches any position that is not inside a token. A token is a run of ASCII
letters and digits.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.texts import ascii_lower
from gavel.operators.joins import lookup_join
from gavel.sources.scratch import Scratch
from gavel.sources.tables import create_small_df

_TOKEN = "[A-Za-z0-9]+"
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\\*)"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a small DataFrame of rules from `(action, pattern, priority)` tuples."""
    return create_small_df(spark, rules, "action string, pattern string, priority int")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matched `pattern`, `priority` and `verdict`.

    `rules` has the columns `action`, `pattern` and `priority`. Matching rules are ranked by highest
    priority, then longest pattern, then `block` before `allow`, then pattern in descending
    alphabetical order. If no rule matches, the verdict is `default`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased.
    The path runs from there to `?`, `#` or the end. Both are empty if the URL is null, empty or has
    no `://`. Long URLs are not truncated. All rows are preserved, including duplicates and null
    ids. Rules with a null action or pattern are ignored, and a null priority ranks lowest. Other
    columns are ignored. Empty `pages` produces no rows; empty `rules` gives every page `default`.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    page = F.struct(
        F.col(id_column).alias("page_id"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    pages = pages.select(page.alias("page"))
    host_and_path = F.concat("page.host", "page.path")
    url_tokens = pages.withColumn(
        "token", F.explode(_extract_tokens(host_and_path, _TOKEN))
    )

    rule_index = index_rules(rules, url_tokens, scratch)
    rank = F.struct(
        "priority", F.length("pattern").alias("length"), "action", "pattern"
    )
    best_matches = (
        lookup_join(url_tokens, rule_index, ["token"])
        .filter(F.rlike(host_and_path, F.col("regex")))
        .groupBy("page")
        .agg(F.max(rank).alias("rule"))
    )
    return lookup_join(pages, scratch.keep(best_matches), ["page"], "left").select(
        "page.*",
        "rule.pattern",
        "rule.priority",
        F.coalesce("rule.action", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each distinct rule with its `regex` and its least frequent `token` in `url_tokens`."""
    rule_columns = ["action", "pattern", "priority"]
    rules = rules.select(*rule_columns).dropna(subset=["action", "pattern"])
    host = ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    # Paths match by prefix, so a trailing token may be partial. Appending `*` excludes it.
    glob = F.concat(host, F.when(path == "", "/").otherwise(path), F.lit("*"))
    rule_tokens = scratch.keep(
        rules.withColumn("token", F.explode(_extract_tokens(glob, _WHOLE_TOKEN)))
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    occurrences = lookup_join(
        url_tokens.select("token"), distinct_tokens, ["token"], "left_semi"
    )
    frequencies = scratch.keep(occurrences.groupBy("token").count())
    token_rank = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return scratch.keep(
        lookup_join(rule_tokens, frequencies, ["token"], "left")
        .groupBy(*rule_columns)
        .agg(F.min(token_rank)["token"].alias("token"))
        .withColumn("regex", _build_rule_regex(host, path))
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    def to_regex(part: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(part, r"[\p{Punct}&&[^*^]]", r"\\$0")
        with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
        return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))

    return F.concat(
        F.when(host.startswith("*"), r"(?s)\A").otherwise(r"(?s)\A(?:[^/]*\.)?"),
        to_regex(host, "[^/]*"),
        F.when(path == "", r"(?:/|\z)").otherwise(to_regex(path, ".*")),
    )
