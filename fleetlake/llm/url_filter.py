"""URL rules that are indexed by their rarest literal token, in built-in functions only.

A token is a run of ASCII letters and digits. If a rule spells one out with a boundary on both
sides, every URL that it fits has that token too. So each rule is filed under the one of its tokens
that the fewest URLs have, and a URL runs only the regular expressions filed under its own tokens.
The rules are a table like any other, and may run to millions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import settle
from fleetlake.operators.joins import lookup_join, tiled_join

ALLOW, BLOCK = "allow", "block"
RULES_PER_BAND = 2048

# A URL is matched as its host, path and query. These stand for the start of a host label and for the end of the host.
_LABEL_START = r"^(?:[^/?]*\.)?"
_HOST_END = r"(?![^/?])"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9_.%-]|\z)"
# Every URL has this token. It indexes the rules that have no other, which are therefore tried on all.
_WILDCARD_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Rules from ``host``, ``path`` and ``verdict``: for a host and its subdomains, where the path starts so.

    Both are taken literally, the path with its case. A null path is empty, and a null host makes no rule.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    return sites.select(
        F.concat(host, path).alias("rule"),
        F.lit(True).alias("is_site"),
        "verdict",
        F.concat(
            F.lit(_LABEL_START),
            _escape_regex(host),
            F.lit(_HOST_END),
            _escape_regex(path),
        ).alias("regex"),
        F.concat(F.lit("."), host, F.lit("/"), path).alias("literal"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Rules from ``pattern`` and ``verdict``. A pattern fits anywhere in host, path and query, in any case.

    As in the filter lists of ad blockers, ``*`` is any text and ``^`` is a separator or the end.
    A leading ``||`` is the start of a host label, and a closing ``|`` is the end.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\||\|\z", ""))
    body = F.replace(
        F.replace(body, F.lit(r"\*"), F.lit(".*")),
        F.lit(r"\^"),
        F.lit(_SEPARATOR_PATTERN),
    )
    start = F.when(pattern.startswith("||"), _LABEL_START).otherwise("")
    end = F.when(pattern.endswith("|"), r"\z").otherwise("")
    return patterns.select(
        pattern.alias("rule"),
        F.lit(False).alias("is_site"),
        "verdict",
        F.concat(F.lit("(?is)"), start, body, end).alias("regex"),
        pattern.alias("literal"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """For each row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, the deciding rule and its ``verdict``.

    ``rules`` come from ``site_rules`` and ``pattern_rules``. The longest fitting site rule decides
    and is told in ``rule``. Without one the longest fitting pattern does, told in ``pattern``, and
    without that the verdict is ``default``. Of equally long rules, one that allows wins, and then
    the first by name. Rules with a null are ignored.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case, and the
    path goes on up to ``?`` or ``#``. Both are empty if the url is null or lacks ``://``. Urls of
    any length are matched whole. Null ids and repeated rows stay as they are, other columns are
    ignored, and no rows give no rows.
    """
    parts = (
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host, path, query = (F.coalesce(part, F.lit("")) for part in parts)
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    urls = urls.withColumn("target", F.concat("host", "path", "query"))

    token = F.explode(
        F.array_append(_extract_tokens(F.col("target"), "[a-z0-9]+"), _WILDCARD_TOKEN)
    ).alias("token")
    url_tokens = settle(urls.select("target").distinct()).select("target", token)
    index = index_rules(rules, url_tokens.groupBy("token").count())
    keys = settle(index.select("token").distinct())
    candidates = tiled_join(
        lookup_join(url_tokens, keys, "token", "left_semi"),
        index,
        "token",
        RULES_PER_BAND,
    )
    best = F.min(
        F.struct(~F.col("is_site"), -F.length("rule"), "verdict", "rule", "is_site")
    ).alias("best")
    decided = (
        candidates.where(F.regexp_like("target", "regex")).groupBy("target").agg(best)
    )
    return lookup_join(urls, decided, "target").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern"),
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Each distinct rule once, under the ``token`` of its own with the lowest ``count`` among the URLs."""
    tokens = _extract_tokens(
        F.col("literal"), r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    )
    token = F.explode(
        F.when(F.size(tokens) > 0, tokens).otherwise(F.lit([_WILDCARD_TOKEN]))
    )
    rarity = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    counted = lookup_join(
        rules.dropna().withColumn("token", token), token_counts, "token"
    )
    return settle(
        counted.groupBy("rule", "is_site", "verdict", "regex").agg(
            F.min(rarity)["token"].alias("token")
        )
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
