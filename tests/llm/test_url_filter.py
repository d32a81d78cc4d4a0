"""Tests for indexed URL rule matching, including a comparison with brute-force matching."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import jobs, spec_sql
from fleetlake.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
)
from tests.llm.corpus import with_clashing_columns

pytestmark = pytest.mark.usefixtures("side_by_side")


def page_table(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string")


def rule_table(spark, sites=(), patterns=()):
    site_rules = build_site_rules(
        spark.createDataFrame(list(sites), "host string, path string, verdict string")
    )
    return site_rules.unionByName(
        build_pattern_rules(
            spark.createDataFrame(list(patterns), "pattern string, verdict string")
        )
    )


def test_site_rules_handle_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 200_000
    cases = {
        "https://WWW.Example.ORG/es/1?a#b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino-x.org/": ("casino-x.org", "/", "org/", "allow"),
        "http://casino-x.net/": ("casino-x.net", "/", None, "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?next=.com/de/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.net/x.com/de/": ("É.net", "/x.com/de/", None, "allow"),
        "x\n://a\n.com/de/\n://b": ("a\n.com", "/de/\n://b", "com/de/", "block"),
        f"://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *[(None, "http://example.org/en/17")] * 2]
    sites = [*jobs.SITES, *jobs.SITES, (None, "/", "block")]
    rules = rule_table(spark, sites, [("||casino-", "block"), (None, "block")])
    classified_df = classify_urls(
        with_clashing_columns(page_table(spark, rows)), rules
    ).drop("pattern")
    assert_same_rows(
        collect_rows(classified_df), [(page_id, *cases[url]) for page_id, url in rows]
    )


def test_pattern_syntax_and_tie_breaking(spark):
    block_patterns = ["||ads.", "/banner/*/img^", ".exe|", "(a+", "/tie/a"]
    rules = rule_table(
        spark,
        patterns=[
            *((pattern, "block") for pattern in block_patterns),
            ("tie/ab", "allow"),
        ],
    )
    cases = {
        "http://x.ADS.net/": ("||ads.", "block"),
        "http://roads.net/ads.": (None, "review"),
        "http://x.net/Banner/1/2/img?size=3": ("/banner/*/img^", "block"),
        "http://x.net/banner/1/img": ("/banner/*/img^", "block"),
        "http://x.net/banner/1/imgs": (None, "review"),
        "http://x.net/a.exe#top": (".exe|", "block"),
        "http://x.net/a.exe/b": (None, "review"),
        "http://x.net/(a+b)": ("(a+", "block"),
        "http://x.net/tie/ab": ("tie/ab", "allow"),
    }
    classified_df = classify_urls(
        page_table(spark, enumerate(cases)), rules, default="review"
    )
    assert collect_by_key(classified_df, "page_id", "pattern", "verdict") == dict(
        enumerate(cases.values())
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "A", "1", ".", "/", "-", "?", "é"]

    def random_text(max_fragments: int, *extra_fragments: str) -> str:
        return "".join(
            rng.choices([*fragments, *extra_fragments], k=rng.randint(3, max_fragments))
        )

    patterns = [
        (
            rng.choice(["", "||"]) + random_text(7, "*", "^") + rng.choice(["", "|"]),
            "block",
        )
        for _ in range(600)
    ]
    sites = [
        (
            rng.choice(["a", "b.a", "ab", "1"]),
            rng.choice([None, "/", "/a", "/b/"]),
            "allow",
        )
        for _ in range(9)
    ]
    targets = {page_id: random_text(14) for page_id in range(1_000)}
    rules = rule_table(spark, sites, patterns)
    classified_df = classify_urls(
        page_table(
            spark, ((page_id, f"x://{target}") for page_id, target in targets.items())
        ),
        rules,
    )

    def lowercase_host(target: str) -> str:
        host = target.replace("?", "/").split("/")[0]
        return host.lower() + target[len(host) :]

    all_rules = F.array(
        *(
            F.struct(*map(F.lit, row))
            for row in rules.select("is_site", "rule", "regex").collect()
        )
    )
    matching_rules = F.filter(
        all_rules, lambda rule: F.regexp_like("url", rule["col3"])
    ).alias("fitting")
    normalized_df = page_table(
        spark,
        ((page_id, lowercase_host(target)) for page_id, target in targets.items()),
    )
    expected = {
        page_id: min(
            ((not is_site, -len(rule), rule) for is_site, rule, _ in matches),
            default=[None],
        )[-1]
        for page_id, matches in normalized_df.select(
            "page_id", matching_rules
        ).collect()
    }
    assert len(set(expected.values())) > 50
    assert (
        collect_by_key(
            classified_df.withColumn("rule", F.coalesce("rule", "pattern")),
            "page_id",
            "rule",
        )
        == expected
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_counts = spark.createDataFrame(
        [("com", 90), ("shop", 20), ("de", 40), ("x", 1)], "token string, count long"
    )
    rules = rule_table(
        spark,
        [("shop.com", "/de/x", "block")],
        [("x*shop/de/com.", "block"), ("sho*", "block")],
    )
    expected = {"shop.com/de/x": "shop", "x*shop/de/com.": "de", "sho*": ""}
    assert collect_by_key(index_rules(rules, token_counts), "rule", "token") == expected


def test_empty_tables(spark):
    assert (
        classify_urls(page_table(spark, []), rule_table(spark, jobs.SITES)).count() == 0
    )
    classified_df = classify_urls(
        page_table(spark, [(1, "http://a/b")]), rule_table(spark)
    )
    assert collect_rows(classified_df) == [(1, "a", "/b", None, "allow", None)]


def test_job_matches_reference_sql(spark, large_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, large_dir), spec_sql.URL_VERDICTS, large_dir
    )
