"""Tests for the range join between URLs and rules, checked against brute-force matching."""

import random

from tests.llm.support import documents
from tests.support import assert_matches_sql, assert_rows, temporary_conf
from touchline.llm import expected_sql, queries
from touchline.llm.url_rules import RULE_SCHEMA, apply_url_rules


def judged(spark, pages, rules):
    return apply_url_rules(
        documents(spark, pages, "page_id", "url"),
        spark.createDataFrame(rules, RULE_SCHEMA),
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "https://WWW.Example.ORG/en/15?x=/es/#top": (
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org.net/es/": ("example.org.net", "/es/", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/a://b.org/": ("É.com", "/de/a://b.org/", "com/de/", "block"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        f"ftp://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for page_id in (1, 1, None) for url in cases]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "net", "/"),
        (None, "net", "/"),
    ]
    result_df = judged(
        spark, pages, [*queries.URL_RULES, *queries.URL_RULES, *invalid_rules]
    )
    assert_rows(result_df, [(page_id, *cases[url]) for page_id, url in pages])


def test_nested_rules_apply_across_range_partitions_with_skewed_host(spark):
    rng = random.Random(1)

    def make_host():
        return ".".join(
            rng.choices(
                ["a", "ab", "a-b", "b", "é", "🙂", "\uffee"], k=rng.randint(1, 3)
            )
        )

    def make_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            make_host(),
            rng.choice([None, make_path(), make_path()]),
        )
        for _ in range(300)
    ]
    urls = [
        (page_id, make_host() if page_id % 3 else "b.a", make_path())
        for page_id in range(3000)
    ]

    def match_brute_force(url_host, url_path):
        matching_rules = [
            (
                len(rule_host + (rule_path or "")),
                len(rule_host),
                verdict,
                rule_host + (rule_path or ""),
            )
            for verdict, rule_host, rule_path in rules
            if f".{url_host}".endswith(f".{rule_host}")
            and url_path.startswith(rule_path or "")
        ]
        return max(matching_rules)[:1:-1] if matching_rules else (None, "allow")

    with temporary_conf(spark, "spark.sql.shuffle.partitions", 16):
        result_df = judged(
            spark,
            [(page_id, f"http://{host}{path}") for page_id, host, path in urls],
            rules,
        )
        assert_rows(result_df, [(*url, *match_brute_force(*url[1:])) for url in urls])


def test_handles_empty_pages_or_rules(spark):
    assert_rows(judged(spark, [], queries.URL_RULES), [])
    assert_rows(
        judged(spark, [(1, "http://a.org/")], []), [(1, "a.org", "/", None, "allow")]
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sample_dir, expected_sql.URL_VERDICTS
    )
