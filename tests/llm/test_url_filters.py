import random
import re

from edgewise.llm import queries
from edgewise.llm.url_filters import apply_url_rules, create_rule_table
from edgewise.plans.frames import create_local_df
from tests.llm.support import (
    conflicting_columns_intact,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

LONG_PATH = "/en/" + "x/" * 200_000
# The username in one of these URLs is synthetic.
URL_VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.NET/en/a?b#c",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://É.net/", "É.net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://a.org/fr/?to=http://b.net/", "a.org", "/fr/", "org/fr/", "allow"),
    ("http://a.net?q=/x", "a.net", "", None, "block"),
    (
        "http://me@example.com.:8080/de/1",
        "me@example.com.:8080",
        "/de/1",
        None,
        "block",
    ),
    (
        f"http://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
]


def make_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def test_handles_edge_case_urls(spark):
    pages = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in URL_VERDICT_CASES] * 2)
    )
    result = apply_url_rules(pages, create_rule_table(spark, queries.URL_RULES))
    assert_rows(
        result.select("url", "host", "path", "rule", "verdict"), URL_VERDICT_CASES * 2
    )
    assert conflicting_columns_intact(result, ["host", "path", "rule", "verdict"])
    assert not re.search("Python|Arrow|NestedLoop", physical_plan(result))


def test_matches_brute_force_with_hash_prefix_collisions_and_tied_rules(
    spark, as_if_large
):
    rng = random.Random(0)

    def generate_url_parts():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/y", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts()) for _ in range(300)
    ]
    url_parts = [generate_url_parts() for _ in range(400)] + [("a.b", "/x")] * 200

    def build_expected_row(host, path):
        matching_rules = [
            (
                len(rule_host + rule_path),
                verdict == "block",
                len(rule_host),
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matching_rules, default=(None, "block"))[-2:]

    invalid_rules = [(None, "a", "/"), ("maybe", "b", "/"), ("allow", None, "/")]
    rules_df = create_local_df(
        spark, rules + invalid_rules, "verdict string, host string, path string"
    )
    result = apply_url_rules(
        make_urls_df(spark, [f"http://{host}{path}" for host, path in url_parts]),
        rules_df,
        "block",
        1,
    )
    assert_rows(result.drop("url"), [build_expected_row(*parts) for parts in url_parts])


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(
            make_urls_df(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    result = apply_url_rules(
        make_urls_df(spark, ["x://a.net/"]), create_rule_table(spark, [])
    )
    assert_rows(result, [("x://a.net/", "a.net", "/", None, "allow")])


def test_sample_matches_sql(spark, sample):
    assert_rows(
        queries.url_filters(spark, sample), run_sql(sample, queries.URL_FILTERS_SQL)
    )
