"""Test URL verdicts against hand-written cases and brute-force matching. All URLs are synthetic."""

from itertools import product
from random import Random

from casedesk.llm.queries import URL_RULES
from casedesk.llm.url_rules import apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

RULES_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]

LONG_HOST = "a." * 20_000 + "net"
EXPECTED = [
    (
        "http://Example.COM/en/1?x=/fr/",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "https://a.www.example.com/en/#",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
    ("://É.net/fr/\n://b.com/", "É.net", "/fr/\n://b.com/", "net/fr/", "block"),
    (f"ftp://{LONG_HOST}/es/", LONG_HOST, "/es/", "net/es/", "block"),
    ("x.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_parsing_and_rule_precedence_with_duplicate_rows_and_extra_columns(spark):
    pages_df = spark.createDataFrame([row[:1] for row in EXPECTED * 2], "url string")
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages_df), spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    )
    assert_same_rows(verdicts_df.select(*RESULT_COLUMNS).collect(), EXPECTED * 2)
    assert verdicts_df.first().site == "mine"


def test_matches_brute_force_with_hash_prefix_collisions(large):
    rng = Random(6)
    hosts = [
        ".".join(labels) for n in (1, 2, 3) for labels in product("abcde", repeat=n)
    ]
    paths = ["", "/", "/x", "/xy", "/x/", "/y/z"]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    expected = []
    for host, path in rng.sample(list(product([*hosts, "q.a.b.c"], paths)), 500):
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    rules += [(None, "/", "allow"), ("", "", "allow"), ("q.a.b.c", "/y/z", None)]
    pages_df = large.createDataFrame([row[:1] for row in expected], "url string")
    verdicts_df = apply_url_rules(
        pages_df, large.createDataFrame(rules, RULES_SCHEMA), "block", prefix_bytes=1
    )
    assert_same_rows(verdicts_df.select(*RESULT_COLUMNS).collect(), expected)


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = spark.createDataFrame([("http://a/",)], "url string")
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert apply_url_rules(pages_df, empty_rules_df).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    assert (
        apply_url_rules(
            pages_df.limit(0), spark.createDataFrame(URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
