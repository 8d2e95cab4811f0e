import random
import re

import duckdb
import pytest

from salesloom.errors import ColumnError
from salesloom.llm.jobs import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from salesloom.llm.url_rules import apply_url_rules
from salesloom.sources.tables import table_path
from tests.support import assert_same_rows, rows

RULES_SCHEMA = "verdict string, host string, path string"


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def brute_force(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
        default=None,
    )
    return (
        url,
        host,
        path,
        best_rule and best_rule[1] + best_rule[2],
        best_rule[0] if best_rule else "block",
    )


def test_url_verdicts_match_reference_sql(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(medium_tables, "pages")).create_view("pages")
        assert_same_rows(
            url_verdicts(spark, medium_tables), conn.sql(URL_VERDICTS_SQL).fetchall()
        )


def test_nested_rules_across_many_ranges_match_brute_force(as_if_large):
    # Generate hosts and paths from only a few segments so that rules nest deeply.
    rng = random.Random(5)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "/x!", "/😀"], k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(300)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(1_000)] + [
        "http://a.a/x"
    ] * 500
    result_df = apply_url_rules(
        pages(as_if_large, urls),
        as_if_large.createDataFrame(rules, RULES_SCHEMA),
        "block",
        range_rows=100,
    )
    assert_same_rows(result_df, [brute_force(url, rules) for url in urls])


def test_edge_case_urls_and_rules(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.COM/en/x?to=http://a.net/es/",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "http://É.net/es/" + "x" * 100_000,
            "É.net",
            "/es/" + "x" * 100_000,
            "net/es/",
            "block",
        ),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.org", "a.org", "", "org", "block"),
    ]
    edge_case_rules = [
        ("block", "ORG", None),
        ("block", None, "/"),
        (None, "com", "/EN"),
    ]
    rules_df = spark.createDataFrame([*URL_RULES, *edge_case_rules], RULES_SCHEMA)
    result_df = apply_url_rules(
        pages(spark, [row[0] for row in expected]).selectExpr(
            "1 AS verdict", "url", "2 AS head"
        ),
        rules_df,
    )
    assert result_df.columns == ["url", "head", "host", "path", "rule", "verdict"]
    assert_same_rows(result_df.drop("head"), expected)
    bare_hosts_df = apply_url_rules(
        pages(spark, ["http://me@a.net.:80/es/"]), rules_df, bare_hosts=True
    )
    assert rows(bare_hosts_df.select("host", "verdict")) == [("a.net", "block")]


def test_empty_tables_and_unknown_verdicts(spark):
    pages_df = pages(spark, ["http://a.net/es/"])
    rules_df = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    assert rows(
        apply_url_rules(pages_df, rules_df.where("false")).select("rule", "verdict")
    ) == [(None, "allow")]
    assert rows(apply_url_rules(pages_df.where("false"), rules_df)) == []
    with pytest.raises(ColumnError, match="verdict"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("deny", "net", "/")], RULES_SCHEMA)
        )
