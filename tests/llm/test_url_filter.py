import random

import pytest
from pyspark.sql.functions import lit

from sectorpulse.llm.expected import URL_VERDICTS_SQL
from sectorpulse.llm.queries import URL_RULES, url_filter
from sectorpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_allowed_pages,
    apply_url_rules,
)
from tests.llm.corpus import (
    assert_columns_unchanged,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

# All URLs are synthetic test data.
LONG_PATH = "/es/" + "x/" * 100_000
URL_CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("http://example.com", "example.com", "", None, ALLOW),
    ("http://example.com?to=/en/", "example.com", "", None, ALLOW),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    (
        "http://A.Example.COM/en/1#x/y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
    ("x://É.net/fr/\n?u=http://com/", "É.net", "/fr/\n", "net/fr/", BLOCK),
    (f"://net{LONG_PATH}", "net", LONG_PATH, "net/es/", BLOCK),
]


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample):
    result_df, (columns, expected) = url_filter(spark, sample), run_duckdb_query(
        sample, URL_VERDICTS_SQL, "pages"
    )
    assert result_df.columns == columns and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_handles_edge_case_urls_and_conflicting_column_names(spark):
    pages_df = make_pages_df(spark, [row[0] for row in URL_CASES]).withColumns(
        dict.fromkeys(["host", "RULE", "verdict"], lit(1))
    )
    assert_same_rows(
        collect_sorted_rows(
            apply_url_rules(pages_df, URL_RULES),
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        ),
        URL_CASES,
    )


def test_trie_lookup_matches_linear_rule_scan(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{segment}"
            for segment in rng.choices(["", "x", "xy", "a"], k=rng.randint(0, 3))
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
        for _ in range(120)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(600)):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        best_match = max(
            matches,
            key=lambda rule: (len(rule[0]), rule[1] == BLOCK, rule[0]),
            default=(None, BLOCK),
        )
        expected.append((f"https://{host}{path}", *best_match))
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [row[0] for row in expected]), rules, default=BLOCK
    )
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "url", "rule", "verdict"), expected
    )


def test_filter_drops_blocked_pages_and_preserves_columns(spark):
    pages_df = make_pages_df(spark, ["http://a.net/es/", "http://a.net/de/"])
    assert collect_sorted_rows(filter_allowed_pages(pages_df, URL_RULES), "url") == [
        ("http://a.net/de/",)
    ]
    assert_columns_unchanged(filter_allowed_pages(pages_df, URL_RULES), pages_df)
    assert (
        filter_allowed_pages(make_pages_df(spark, []), URL_RULES).count() == 0
        and filter_allowed_pages(pages_df, []).count() == 2
    )


@pytest.mark.parametrize(
    "rule",
    [("deny", "a", "/"), (BLOCK, "", "/"), (BLOCK, "a", "x"), (BLOCK, "a" * 100, "/")],
)
def test_rejects_malformed_or_oversized_rules(spark, rule):
    with pytest.raises(ValueError):
        apply_url_rules(make_pages_df(spark, []), [UrlRule(*rule)], max_rule_chars=50)
