"""Tests for URL rules and path templates. All hosts are made up."""

from tests.llm.corpora import (
    collect_sorted,
    sort_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from workgauge.llm import queries
from workgauge.llm.urls import Rule, TreeSettings, classify_urls


def collect_url_verdicts(spark, labelled_urls, *columns, **options):
    """Classify each (url, is_bad) pair and return the requested columns in input order."""
    rows = [(i, *page) for i, page in enumerate(labelled_urls)]
    pages_df = spark.createDataFrame(rows, "page_id int, url string, is_bad boolean")
    return [
        row[1:]
        for row in sorted(
            collect_sorted(
                classify_urls(with_conflicting_columns(pages_df), **options),
                "page_id",
                *columns,
            )
        )
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/a#b": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/x": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://a.com?u=http://b.net/es/": ("a.com", "", None, "allow"),
        "://net/fr/\n#": ("net", "/fr/\n", "net/fr/", "block"),
        "x://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://a.org" + "/b" * 20_000: ("a.org", "/b" * 20_000, None, "allow"),
    }
    pages = [(url, None) for url in cases]
    settings = TreeSettings(max_depth=2)
    result = collect_url_verdicts(
        spark,
        pages,
        "host",
        "path",
        "rule",
        "verdict",
        rules=queries.URL_RULES,
        settings=settings,
    )
    assert result == list(cases.values())


def test_templates_generalise_merge_and_block_unseen_urls(spark):
    usernames = generate_text("names", 40).split()
    pages = [
        (f"x://a.org/user/{name}/{leaf}", leaf == "ads")
        for name in usernames
        for leaf in ("ads", "posts")
    ]
    pages += [
        (f"x://b.org/{section}/{i}.html", section == "tag")
        for section in ("tag", "news")
        for i in range(300)
    ]
    pages += [
        (f"x://c.org/{language}/page{i}", False)
        for language in ("de", "en", "fr")
        for i in range(20)
    ]
    pages += [
        (f"x://c.org/{language}/print{i}", True)
        for language in ("de", "en", "fr")
        for i in range(4)
    ]
    pages += [
        ("x://d.org/once/1", True),
        *((f"x://b.org/blog/{i}.html", None) for i in range(30)),
    ]
    unseen_cases = {
        "x://a.org/user/newcomer/ads": ("a.org/user/*/ads", "block"),
        "x://a.org/user/newcomer/posts": ("a.org/user/*/posts", "allow"),
        "x://b.org/tag/777.html?page=2": ("b.org/tag/{n}.html", "block"),
        "x://b.org/tag/888.html": ("b.org/tag/{n}.html", "allow"),
        "x://b.org/news/777.html": ("b.org/news/{n}.html", "allow"),
        "x://b.org/blog/777.html": ("b.org/blog/{n}.html", "allow"),
        "x://c.org/de/print9": ("c.org/{alike}/print{n}", "block"),
        "x://d.org/once/2": ("d.org/*/*", "allow"),
        "x://e.org/tag/777.html": ("e.org/*/*", "allow"),
    }
    pages = [(url, None) for url in unseen_cases] + pages
    result = collect_url_verdicts(
        spark, pages, "template", "verdict", rules=[Rule("allow", "b.org", "/tag/888")]
    )
    assert result[: len(unseen_cases)] == list(unseen_cases.values()) and len(
        result
    ) == len(pages)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "x://a.net/es/", None), (1, "x://a.net/es/", None), (None, None, True)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, is_bad boolean")
    verdicts = collect_sorted(
        classify_urls(pages_df, queries.URL_RULES), "page_id", "verdict"
    )
    assert verdicts == [(1, "block"), (1, "block"), (None, "allow")]
    assert classify_urls(pages_df.limit(0)).isEmpty()


def test_url_verdicts_follow_longest_matching_rule_on_sample_data(spark, samples):
    verdicts_df = queries.url_verdicts(spark, str(samples / "sf0.01"))
    result = collect_sorted(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert sort_rows(row[:1] for row in result) == sort_rows(
        sample_rows(samples, "pages", "page_id")
    )
    for _, host, path, rule_name, verdict in result:
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        assert rule_name == max(matching_rules, key=len, default=None)
        assert verdict in (
            [matching_rules[rule_name]] if rule_name else ["allow", "block"]
        )
