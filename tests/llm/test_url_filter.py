"""Test URL filter rules against manually derived verdicts. All URLs are synthetic."""

import pytest

from farehouse.llm.queries import URL_RULES
from farehouse.llm.url_filter import apply_url_rules
from farehouse.operators.frames import create_local_dataframe
from tests.llm.texts import make_df

EXTRA_RULES = [
    ("Shop.test", "/cart", "block"),
    ("shop.test", "/cart", "allow"),
    ("a.b.test", None, "block"),
    ("test", "/abc", "allow"),
    (None, "/", "block"),
    ("org", "/", None),
]
LONG_HOST = "a." * 5000 + "net"
LONG_PATH = "/fr" * 5000
CASES = [
    (
        "https://example.com/en/1?x=/de/",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://WWW.Example.COM/en/#top",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "review"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "review"),
    (
        "x://É.net/es/http://y.com/\n",
        "É.net",
        "/es/http://y.com/\n",
        "net/es/",
        "block",
    ),
    ("https://shop.test/cartoon", "shop.test", "/cartoon", "shop.test/cart", "block"),
    ("https://a.b.test/abc", "a.b.test", "/abc", "a.b.test", "block"),
    ("https://example.org/", "example.org", "/", None, "review"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/fr/", "block"),
    ("example.com/en/", "", "", None, "review"),
    ("", "", "", None, "review"),
    (None, "", "", None, "review"),
]


def make_rules_df(spark, rules):
    return create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )


@pytest.mark.parametrize("prefix_digits", [8, 1])
def test_applies_longest_matching_rule_despite_prefix_collisions(spark, prefix_digits):
    pages = make_df(spark, [case[:1] for case in CASES * 2], "url string")
    result_df = apply_url_rules(
        pages, make_rules_df(spark, URL_RULES + EXTRA_RULES), "review", prefix_digits
    )
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(CASES * 2, key=str)


def test_handles_empty_pages_or_rules(spark):
    pages = make_df(spark, [("https://example.com/en/",)], "url string")
    assert (
        apply_url_rules(pages.limit(0), make_rules_df(spark, URL_RULES)).collect() == []
    )
    assert apply_url_rules(pages, make_rules_df(spark, [])).first()[-2:] == (
        None,
        "allow",
    )
