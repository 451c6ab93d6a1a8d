import random
import re

import pytest

from skytally.llm.queries import URL_RULES, url_verdicts
from skytally.llm.url_filter import apply_url_rules
from tests.llm.corpus import read_parquet_rows, sort_rows

RULE_SCHEMA = "verdict string, host string, path string"


def brute_force_match_url(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_example_urls_get_expected_verdicts(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://a.net?/es/", "a.net", "", None, "allow"),
        (
            "http://É.net/fr/http://x.com/",
            "É.net",
            "/fr/http://x.com/",
            "net/fr/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
        (
            "x://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
    ]
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert sort_rows(
        apply_url_rules(pages_df, spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    ) == sort_rows(expected)


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_overlapping_and_tied_rules_match_brute_force_for_any_block_size(
    spark, block_bytes
):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("/ab.", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(60)
    ]
    urls = [f"http://{''.join(random_host_and_path())}" for _ in range(500)]
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), block_bytes=block_bytes
    )
    assert sort_rows(verdicts_df) == sort_rows(
        (url, *brute_force_match_url(url, rules)) for url in urls
    )


def test_handles_incomplete_rules_and_default_verdict(spark):
    pages_df = spark.createDataFrame(
        [("http://a.org",), ("http://b.org/",)], "url string"
    )
    rules_df = spark.createDataFrame(
        [("allow", "A.org", None), (None, "b.org", "/"), ("allow", None, "/")],
        RULE_SCHEMA,
    )
    verdicts_df = apply_url_rules(pages_df, rules_df, default="block")
    assert sort_rows(verdicts_df.select("rule", "verdict")) == [
        ("a.org", "allow"),
        (None, "block"),
    ]
    assert (
        apply_url_rules(pages_df, rules_df.limit(0)).where("verdict = 'allow'").count()
        == 2
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("deny", "org", "/")], RULE_SCHEMA)
        )


def test_sample_matches_brute_force(spark, sample_dir):
    pages = read_parquet_rows(sample_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *brute_force_match_url(url, URL_RULES)) for page_id, url in pages
    ]
    assert sort_rows(url_verdicts(spark, sample_dir)) == sort_rows(expected)
