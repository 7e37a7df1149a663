"""The hash-prefix join matches brute-force evaluation of every rule. All URLs are synthetic."""

import random

from fillgate.llm.queries import URL_RULES
from fillgate.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(3)


def test_matches_hosts_and_paths_including_edge_case_urls(spark):
    long_host = "a." * 5000 + "org"
    long_path = "/b" * 50_000
    cases = [
        (
            "HTTP://M.Example.ORG/es/a?x=/en/",
            "m.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/123#top",
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?to=/es/", "example.org", "", None, ALLOW),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", BLOCK),
        (f"http://{long_host}{long_path}", long_host, long_path, "org/", ALLOW),
        ("file:///de/", "", "/de/", None, ALLOW),
        *((url, "", "", None, ALLOW) for url in ("example.com/de/", "", None, None)),
    ]
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [case[0] for case in cases]), "digest", "Rule"
    )
    result_df = filter_urls(urls_df, create_rules_df(spark, URL_RULES))
    result_rows = result_df.collect()
    assert_rows_equal(
        [(r.url, r.host, r.path, r.rule, r.verdict) for r in result_rows], cases
    )
    assert_columns_preserved(result_df, result_rows, ["doc", "digest", "_input_0"])


def test_handles_hash_prefix_collisions_and_host_skew(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)

    def random_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    def evaluate_rules(host, path):
        matches = [
            (
                len(domain + prefix),
                len(domain),
                verdict == BLOCK,
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[3:] if matches else (None, "review")

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_path()) for _ in range(150)]
    host_paths = [random_host_path() for _ in range(600)] + [("a.b", "/x")] * 300
    urls_df = make_urls_df(
        spark, [f"https://{host}{path}" for host, path in host_paths]
    )
    result_df = filter_urls(
        urls_df, create_rules_df(spark, rules), default="review", prefix_bytes=1
    )
    assert_rows_equal(
        result_df.drop("url"), [(*pair, *evaluate_rules(*pair)) for pair in host_paths]
    )


def test_handles_incomplete_rules_and_empty_inputs(spark):
    rules_df = create_rules_df(
        spark, [(BLOCK, "A.com", None), (None, "b.com", "/"), (BLOCK, None, "/")]
    )
    urls_df = make_urls_df(spark, ["http://a.com", "http://b.com/"])
    assert_rows_equal(
        filter_urls(urls_df, rules_df).select("rule", "verdict"),
        [("a.com", BLOCK), (None, ALLOW)],
    )
    assert_rows_equal(
        filter_urls(urls_df, create_rules_df(spark, [])).select("verdict"),
        [(ALLOW,)] * 2,
    )
    assert filter_urls(make_urls_df(spark, []), rules_df).isEmpty()
