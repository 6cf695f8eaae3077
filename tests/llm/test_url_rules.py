"""Tests for URL classification with allow/block lists and mined rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jobmetrics.llm.queries import url_verdicts
from jobmetrics.llm.url_rules import classify_urls, mine_rules
from tests.comparison import assert_same_rows, rows_of

PAGE_SCHEMA = "page_id long, url string"
LABELLED_URL_SCHEMA = "url string, verdict string"
URL_LIST_SCHEMA = "host string, path string, verdict string"


def mine_rules_brute_force(
    examples: list[tuple], min_count: int, min_confidence: float, rule_tokens: int = 3
) -> list[tuple]:
    """Mine pruned association rules by counting all itemsets in (url, verdict, tokens) examples."""

    def get_itemsets(tokens: tuple) -> list[tuple]:
        sizes = range(1, rule_tokens + 1)
        return [
            itemset for size in sizes for itemset in combinations(sorted(tokens), size)
        ]

    itemset_counts = Counter(
        itemset for *_, tokens in examples for itemset in get_itemsets(tokens)
    )
    rule_counts = Counter(
        (s, verdict) for _, verdict, tokens in examples for s in get_itemsets(tokens)
    )
    rules = {
        itemset: (verdict, count / itemset_counts[itemset])
        for (itemset, verdict), count in rule_counts.items()
        if count >= min_count and count / itemset_counts[itemset] >= min_confidence
    }
    return [
        (
            list(itemset),
            verdict,
            confidence,
            rule_counts[itemset, verdict] / len(examples),
        )
        for itemset, (verdict, confidence) in rules.items()
        if all(
            rules[s][1] < confidence
            for s in get_itemsets(itemset)
            if s in rules and s != itemset
        )
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        (
            "HTTP://M.Example.COM/en/1?q=/#f",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/a\nb#/", "net", "/es/a\nb", "net/es/", "block"),
        ("://É.net/fr/?u=http://a.com/", "É.net", "/fr/", "net/fr/", "block"),
        (f"http://{'a.' * 50_000}com/", f"{'a.' * 50_000}com", "/", "com/", "allow"),
        ("http://a.net/es", "a.net", "/es", None, None),
        ("http://a.com?x/", "a.com", "", None, None),
        ("http://a.com:80/", "a.com:80", "/", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ] * 2
    pages = spark.createDataFrame([(None, url) for url, *_ in cases], PAGE_SCHEMA)
    result = url_verdicts(spark, {"pages": pages})
    listed_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    assert_same_rows(
        result.select("host", "path", "rule", listed_verdict), [c[1:] for c in cases]
    )
    assert {row.verdict for row in result.collect()} == {"allow", "block"}


def test_mined_rules_match_brute_force_reference(spark):
    rng, examples = random.Random(0), []
    for i in range(400):
        host = rng.choice("abc")
        topic = rng.choice("xyz")
        key = rng.choice("pq")
        blocked = (host, topic) == ("a", "x") or host == "b" and rng.random() < 0.93
        tokens = f"host:{host}", f"path:{topic}", f"query:{key}"
        url = f"http://{host}/{topic}/{i}?{key}"
        examples.append((url, "block" if blocked else "allow", tokens))

    labelled = spark.createDataFrame(
        [row[:2] for row in examples * 2] + [("x", None)], LABELLED_URL_SCHEMA
    )
    mined = mine_rules(labelled, min_support=0.05, min_confidence=0.9)
    assert_same_rows(mined.drop("anchor"), mine_rules_brute_force(examples, 20, 0.9))

    urls = ["http://new.a/1/x", "http://a/y", "http://other/x", "http://safe.a/x", None]
    pages = spark.createDataFrame(enumerate(urls), PAGE_SCHEMA)
    pages = pages.withColumns(
        {name: F.lit(0) for name in ("verdict", "key", "row", "best")}
    )
    url_list = spark.createDataFrame(
        [("safe.a", "", "allow"), (None, "/", "block")], URL_LIST_SCHEMA
    )
    result = classify_urls(pages, url_list, mined).select(
        "page_id", "rule", "mined_rule", "verdict"
    )
    assert sorted(rows_of(result)) == [
        (0, None, "host:a path:x", "block"),
        (1, None, "host:a path:y", "allow"),
        (2, None, None, "allow"),
        (3, "safe.a", None, "allow"),
        (4, None, None, "allow"),
    ]


@pytest.mark.parametrize("rule_tokens", [1, 2, 3, 4])
def test_mining_uses_all_tokens_of_long_urls(spark, rule_tokens):
    rng, examples = random.Random(1), []
    for i in range(150):
        words = rng.sample("abcdefghijklmnopqrst", rng.randint(1, 19))
        blocked = {"a", "k", "t"} <= set(words)
        url = f"http://h{i}/{'/'.join(words)}"
        examples.append(
            (url, "block" if blocked else "allow", [f"path:{w}" for w in words])
        )

    labelled = spark.createDataFrame([row[:2] for row in examples], LABELLED_URL_SCHEMA)
    mined = mine_rules(
        labelled, min_count=25, min_confidence=0.6, rule_tokens=rule_tokens
    )
    expected = mine_rules_brute_force(examples, 25, 0.6, rule_tokens)
    assert expected
    assert_same_rows(mined.drop("anchor"), expected)


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"w{i}" for i in range(60))
    verdicts = {"spam": "block", "news": "allow"}
    rows = [
        (f"http://{host}/{path}/{n}", v)
        for host, v in verdicts.items()
        for n in range(50)
    ]
    mined = mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA)).select(
        "antecedent", "verdict"
    )
    assert_same_rows(mined, [(["host:spam"], "block"), (["host:news"], "allow")])


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(url_verdicts(spark, {"pages": spark.createDataFrame([], PAGE_SCHEMA)}))
        == []
    )
