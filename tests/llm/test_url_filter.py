"""Tests for URL filtering. All hosts and paths are made up."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from playmart.llm.queries import LISTED_URLS_SQL, URL_RULES, url_verdicts
from playmart.llm.url_filter import ALLOW, BLOCK, ListRule, classify_urls, mine_rules
from tests.helpers import assert_matches_sql, collect_multiset, make_df, collect_rows
from tests.llm.corpus import make_word


def make_pages_df(spark, rows):
    extra_columns = dict.fromkeys(
        ("host", "path", "rule", "verdict", "tokens", "listed"), lit("extra")
    )
    return make_df(spark, "page_id bigint, url string", rows).withColumns(extra_columns)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "a/" * 50_000
    expected = {
        "https://WWW.Example.com/en/A?x=/1#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/fr/x://org/\n": ("net", "/fr/x://org/\n", "net/fr/", BLOCK),
        f"http://example.net{long_path}": ("example.net", long_path, "net/es/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, ALLOW),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(expected), *[(None, "http://example.com/EN/")] * 2]
    result_df = classify_urls(make_pages_df(spark, rows), URL_RULES)
    assert collect_multiset(result_df) == Counter(
        (page_id, *expected[url], None, None) for page_id, url in rows
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [ListRule(ALLOW, "a.test"), ListRule(BLOCK, "test", "/b/")]
    assert collect_rows(
        classify_urls(make_pages_df(spark, [(1, "http://a.test/b/")]), rules), "verdict"
    ) == [(BLOCK,)]


def test_empty_input(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).collect() == []


@pytest.mark.parametrize("max_tokens", [2, 8])
def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    spark, max_tokens
):
    rng = random.Random(6)
    baskets = [set(rng.sample("abcdefgh", rng.randint(1, 5))) for _ in range(1500)]
    rows = [
        (basket, basket >= set("ab") or basket >= set("cde") or rng.random() < 0.2)
        for basket in baskets
    ]
    total_blocked = sum(blocked for _, blocked in rows)
    expected_rules = {}
    for itemset in (
        itemset for size in range(1, 6) for itemset in combinations("abcdefgh", size)
    ):
        labels = [blocked for basket, blocked in rows if basket.issuperset(itemset)]
        if sum(labels) >= max(0.02 * total_blocked, 0.9 * len(labels)):
            if not any(set(antecedent) < set(itemset) for antecedent in expected_rules):
                expected_rules[itemset] = pytest.approx(
                    (sum(labels) / total_blocked, sum(labels) / len(labels))
                )

    labelled_rows = [
        *((sorted(basket), blocked) for basket, blocked in rows),
        *[(["a", "b"], None)] * 100,
    ]
    examples_df = spark.createDataFrame(
        labelled_rows, "tokens array<string>, blocked boolean"
    )
    rules_df = mine_rules(examples_df, min_confidence=0.9, max_tokens=max_tokens)
    assert {
        tuple(rule["items"]): (rule.support, rule.confidence)
        for rule in rules_df.collect()
    } == expected_rules
    assert {("a", "b"), ("c", "d", "e")} <= expected_rules.keys()


def test_mines_rule_from_least_predictive_tokens_of_long_url(spark):
    filler_tokens = sorted(map(make_word, range(40)))
    allowed_baskets = [[*filler_tokens, "x"], [*filler_tokens, "y"]] * 5 + [
        ["x"],
        ["y"],
    ] * 50
    rows = [([*filler_tokens, "x", "y"], True)] * 20 + [
        (tokens, False) for tokens in allowed_baskets
    ]
    rules_df = mine_rules(
        spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    )
    assert [
        (rule["items"], rule.support, rule.confidence) for rule in rules_df.collect()
    ] == [(["x", "y"], 1, 1)]


def test_mined_rules_generalize_to_unseen_hosts(spark):
    rng = random.Random(7)

    def make_example():
        adjective = rng.choice(["free", "city", "daily"])
        noun = rng.choice(["bets", "news", "maps"])
        return f"http://{adjective}-{make_word(rng.randrange(2000))}.test/{noun}/1", (
            adjective,
            noun,
        ) == ("free", "bets")

    # This URL alone has far too many frequent itemsets to enumerate.
    long_url_example = (
        "http://spam.test/" + "/".join(map(make_word, range(3000, 3060))),
        True,
    )
    labels_df = spark.createDataFrame(
        [make_example() for _ in range(900)] + [long_url_example] * 450,
        "url string, blocked boolean",
    )
    urls, expected_blocked = zip(
        *(make_example() for _ in range(200)), long_url_example
    )
    verdicts = dict(
        collect_rows(
            classify_urls(make_pages_df(spark, enumerate(urls)), [], labels_df),
            "page_id",
            "verdict",
        )
    )
    assert (
        tuple(verdicts[page_id] == BLOCK for page_id in range(len(urls)))
        == expected_blocked
    )


def test_mines_rules_from_query_strings_fragments_and_numbers(spark):
    expected_rules = {
        "http://a.test/p?ref=casino": "query:casino",
        "http://a.test/p?ref=news": None,
        "http://a.test/p#poker": "fragment:poker",
        "http://a.test/casino/poker#top": None,
        "http://888.a.test/p": "host:888",
        "http://123.a.test/p": None,
        "http://win24.test/p": "host:win24",
        "http://24.win.test/p": None,
        **{f"http://slots{number}.test/p": "host:slots" for number in range(5)},
    }
    examples = [
        (url, bool(rule))
        for url, rule in expected_rules.items()
        for _ in range(1 if "slots" in url else 5)
    ]
    labels_df = spark.createDataFrame(examples, "url string, blocked boolean")
    result_df = classify_urls(
        make_pages_df(spark, enumerate(expected_rules)), [], labels_df
    )
    assert dict(collect_rows(result_df, "page_id", "mined_rule")) == dict(
        enumerate(expected_rules.values())
    )


def test_query_matches_reference_sql_and_rules(spark, generated):
    result_df = url_verdicts(spark, generated)
    assert_matches_sql(
        result_df.select("page_id", "host", "path", "rule"), generated, LISTED_URLS_SQL
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in result_df.collect():
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.mined_rule else ALLOW
        )
