"""URL filtering tests. All hosts and labels are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from comptoir.llm.queries import URL_RULES
from comptoir.llm.urls import (
    RULE_LIST_SCHEMA,
    MINED_RULES_SCHEMA,
    classify_urls,
    mine_blocking_rules,
)
from comptoir.sources.tables import from_rows
from tests.compare import NO_BROADCAST, rows_of, settings
from tests.llm.corpora import sort_rows, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string"
LONG_PATH = "/" + "/".join(f"p{n}" for n in range(5000))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.example.net/fr/1", "a.example.net", "/fr/1", "net/", "block"),
        (
            "https://WWW.Example.NET/en/x?y=/#z",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=://org/fr/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("x\n://É.org/fr/\na#b", "É.org", "/fr/\na", "org/fr/", "allow"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        (f"http://tie.test{LONG_PATH}", "tie.test", LONG_PATH, "tie.test", "block"),
        ("example.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    rules = [
        *URL_RULES,
        ("TIE.test", None, "block"),
        ("tie.test", "", "allow"),
        (None, None, "block"),
    ]
    pages_df = with_clashing_columns(
        from_rows(spark, [(n, case[0]) for n, case in cases_with_ids], PAGE_SCHEMA)
    )
    with settings(spark, NO_BROADCAST):
        classified_df = classify_urls(
            pages_df,
            from_rows(spark, rules, RULE_LIST_SCHEMA),
            from_rows(spark, [], MINED_RULES_SCHEMA),
        )
        assert rows_of(classified_df.drop("mined_rule")) == sort_rows(
            (n, *case[1:]) for n, case in cases_with_ids
        )


def generate_pages(rng, count):
    """Yield (url, tokens, is_spam, flip_label) for synthetic pages.

    A page is spam if it is on the spam host or its path contains both "free" and "casino".
    flip_label is set for about 2% of pages to simulate label noise.
    """
    for page_id in range(count):
        host = rng.choice(["news", "shop", "wiki", "blog", "spam"])
        words = rng.sample(["free", "casino", "books", "maps", "games", "help"], 2)
        is_spam = host == "spam" or {"free", "casino"} == set(words)
        tokens = [f"host:{host}", "host:test", *(f"path:{word}" for word in words)]
        url = f"https://{host}.test/{'-'.join(words)}/{page_id}"
        yield url, sorted(tokens), is_spam, rng.random() < 0.02


def brute_force(examples):
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, blocked in examples:
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = [
        s
        for s, count in blocked_counts.items()
        if count >= 10 and count / total_counts[s] >= 0.9
    ]
    minimal_rules = sorted(
        s for s in candidates if not any(set(other) < set(s) for other in candidates)
    )
    return [
        (list(s), blocked_counts[s], pytest.approx(blocked_counts[s] / total_counts[s]))
        for s in minimal_rules
    ]


def test_mined_rules_match_brute_force_and_classify_held_out_pages(spark):
    rng = random.Random(15)
    pages = list(generate_pages(rng, 2500))
    labels = [
        (url, is_spam != flip_label) for url, _, is_spam, flip_label in pages[:2000]
    ]
    labels_df = from_rows(
        spark, [*labels, *labels[:50], (None, None)], "url string, blocked boolean"
    )
    rules_df = mine_blocking_rules(labels_df)
    expected = brute_force(
        (tokens, is_spam != flip_label)
        for _, tokens, is_spam, flip_label in pages[:2000]
    )
    assert rows_of(rules_df, "tokens", "support", "confidence") == expected

    held_out_df = from_rows(
        spark, [(n, page[0]) for n, page in enumerate(pages[2000:])], PAGE_SCHEMA
    )
    verdicts = rows_of(
        classify_urls(held_out_df, from_rows(spark, [], RULE_LIST_SCHEMA), rules_df),
        "page_id",
        "verdict",
    )
    assert [verdict == "block" for _, verdict in verdicts] == [
        page[2] for page in pages[2000:]
    ]


def test_similar_long_urls_do_not_cause_itemset_explosion(spark):
    labels = [(f"http://trap.test{LONG_PATH[:300]}/{n}", True) for n in range(20)]
    rules = mine_blocking_rules(
        from_rows(spark, labels, "url string, blocked boolean")
    ).collect()
    assert 0 < len(rules) <= 10 and {len(rule.tokens) for rule in rules} == {1}


@pytest.mark.parametrize("basket_tokens", [10, 6])
def test_mines_rule_from_least_predictive_tokens_of_long_urls(spark, basket_tokens):
    rng = random.Random(18)
    rule_words = ["a", "m", "z"]
    filler_words = [f"{letter}{letter}" for letter in "bcdefghnopqrstu"]
    pages = [(rule_words + rng.sample(filler_words, 13), True) for _ in range(10)]
    pages += [
        (rng.sample(rule_words, 2) + rng.sample(filler_words, 3), False)
        for _ in range(200)
    ]
    labels = [
        (f"x:///{'/'.join(words)}?{n}", blocked)
        for n, (words, blocked) in enumerate(pages)
    ]
    labels_df = from_rows(spark, labels, "url string, blocked boolean")
    rules_df = mine_blocking_rules(labels_df, basket_tokens=basket_tokens)

    expected = brute_force(
        (sorted(f"path:{word}" for word in words), blocked) for words, blocked in pages
    )
    assert (["path:a", "path:m", "path:z"], 10, 1.0) in expected
    assert rows_of(rules_df, "tokens", "support", "confidence") == expected


def test_collapses_thousands_of_always_cooccurring_tokens(spark):
    cases = [("a", LONG_PATH, True), ("a", "", False), ("b", LONG_PATH, False)]
    labels = [
        (f"x://{host}{path}?{n}", blocked)
        for n, (host, path, blocked) in enumerate(cases * 12)
    ]
    rules_df = mine_blocking_rules(
        from_rows(spark, labels, "url string, blocked boolean")
    )
    assert rows_of(rules_df, "tokens", "support") == [(["host:a", "path:p4999"], 12)]


def test_equally_predictive_tokens_each_block_independently(spark):
    labels = [(f"http://spam.test/downloads/{n}", True) for n in range(12)]
    labels += [(f"http://news.test/today/{n}", False) for n in range(12)]
    rules_df = mine_blocking_rules(
        from_rows(spark, labels, "url string, blocked boolean")
    )
    cases = [
        ("http://spam.test/about", "block", ["host:spam"]),
        ("http://wiki.test/downloads", "block", ["path:downloads"]),
        ("http://spam.test/downloads", "block", ["path:downloads"]),
        ("http://news.test/spam", "allow", None),
    ]
    pages_df = from_rows(
        spark, [(n, case[0]) for n, case in enumerate(cases)], PAGE_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, from_rows(spark, [], RULE_LIST_SCHEMA), rules_df
    )
    actual = rows_of(classified_df, "page_id", "verdict", "mined_rule")
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]
