"""Test URL rules on hand-written cases and the model on held-out data. All URLs are synthetic."""

import random
import re

from foliomill.llm.urls import UrlModel, classify_urls
from foliomill.operators.frames import create_literal_df
from tests.building import get_physical_plan, number_to_word
from tests.comparing import assert_same_rows
from tests.llm.building import with_conflicting_columns

ALLOWS_ALL = UrlModel((0.0,), -5.0)
BLOCKS_ALL = UrlModel((0.0,), 5.0)
RULES = [
    ("test", "/", "block"),
    ("Good.test", "/en/", "allow"),
    ("good.test", "/en/", "allow"),
    ("tie.example", None, "allow"),
    ("tie.example", "", "block"),
    (None, "/", "block"),
    ("example", "/", None),
]
LONG_PATH = "/" + "é" * 100_000
CASES = [
    (
        "http://A.Good.TEST/en/X?a=/b#c",
        "a.good.test",
        "/en/X",
        "good.test/en/",
        "allow",
    ),
    ("http://good.test/EN/", "good.test", "/EN/", "test/", "block"),
    ("http://notgood.test/en/", "notgood.test", "/en/", "test/", "block"),
    ("http://notgood.test/en/", "notgood.test", "/en/", "test/", "block"),
    ("x://test/", "test", "/", "test/", "block"),
    ("http://tie.example#/", "tie.example", "", "tie.example", "block"),
    ("http://a.test?u=http://b.test/", "a.test", "", None, "allow"),
    ("http://contest/", "contest", "/", None, "allow"),
    ("http://É.example" + LONG_PATH, "É.example", LONG_PATH, None, "allow"),
    ("a.test/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules_df(spark, rows):
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def make_urls_df(spark, rows):
    return create_literal_df(spark, rows, "url string, blocked boolean")


def test_longest_matching_rule_takes_precedence(spark, either_size):
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [case[:1] for case in CASES])
    )
    classified_df = classify_urls(urls_df, make_rules_df(spark, RULES), ALLOWS_ALL)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES
    )
    assert classified_df.first().fitting == "extra"
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(classified_df)
    )


def test_domain_with_many_nested_rules_matches_brute_force(spark, either_size):
    rng = random.Random(31)

    def generate_path(length):
        return "/" + "".join(rng.choices("ab𝔄/", k=length))

    def generate_rule_key():
        return rng.choice(["big.test"] * 8 + ["a.big.test", "test"]), generate_path(
            rng.randint(4, 12)
        )

    rules = {generate_rule_key(): rng.choice(["allow", "block"]) for _ in range(20_000)}

    def classify_brute_force(host, path):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for (domain, prefix), verdict in rules.items()
            if path.startswith(prefix) and f".{host}".endswith(f".{domain}")
        ]
        _, verdict, rule_name = max(matching_rules, default=(0, "allow", None))
        return f"http://{host}{path}", rule_name, verdict

    hosts = ["big.test", "b.a.big.test", "small.test", "big.example"]
    expected = [
        classify_brute_force(rng.choice(hosts), generate_path(rng.randrange(20)))
        for _ in range(300)
    ]
    urls_df = make_urls_df(spark, [row[:1] for row in expected])
    rules_df = make_rules_df(
        spark, [(*rule_key, verdict) for rule_key, verdict in rules.items()]
    )
    classified_df = classify_urls(urls_df, rules_df, ALLOWS_ALL)
    assert_same_rows(classified_df.select("url", "rule", "verdict"), expected)


def test_falls_back_to_model_only_when_no_rule_matches(spark):
    urls_df = make_urls_df(
        spark, [("http://good.test/en/",), ("http://other.example/",)]
    )
    classified_df = classify_urls(urls_df, make_rules_df(spark, RULES), BLOCKS_ALL)
    expected = [("good.test/en/", "allow"), (None, "block")]
    assert_same_rows(classified_df.select("rule", "verdict"), expected)


def test_model_generalises_to_unseen_hosts_and_paths(spark):
    rng = random.Random(12)

    def make_example(index):
        name = number_to_word(10_000 + index)
        topic = rng.choice(["news", "docs", "wiki", "blog"])
        spam_word = rng.choice(["casino", "pills", "jackpot"])
        variants = [
            (name + spam_word, topic),
            (name, f"free-{spam_word}"),
            *[(name, topic)] * 5,
        ]
        host, path = variants[index % 7]
        return f"https://{host}.example/{path}/{rng.randrange(9999)}", index % 7 < 2

    examples = list(map(make_example, range(700)))
    model = UrlModel.fit(
        make_urls_df(spark, [*examples[:400], (None, False), ("x", None)]),
        n_buckets=4096,
    )
    classified_df = classify_urls(
        make_urls_df(spark, examples[400:]), make_rules_df(spark, []), model
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 0.98 * 300


def test_empty_tables(spark):
    model = UrlModel.fit(make_urls_df(spark, []), n_buckets=16)
    classified_df = classify_urls(
        make_urls_df(spark, [("http://a.test/",)]), make_rules_df(spark, []), model
    )
    assert_same_rows(classified_df.select("score", "verdict"), [(0.5, "allow")])
    assert (
        classify_urls(
            make_urls_df(spark, []), make_rules_df(spark, RULES), model
        ).count()
        == 0
    )
