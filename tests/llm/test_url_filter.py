import random
from collections import Counter
from fnmatch import fnmatchcase

import pytest

from tests.llm.corpora import collect_row_counts
from wardstar.llm.recipe import URL_RULES
from wardstar.llm.url_filter import UrlRule, apply_url_rules

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.com/en/a?b/#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.org/a.net/fr/", "example.org", "/a.net/fr/", None, "allow"),
    ("http://example.org/a.net//fr/", "example.org", "/a.net//fr/", None, "allow"),
    ("x://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
    ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
    (
        "http://a.net/fr/" + "x" * 10**6,
        "a.net",
        "/fr/" + "x" * 10**6,
        "net/fr/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls):
    return spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, host int, rule int"
    )


def test_production_rules(spark):
    result_df = apply_url_rules(pages(spark, [case[0] for case in CASES]), URL_RULES)
    assert collect_row_counts(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES)


def test_combined_globs_match_per_rule_fnmatch(spark):
    rng = random.Random(5)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    rules = [
        UrlRule(
            rng.choice(["allow", "block"]),
            "a" + random_string("ab.é*?", 4),
            "/" + random_string("ab/中*?", 5),
        )
        for _ in range(80)
    ]
    url_parts = [
        (random_string("ab.é", 6), "/" + random_string("ab/中", 7)) for _ in range(2000)
    ]
    expected = Counter()
    for host, path in url_parts:
        matching_rules = (
            rule
            for rule in rules
            if fnmatchcase(f".{host}", f"*.{rule.host}")
            and fnmatchcase(path, f"{rule.path}*")
        )
        best_match = max(
            matching_rules,
            key=lambda r: (len(r.name), r.verdict == "block"),
            default=None,
        )
        expected[
            host,
            path,
            best_match and best_match.name,
            best_match.verdict if best_match else "block",
        ] += 1
    assert len({rule for _, _, rule, _ in expected}) > 20
    result_df = apply_url_rules(
        pages(spark, [f"s://{h}{p}" for h, p in url_parts]), rules, default="block"
    )
    assert collect_row_counts(result_df, "host", "path", "rule", "verdict") == expected


def test_empty_rules_empty_input_and_invalid_verdict(spark):
    assert collect_row_counts(
        apply_url_rules(pages(spark, ["s://a/"]), []), "rule", "verdict"
    ) == {(None, "allow"): 1}
    assert apply_url_rules(pages(spark, []), URL_RULES).collect() == []
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(pages(spark, []), [UrlRule("deny", "com")])
