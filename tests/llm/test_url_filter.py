"""Test the wildcard automaton against equivalent regular expressions. All hosts are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from quotelab.llm.queries import SITE_RULES
from quotelab.llm.url_filter import UrlRule, WildcardAutomaton, apply_url_rules
from tests.llm.corpus import get_executed_plan, table


def matches_rule(rule, host, path):
    def glob_to_regex(glob):
        return re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".")

    return bool(
        re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host)
        and re.match(glob_to_regex(rule.path), path)
    )


def test_automaton_matches_regex_on_random_globs():
    rng = random.Random(6)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rules = [
        UrlRule(
            "block",
            random_string("aabé.*?", 3, 7),
            rng.choice(["", "/" + random_string("ab/é*?", 0, 6)]),
            rng.randint(0, 1),
        )
        for _ in range(300)
    ]
    rules.append(UrlRule("allow", "a" * 150 + "*b", priority=2))
    urls = [
        (
            random_string("abé.", 0, 8),
            rng.choice(["", "/" + random_string("ab/é.", 0, 8)]),
        )
        for _ in range(1500)
    ]
    urls += [("a" * 150 + "b", ""), ("a" * 149 + "b", "")]
    automaton = WildcardAutomaton(rules)
    expected = [
        next(
            (i for i, rule in enumerate(automaton.rules) if matches_rule(rule, *url)),
            len(rules),
        )
        for url in urls
    ]
    assert (
        automaton.winners(pa.array([f".{host}/{path}" for host, path in urls])).tolist()
        == expected
    )
    assert len(set(expected)) > 30


def test_parses_and_classifies_edge_case_urls(spark):
    long_path = "/fr/" + "x" * 30_000
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/1?q=/de/#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://a.com/x.net/http://b.net/": (
            "a.com",
            "/x.net/http://b.net/",
            None,
            "allow",
        ),
        "://a.org" + long_path: ("a.org", long_path, "org/fr/", "allow"),
    }
    pages = table(
        spark, [(url, 1, 2) for url in cases] * 2, "url string, verdict int, packed int"
    )
    classified_df = apply_url_rules(pages, SITE_RULES)
    rows = classified_df.collect()
    assert len(rows) == 2 * len(cases)
    assert all(
        (row.host, row.path, row.rule, row.verdict, row.packed) == (*cases[row.url], 2)
        for row in rows
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_handles_empty_rules_and_empty_input(spark):
    assert (
        apply_url_rules(table(spark, [("http://a.b/",)], "url string"), [], "block")
        .first()
        .verdict
        == "block"
    )
    assert apply_url_rules(table(spark, [], "url string"), SITE_RULES).collect() == []


@pytest.mark.parametrize(
    "parts", [("maybe", "a.org"), ("block", "a.org/x"), ("block", "a.org", "x")]
)
def test_rejects_malformed_rules(parts):
    with pytest.raises(ValueError):
        UrlRule(*parts)
