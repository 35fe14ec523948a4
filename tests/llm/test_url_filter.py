import random
from collections import Counter

import pyarrow as pa
import pytest

from clubtally.llm import plain_sql, queries
from clubtally.llm.bloom import BloomCascade
from clubtally.llm.url_filter import filter_urls
from tests.llm.support import run_reference_sql, documents
from tests.support import create_df, tuples, create_typed_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def count_url_verdicts(
    spark, urls: list[str | None], rules: list[tuple], **options
) -> Counter:
    pages_df = documents(spark, [(None, url) for url in urls], PAGES_SCHEMA)
    result_df = filter_urls(
        pages_df, create_typed_df(spark, RULES_SCHEMA, rules), **options
    )
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()
    return Counter(tuples(result_df.select("url", "host", "path", "rule", "verdict")))


def test_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    keys = [f"key-{i}" for i in range(30_000)]
    members_df, universe_df = (
        create_df(spark, "key", zip(values))
        for values in (keys[:3_000], keys[1_000:] * 2)
    )
    cascade = BloomCascade.build(members_df, universe_df)
    assert cascade.contains(pa.array(keys)).tolist() == [
        i < 3_000 for i in range(len(keys))
    ]
    assert len(cascade.levels) > 2 and cascade.n_bytes < 2 * 3_000
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(members_df, universe_df, max_bytes=100)


def test_handles_edge_case_urls(spark):
    rules = [("ORG", "/", "allow"), ("a.org", "/é", "block"), ("net", "", "block")]
    rules += [("net", "", "allow")]
    long_path = "/é" + "x" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.org/é", "", "", None, "allow"),
        ("http://a.org", "a.org", "", None, "allow"),
        ("http://a.org?/é", "a.org", "", None, "allow"),
        ("http://aa.org/é", "aa.org", "/é", "org/", "allow"),
        ("http://a.org/É", "a.org", "/É", "org/", "allow"),
        ("http://Ü.A.org/é/#x://net", "Ü.a.org", "/é/", "a.org/é", "block"),
        (f"://a.org{long_path}", "a.org", long_path, "a.org/é", "block"),
        *[("x://net", "net", "", "net", "block")] * 2,
    ]
    assert count_url_verdicts(spark, [row[0] for row in expected], rules) == Counter(
        expected
    )


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "cc", "ab"], k=rng.randint(1, max_length))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(150)
    }
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(1_000)):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        rule_name, verdict = longest_match and "".join(longest_match), rules.get(
            longest_match, "block"
        )
        expected.append((f"https://{host}{path}?q", host, path, rule_name, verdict))
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert count_url_verdicts(
        spark, [row[0] for row in expected], rule_rows, default="block"
    ) == Counter(expected)


def test_handles_empty_pages_or_rules(spark):
    assert count_url_verdicts(spark, [], [("org", "/", "block")]) == Counter()
    assert list(count_url_verdicts(spark, ["x://org/"], [])) == [
        ("x://org/", "org", "/", None, "allow")
    ]


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("org", "x", "block"), ("org", "/", "ban")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="invalid URL rule"):
        count_url_verdicts(spark, [], [rule])


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    verdicts = tuples(queries.url_verdicts(spark, medium_dir))
    assert verdicts == run_reference_sql(medium_dir, plain_sql.URL_VERDICTS)
