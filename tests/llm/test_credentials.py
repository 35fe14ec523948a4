# All keys, passwords and hosts in this file are fake test data.
import hashlib
import random
import re
from collections import Counter

from clubtally.llm import queries
from clubtally.llm.credentials import find_credentials
from tests.llm.support import documents, generate_text
from tests.support import tuples

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE_SECRET = "madeUp/0" * 5
HEX_SECRET = "0123abcd" * 3
ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_strong_spans(text: str | None, group: int = 1) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(
        find_credentials(documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(span.kind, text[span.start : span.end], span.is_linked) for span in row.spans]
        for row, text in zip(rows, texts, strict=True)
    ]


def test_strong_spans_match_reference_regex_scan(spark, no_broadcast):
    fragments = [
        "Token",
        "API_KEY",
        "paſſwd",
        "secret",
        ":",
        " = ",
        "'",
        "abc",
        "😀",
        "\n\n",
        " ",
    ]
    fragments += [ACCESS_KEY, ACCESS_KEY[:19], HEX_SECRET, HEX_SECRET[:12], "token="]
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, HEX_SECRET),
        (None, ACCESS_KEY),
        rows[0],
        rows[0],
    ]
    rows += [
        (202, f"{generate_text(1, 100_000)} token={HEX_SECRET} " + "a" * 100_000),
        (203, f"{HEX_SECRET} " * 3_000),
    ]
    actual = Counter(
        (
            row.doc_id,
            *((s.kind, s.start, s.end) for s in row.spans if s.kind in STRONG_PATTERNS),
        )
        for row in find_credentials(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, *find_strong_spans(text)) for doc_id, text in rows
    )


def test_weak_spans_require_complementary_span_in_same_scope(spark):
    cases = {
        f"see {OPAQUE_SECRET}": [],
        "user = ann, at https://db.example.com/x": [],
        f"{ACCESS_KEY}\n{OPAQUE_SECRET}": [
            ("access", ACCESS_KEY, True),
            ("opaque", OPAQUE_SECRET, True),
        ],
        f"{ACCESS_KEY}\n \n{OPAQUE_SECRET}": [("access", ACCESS_KEY, False)],
        "[one]\nuser=ann\n[two]\npwd=abcd\nhost=db.example.com:5432": [
            ("passphrase", "abcd", True),
            ("host", "db.example.com:5432", True),
        ],
        "sql://ann:madeup@db.example.com/x": [
            ("url_user", "ann", True),
            ("url_password", "madeup", True),
            ("url_host", "db.example.com", True),
        ],
        f"{HEX_SECRET} {OPAQUE_SECRET}": [("hex", HEX_SECRET, False)],
    }
    assert detect_spans(spark, list(cases)) == list(cases.values())


def test_max_link_distance_is_exact_across_bucket_boundaries(spark):
    layouts = [(offset, gap) for offset in range(12) for gap in (1, 10, 11, 25)]
    texts = [
        f"{' ' * offset}{ACCESS_KEY}{' ' * gap}{OPAQUE_SECRET}"
        for offset, gap in layouts
    ]
    texts += [
        f"{' ' * offset}{OPAQUE_SECRET}{' ' * gap}{ACCESS_KEY}"
        for offset, gap in layouts
    ]
    span_counts = [len(spans) for spans in detect_spans(spark, texts, reach=10)]
    assert span_counts == [1 + (gap <= 10) for _, gap in layouts] * 2


def test_corpus_span_counts_and_digests_match_reference(
    spark, medium_dir, corpus_texts
):
    def compute_expected(text: str) -> tuple:
        spans = find_strong_spans(text, group=0)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = tuples(queries.linked_credentials(spark, medium_dir))
    assert {row[0]: row[1:5] for row in actual} == {
        doc_id: compute_expected(text) for doc_id, text in corpus_texts.items()
    }
    assert any(row[5] for row in actual)


def test_serialized_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{HEX_SECRET}"',
        f"{HEX_SECRET}api_key:abcdef",
        "secret=short",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = ["assign:2:35,hex:11:35", "hex:0:25,assign:24:38", "", ""]
    result_df = queries.linked_credentials(spark, str(tmp_path))
    assert [row[4:6] for row in tuples(result_df)] == [
        (hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for serialized in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(documents(spark, [])).count() == 0
