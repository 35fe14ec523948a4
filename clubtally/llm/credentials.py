"""Secret scanning that links the parts of a credential, using only Spark SQL functions.

A credential has parts in up to three roles: identifier, secret and endpoint. Strong patterns are
reported wherever they match. Weak patterns, such as a username, a URL or any long random string,
are too common to report on their own. They are reported only if an interval join finds a nearby
match with a complementary role in the same scope (a paragraph or configuration section).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clubtally.llm.corpus import doc_key, text_or_empty
from clubtally.operators.joins import join_dimension
from clubtally.sources.workspace import materialize

MAX_LINK_DISTANCE = 200
COMPLEMENTARY_ROLES = {
    "identifier": ["secret"],
    "secret": ["identifier", "endpoint"],
    "endpoint": ["secret"],
}


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part.

    The reported span is the only capture group in `pattern`, which must end the match.
    `markers` are a prefilter: text containing none of them cannot match, so the regex is skipped.
    """

    kind: str
    role: str | None
    pattern: str
    markers: tuple[str, ...] = ("",)
    min_length: int = 1
    is_strong: bool = False


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


# This order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        markers=(":", "="),
        min_length=6,
        is_strong=True,
    ),
    Detector(
        "access",
        "identifier",
        "(AKIA[A-Z0-9]+)",
        ("AKIA",),
        min_length=20,
        is_strong=True,
    ),
    Detector("hex", "secret", "([0-9a-f]{24,})", is_strong=True),
    Detector(
        "account",
        "identifier",
        _assignment_pattern(
            "user(?:_?name)?|login|account|(?:client|app|key)_?id", "[A-Za-z0-9@_.-]+"
        ),
        markers=(":", "="),
    ),
    Detector(
        "passphrase",
        "secret",
        _assignment_pattern(
            "(?<![a-z])(?:pwd|pass(?:phrase)?|pin|auth|key)",
            "[!#-&*+./0-9=?-Z^_a-z~-]+",
        ),
        markers=(":", "="),
        min_length=4,
    ),
    Detector(
        "opaque",
        "secret",
        r"(?<![\w+/.-])(?=[\w+/-]{20})"
        r"(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])([\w+/-]+={0,2})",
    ),
    Detector(
        "url_user", "identifier", r"://([\w.%-]++)(?=:[\w.%!$*+=~-]++@)", ("://",)
    ),
    Detector(
        "url_password", "secret", r"://[\w.%-]*+:([\w.%!$*+=~-]++)(?=@)", ("://",)
    ),
    Detector(
        "url_host",
        "endpoint",
        r"://(?:[\w.%!$*+=~:-]++@)?([\w.-]*\w(?::\d+)?)",
        ("://",),
    ),
    Detector(
        "host",
        "endpoint",
        _assignment_pattern(
            "host(?:name)?|server|endpoint", r"(?![\w+.-]++://)[\w.-]*\w(?::\d+)?"
        ),
        markers=(":", "="),
    ),
)
# A blank line or a `[section]` header.
SCOPE_BREAK = Detector("scope", None, r"(\n)(?=[\x20\t\r]*+\n|\[[\w\x20.-]++\])")


def find_credentials(docs_df: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of its secrets and linked credential parts.

    A span has a `kind`, a `role`, `start` and exclusive `end` offsets in code points, and an
    `is_linked` flag, set if a complementary match is within `reach` code points. It covers only
    the value; the full match, which may include a key name, begins at `match_start`. Matches of
    one kind are leftmost and non-overlapping. Spans are sorted by start, then `DETECTORS` order.

    Null and empty texts have no spans, and runtime is linear in text length. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    scanned_df = materialize(_scan(docs_df))
    matches_df = _explode_matches(
        scanned_df.where(size("matches") > 0).dropDuplicates(["doc_key"])
    )
    span = struct("start", "detector", "end", "role", "is_linked", "match_start")
    spans_df = (
        _flag_linked_matches(matches_df, reach)
        .where(col("is_linked") | _detector_attribute("is_strong"))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )

    def to_output_span(span: Column) -> Column:
        fields = ("role", "start", "end", "is_linked", "match_start")
        field_cols = (span[field].alias(field) for field in fields)
        return struct(
            _detector_attribute("kind", span["detector"]).alias("kind"), *field_cols
        )

    return join_dimension(
        scanned_df.select("doc_key"), spans_df, "doc_key", "left"
    ).select(
        "doc_key.doc_id",
        coalesce(transform("spans", to_output_span), array()).alias("spans"),
    )


def _scan(docs_df: DataFrame) -> DataFrame:
    """Return each row's `matches` from all detectors, plus scope breaks if anything matched."""
    matches = concat(
        *(_extract_matches(detector, idx) for idx, detector in enumerate(DETECTORS))
    )
    with_breaks = concat("found", _extract_matches(SCOPE_BREAK, len(DETECTORS)))
    return (
        docs_df.select(doc_key(), text_or_empty())
        .withColumn("found", matches)
        .select("doc_key", when(size("found") > 0, with_breaks).alias("matches"))
    )


def _extract_matches(detector: Detector, detector_idx: int) -> Column:
    """Extract a detector's matches, each with its `advance` (distance from the previous match's
    end to its own), its `match_length` and the `length` of its value.

    Spark's regex extraction returns no offsets. The pattern is therefore extended to consume all
    text since the previous match, so a cumulative sum of the lengths gives the end offsets.
    """
    pattern = lit(rf"\G(?s:.*?)({detector.pattern})")
    has_marker = lit(False)
    for marker in detector.markers:
        has_marker |= col("text").contains(marker)

    def to_lengths(match: Column) -> Column:
        lengths = (length(match[name]).alias(name) for name in groups)
        return struct(lit(detector_idx).alias("detector"), *lengths)

    groups = ("advance", "match_length", "length")
    captures = (
        regexp_extract_all("text", pattern, i).alias(name)
        for i, name in enumerate(groups)
    )
    has_match = has_marker & col("text").rlike(detector.pattern)
    return when(has_match, transform(arrays_zip(*captures), to_lengths)).otherwise(
        array()
    )


def _explode_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per match of at least `min_length`, with its offsets, `role` and `scope`."""
    detector_window = Window.partitionBy("doc_key", "detector").orderBy("serial")
    doc_window = Window.partitionBy("doc_key").orderBy("start")
    return (
        scanned_df.select("doc_key", posexplode("matches").alias("serial", "match"))
        .select("doc_key", "serial", "match.*")
        .withColumn("end", F.sum("advance").over(detector_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("role", _detector_attribute("role"))
        .withColumn("scope", count_if(isnull("role")).over(doc_window))
        .where(isnotnull("role") & (col("length") >= _detector_attribute("min_length")))
        .select("doc_key", "scope", "detector", "role", "start", "end", "match_start")
    )


def _flag_linked_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Add `is_linked`: whether a complementary match in the same scope is within `reach`.

    The interval join is binned by text offset. Matches are first aggregated to one bounding range
    per bin and role, which avoids a pairwise join on files with thousands of keys. A match's search
    range is wider than a bin, so it overlaps a bounding range only if it overlaps a match in it.
    """

    def explode_bins(margin: int) -> Column:
        lower = col("start") - margin
        upper = col("end") + margin
        return explode(sequence(floor(lower / (reach + 1)), floor(upper / (reach + 1))))

    bounds_df = (
        matches_df.withColumn("cell", explode_bins(0))
        .groupBy("doc_key", "scope", "cell", col("role").alias("complement"))
        .agg(F.min("start").alias("from"), F.max("end").alias("to"))
    )
    complements = create_map(
        *(lit(x) for entry in COMPLEMENTARY_ROLES.items() for x in entry)
    )
    is_in_range = (col("from") <= col("end") + reach) & (
        col("to") >= col("start") - reach
    )
    return (
        matches_df.withColumn("cell", explode_bins(reach))
        .withColumn("complement", explode(complements[col("role")]))
        .join(bounds_df, ["doc_key", "scope", "cell", "complement"], "left")
        .groupBy(*matches_df.columns)
        .agg((count_if(is_in_range) > 0).alias("is_linked"))
    )


def _detector_attribute(name: str, detector_idx: Column | str = "detector") -> Column:
    """Look up an attribute of the detector at the given index; null for a scope break."""
    return get(lit([getattr(detector, name) for detector in DETECTORS]), detector_idx)
