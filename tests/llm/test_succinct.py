import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clubtally.llm.fm_index import FmIndex
from clubtally.llm.wavelet import WaveletMatrix
from clubtally.llm.words import sizes_to_offsets

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts_strategy = st.lists(
    st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=6
)


def flatten_with_lengths(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int64), np.array(
        [len(seq) for seq in sequences]
    )


def occurs_in_any(pattern: list[int], texts: list[list[int]]) -> bool:
    return any(bytes(pattern) in bytes(text) for text in texts)


@deterministic_settings
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 70_000), max_size=80), st.integers(1, 4)
)
def test_deserialized_wavelet_matrix_matches_source_array(values, n_repeats):
    values = np.array(values * n_repeats, np.int64)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values).to_bytes(), len(values))
    assert matrix.values().tolist() == values.tolist()
    assert matrix.access(np.arange(len(values))).tolist() == values.tolist()
    query_values = np.array([*values[:3], 0, 3, -1, 1 << 20])
    assert matrix.count(query_values).tolist() == [
        (values == value).sum() for value in query_values
    ]
    for value in query_values.tolist():
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
    starts = np.arange(len(values))
    range_minima = matrix.minimum(
        np.stack([starts, np.minimum(starts + 5, len(values))])
    )
    assert range_minima.tolist() == [
        values[start : start + 5].min() for start in starts
    ]


@deterministic_settings
@given(texts_strategy, st.lists(st.integers(0, 3), max_size=14), st.integers(0, 6))
def test_matching_statistics_return_longest_matching_suffix_lengths(
    texts, query, limit
):
    ends = np.arange(len(query) + 1)
    match_lengths = FmIndex.of(*flatten_with_lengths(texts)).matching_statistics(
        np.array(query, np.int64), np.zeros_like(ends), ends, np.full_like(ends, limit)
    )
    assert match_lengths.tolist() == [
        max(
            (
                n
                for n in range(end + 1)
                if occurs_in_any(query[end - n : end], texts[:limit])
            ),
            default=0,
        )
        for end in ends
    ]


@deterministic_settings
@given(texts_strategy, st.integers(1, 5))
def test_long_matches_cover_exactly_the_windows_seen_in_earlier_texts(texts, width):
    codes, sizes = flatten_with_lengths(texts)
    limits = np.arange(len(sizes))
    matches = FmIndex.of(codes, sizes).long_matches(
        codes, sizes_to_offsets(sizes), limits, width
    )
    assert {
        (text_index, pos)
        for text_index, start, end in matches.T
        for pos in range(start, end - width + 1)
    } == {
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
        if occurs_in_any(text[pos : pos + width], texts[:text_index])
    }
