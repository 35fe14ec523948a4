"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from excerpts of its documents. A text
is compressed with every dictionary and assigned the language with the smallest compressed size.
The prediction is rejected if the margin over the runner-up is too small.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from clubtally.llm.corpus import doc_key
from clubtally.llm.tasks import Columns, map_texts
from clubtally.llm.words import TokenizedTexts, as_lists, sizes_to_offsets
from clubtally.operators.ordered import top_n_per_group
from clubtally.sources.workspace import materialize_with_metrics

UNDETERMINED = "und"
# Compress in chunks so that a long text does not end up acting as its own dictionary.
CHUNK_BYTES = 4096
LEVEL = 5
MIN_MATCH = 4
BUCKETS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample.

    Each dictionary is built from `docs_per_language` documents, sampled by hash and truncated to
    `excerpt_chars` each. Fitting fails if there are more than `max_languages` distinct labels.
    """

    docs_per_language: int = 256
    excerpt_chars: int = 512
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content compression dictionary for each language."""

    dictionaries: Mapping[str, bytes]

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries}

    @property
    def languages(self) -> list[str]:
        return sorted(self.dictionaries)

    def sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return compressed sizes, with one row per text and one column per language."""
        chunks = [
            (text_index, text[offset : offset + CHUNK_BYTES])
            for text_index, text in enumerate(texts)
            for offset in range(0, len(text), CHUNK_BYTES)
        ]
        sizes = np.zeros((len(texts), len(self.dictionaries)), np.int64)
        for column, compressor in zip(sizes.T, self._compressors):
            for text_index, chunk in chunks:
                column[text_index] += len(compressor.compress(chunk))
        return sizes

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        max_dict_size = max(map(len, self.dictionaries.values()), default=0)
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=CHUNK_BYTES, dict_size=max_dict_size, min_match=MIN_MATCH
        )

        def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            return zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )

        return [
            build_compressor(self.dictionaries[language]) for language in self.languages
        ]


def fit_languages(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Build a dictionary for every `lang` with at least one text that contains a letter.

    Rows with a null `lang` or no letters are ignored, and duplicate rows count once.
    """
    labelled = docs.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", xxhash64(doc_key()).alias("draw"), "text")
    # Keeping one hash per bucket bounds the number of rows to rank, even for common languages.
    bucket = pmod("draw", lit(BUCKETS_PER_DOCUMENT * sampling.docs_per_language))
    candidates = (
        labelled.groupBy("lang", bucket)
        .agg(F.min("draw").alias("draw"))
        .select("lang", "draw")
    )
    sample_keys, metrics = materialize_with_metrics(
        top_n_per_group(
            candidates, ["lang"], ["draw"], sampling.docs_per_language, "place"
        ),
        n_languages=count_if(col("place") == 1),
    )
    if metrics["n_languages"] > sampling.max_languages:
        raise ValueError(
            f"{metrics['n_languages']} languages exceed {sampling.max_languages}"
        )

    def extract_excerpts(texts: pa.Array) -> Columns:
        return {
            "excerpt": pc.utf8_slice_codeunits(
                _normalize_texts(texts), 0, sampling.excerpt_chars
            )
        }

    sample = labelled.join(broadcast(sample_keys), ["lang", "draw"])
    rows = (
        map_texts(sample, extract_excerpts, "excerpt string", ["lang", "place"])
        .distinct()
        .collect()
    )
    return LanguageModel(
        {
            language: " ".join(row.excerpt for row in language_rows).encode()
            for language, language_rows in groupby(sorted(rows), lambda row: row.lang)
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.02,
    min_score: float = 0.9,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each row's full text, passing through the `carry` columns.

    `best_lang` has the smallest compressed size, with ties broken alphabetically. `margin` is its
    size reduction relative to the runner-up, and `score` is its probability assuming each byte
    saved doubles the odds. `accepted_lang` is `best_lang`, or 'und' if either is below its minimum.

    Both language columns are 'und', with margin and score 0, if the text is null or has no
    letters, or if the model has no languages. Duplicate rows get the same prediction, output
    columns replace `carry` columns of the same name, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = map_texts(
        docs,
        lambda texts: _predict_languages(broadcast_model.value, texts),
        "best_lang string, margin double, score double",
        carry,
    )
    is_confident = (col("margin") >= min_margin) & (col("score") >= min_score)
    accepted_lang = when(is_confident, col("best_lang")).otherwise(UNDETERMINED)
    return predictions.withColumn("accepted_lang", accepted_lang)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> Columns:
    if not model.languages:
        zeros = np.zeros(len(texts))
        return {
            "best_lang": [UNDETERMINED] * len(texts),
            "margin": zeros,
            "score": zeros,
        }
    sizes = model.sizes(_normalize_texts(texts).cast(pa.binary()).to_pylist())
    sorted_sizes = np.sort(sizes, axis=1)
    has_letters = sorted_sizes[:, 0] > 0
    runner_up = sorted_sizes[:, 1] if len(model.languages) > 1 else np.inf
    return {
        "best_lang": np.where(
            has_letters, np.take(model.languages, sizes.argmin(1)), UNDETERMINED
        ),
        "margin": has_letters * (1 - sorted_sizes[:, 0] / np.maximum(runner_up, 1)),
        "score": has_letters / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1),
    }


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Deduplicate each text's words and reduce them to lowercase, space-separated letter runs.

    Symbols, layout and repetition carry no language signal, but would bias the prediction towards
    any dictionary that happens to contain similar content.
    """
    words = TokenizedTexts.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
    )
    has_letter = pc.match_substring_regex(normalized, r"\pL").to_numpy(
        zero_copy_only=False
    )
    keep_mask = has_letter[words.codes] & words.is_first_in_text()
    tokens = pc.ascii_trim_whitespace(normalized).take(words.codes[keep_mask])
    return pc.binary_join(
        as_lists(sizes_to_offsets(keep_mask)[words.offsets], tokens), " "
    )
