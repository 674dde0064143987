"""Word-level language identification with support for code-switched text.

A linear-chain CRF labels each word from its affixes, its character n-grams and a lexicon, and its
learned transitions resolve ambiguous words from context. Only document-level labels are needed:
code-switched training sequences are synthesized from segments of labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lauter.control import collect_bounded
from lauter.llm.crf import TokenSequences, Crf
from lauter.llm.support.arrays import (
    lengths_to_bounds,
    index_in,
    concat_ranges,
    run_bounds,
    splitmix64,
    slice_texts,
)
from lauter.llm.support.frames import select_texts
from lauter.llm.support.words import Words, code_points, distinct_words, ngram_hashes

UNDETERMINED = "und"

_FEATURE_BITS = 18
_PREDICTION_SCHEMA = "struct<lang_pred:string, score:double, spans:array<struct<lang:string, start:int, end:int>>>"

# Training sequences: mean number of words between language switches, and segments per sequence.
_WORDS_PER_SEGMENT = 16
_SEGMENTS_PER_SEQUENCE = 4
_N_BATCHES = 16


@dataclass(frozen=True)
class Lexicon:
    """Word hashes and their document frequency per language, binned into levels 0 to 3."""

    hashes: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, words: Words, text_labels: np.ndarray, n_labels: int) -> "Lexicon":
        """Build a lexicon. Words in only one text get level 0, so training sees unknown words."""
        hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
        word_text_pairs = np.unique(word_ids << 32 | words.text_numbers())
        doc_freqs = np.zeros((len(hashes), n_labels), np.int32)
        np.add.at(
            doc_freqs,
            (word_text_pairs >> 32, text_labels[word_text_pairs & 0xFFFFFFFF]),
            1,
        )
        levels = np.digitize(doc_freqs, [2, 8, 64]).astype(np.uint8)
        in_vocabulary = levels.any(axis=1)
        return cls(hashes[in_vocabulary], levels[in_vocabulary])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the frequency levels for each word hash, or 0 for out-of-vocabulary words."""
        return np.pad(self.levels, ((0, 1), (0, 0)))[index_in(hashes, self.hashes)]


@dataclass(frozen=True)
class LanguageTagger:
    """A trained language identification model, about 1 MB per language."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    crf: Crf


def train_tagger(
    labelled_df: DataFrame, samples_per_language: int = 1000, snippet_chars: int = 400
) -> LanguageTagger:
    """Train a tagger on `text` and `lang`, ignoring documents with no letters or a null `lang`.

    The model is fitted on a bounded sample: up to `samples_per_language` documents per language,
    each contributing one snippet of `snippet_chars` characters from a pseudorandom offset.
    """
    sample = _sample_per_language(
        labelled_df.filter(F.col("lang").isNotNull()),
        samples_per_language,
        snippet_chars,
    )
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    words = _tokenize(pa.array([row.piece for row in sample], pa.string()))
    lexicon = Lexicon.of(words, labels, len(languages))
    batches = [
        (_featurize_sequences(batch, lexicon), tags)
        for batch, tags in _generate_code_switched_batches(words, labels)
    ]
    crf = Crf.fit(batches, len(languages), 2**_FEATURE_BITS)
    return LanguageTagger(tuple(languages.tolist()), lexicon, crf)


def predict_language(text_col: str, tagger: LanguageTagger) -> Column:
    """Tag each word of a text column with a language and aggregate the tags into a struct.

    `lang_pred` is the language with the largest expected fraction of the words, with ties broken
    alphabetically, and `score` is that fraction. `spans` lists the single-language segments as
    `lang` and character offsets `[start, end)`. Null texts and texts without letters are
    `UNDETERMINED` with score 0 and no spans, as are all texts if the tagger has no languages.
    """
    if not tagger.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            _PREDICTION_SCHEMA
        )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def tag(texts: pa.Array) -> pa.Array:
        # Process in chunks, since the CRF lattice grows with both words and languages.
        chunks = slice_texts(texts, max_bytes=2**24 // (4 + len(tagger.languages)))
        return pa.concat_arrays([_tag_texts(chunk, tagger) for chunk in chunks])

    return tag(_null_unless_contains_letter(text_col))


def identify_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for each row, without a shuffle.

    Duplicate rows are preserved. Empty input gives an empty result.
    """
    predictions = select_texts(documents).withColumn(
        "prediction", predict_language("text", tagger)
    )
    return predictions.select("doc_id", "prediction.*")


def _sample_per_language(
    labelled_df: DataFrame, samples_per_language: int, snippet_chars: int
) -> list[Row]:
    """Collect `lang` and a snippet (`piece`) from the lowest-hash documents of each language.

    Each language's document count gives a hash cutoff, so the scan filters out rows above it.
    """
    sample_hash = F.xxhash64("doc_id", "text")
    lang_counts = collect_bounded(labelled_df.groupBy("lang").count())
    if not lang_counts:
        return []
    lang_count = F.create_map(
        *(F.lit(value) for pair in lang_counts for value in pair)
    )[F.col("lang")]
    start = F.pmod(
        sample_hash, F.greatest(F.length("text") - snippet_chars + 1, F.lit(1))
    ).cast("int")
    snippet = F.substring(
        _null_unless_contains_letter("text"), start + 1, snippet_chars
    ).alias("piece")
    candidates = labelled_df.filter(
        (sample_hash / 2.0**64 + 0.5) * lang_count <= 2 * samples_per_language
    )
    sampled_rows = collect_bounded(
        candidates.select("lang", sample_hash.alias("ticket"), snippet)
        .dropna()
        .distinct()
    )
    by_language = groupby(sorted(sampled_rows), key=lambda row: row.lang)
    return [
        row for _, rows in by_language for row in islice(rows, samples_per_language)
    ]


def _null_unless_contains_letter(text_col: str) -> Column:
    return F.when(F.col(text_col).rlike(r"\p{L}"), F.make_valid_utf8(text_col))


def _tokenize(texts: pa.Array) -> Words:
    return Words.folded(texts, categories="LM")


def _featurize_sequences(words: Words, lexicon: Lexicon) -> TokenSequences:
    """Build CRF input sequences, computing hashed features once per distinct word."""
    hashes = words.hashes()
    unique_indices, word_types = distinct_words(hashes)
    lengths = (words.ends - words.starts)[unique_indices]
    padded_bytes = np.insert(
        words.data[concat_ranges(words.starts[unique_indices], lengths)],
        lengths_to_bounds(lengths),
        32,
    )
    chars = code_points(padded_bytes).astype(np.uint64)
    separators = np.flatnonzero(chars == 32)
    type_ids = np.arange(len(unique_indices))
    left_seps = separators[:-1]
    right_seps = separators[1:]

    levels = lexicon.look_up(hashes[unique_indices]).T + np.uint64(1)
    feature_groups = [
        (values, type_ids) for values in (hashes[unique_indices], *levels)
    ]
    for n in range(1, 6):
        ngrams, ngram_counts = ngram_hashes(chars, n), right_seps - left_seps + 2 - n
        if n <= 3:
            feature_groups.append(
                (
                    ngrams[concat_ranges(left_seps, ngram_counts)],
                    np.repeat(type_ids, ngram_counts),
                )
            )
        else:
            # For longer n-grams, keep only the affixes: those that include a word boundary.
            affix_types = np.flatnonzero(ngram_counts > 1)
            feature_groups += [
                (ngrams[start[affix_types]], affix_types)
                for start in (left_seps, right_seps + 1 - n)
            ]

    multipliers = splitmix64(np.arange(len(feature_groups), dtype=np.uint64)) | 1
    features = [
        (values * multiplier >> 64 - _FEATURE_BITS).view(np.int64)
        for (values, _), multiplier in zip(feature_groups, multipliers, strict=True)
    ]
    feature_types = np.concatenate([group_types for _, group_types in feature_groups])
    return TokenSequences(
        words.bounds, word_types, np.concatenate(features), feature_types
    )


def _generate_code_switched_batches(
    words: Words, text_labels: np.ndarray
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield batches of sequences and word labels, built by concatenating random text segments."""
    rng = np.random.default_rng(0)
    text_indices = words.text_numbers()
    segment_bounds = run_bounds(
        text_indices, np.cumsum(rng.random(len(text_indices)) < 1 / _WORDS_PER_SEGMENT)
    )
    for segments in filter(
        len, np.array_split(rng.permutation(len(segment_bounds) - 1), _N_BATCHES)
    ):
        lengths = np.diff(segment_bounds)[segments]
        word_indices = concat_ranges(segment_bounds[segments], lengths)
        bounds = np.append(
            lengths_to_bounds(lengths)[:-1:_SEGMENTS_PER_SEQUENCE], len(word_indices)
        )
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        yield replace(words, starts=starts, ends=ends, bounds=bounds), text_labels[
            text_indices[word_indices]
        ]


def _tag_texts(texts: pa.Array, tagger: LanguageTagger) -> pa.StructArray:
    words = _tokenize(texts)
    text_indices = words.text_numbers()
    word_counts = words.counts()
    marginals = tagger.crf.marginals(_featurize_sequences(words, tagger.lexicon))
    expected_counts = np.stack(
        [np.bincount(text_indices, column, len(word_counts)) for column in marginals.T]
    )
    lang_names = pa.array([*tagger.languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    span_bounds = run_bounds(text_indices, labels)
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    starts, ends = words.character_offsets(first_words, last_words)
    spans = pa.StructArray.from_arrays(
        [lang_names.take(labels[first_words]), starts, ends], ["lang", "start", "end"]
    )
    return pa.record_batch(
        {
            "lang_pred": lang_names.take(
                np.where(
                    word_counts, expected_counts.argmax(axis=0), len(lang_names) - 1
                )
            ),
            "score": np.minimum(
                expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0
            ),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(first_words, words.bounds), spans
            ),
        }
    ).to_struct_array()
