"""Language identification for documents that may mix languages.

A document is modelled as a mixture: each word comes from one language, with a likelihood given by
that language's character n-grams. Expectation-maximisation estimates the mixture weights, and a
language is added to the document's set only if the log-likelihood gain exceeds a penalty
(after Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    chunk_slices,
)
from starmart.llm.tasks import chunks, map_chunks, prepare_session, sanitize_text
from starmart.llm.words import LETTERS, TokenizedTexts
from starmart.session import materialized

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
HASH_BUCKET_BITS = 16
SMOOTHING = 0.05
# Caps how much one word can count against a language, since it may be a name or a loanword.
MIN_LIKELIHOOD = 1e-4
TOLERANCE = 0.05
MAX_ITERATIONS = 200
_VALUES_PER_CHUNK = 1 << 18
_LETTER_PATTERN = regex.compile(r"\p{L}")
_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods indexed by n-gram order, hash bucket and language (1 MB per language).

    ``usual`` holds the mean log-likelihood over the training texts, by order and language.
    """

    languages: list[str]
    log_likelihoods: np.ndarray
    known_letters: np.ndarray
    usual: np.ndarray


@dataclass(frozen=True)
class LanguagePenalty:
    """The log-likelihood gain required to add another language to a document's mixture."""

    per_language: float = 10.0
    per_word: float = 0.02


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the n-gram counts of every document with a language label and at least one letter.

    Counts are pre-aggregated per task, so a dominant language does not become a hot key. To bound
    the model size, more than ``max_languages`` distinct labels raise ``ValueError``.
    """
    prepare_session(docs.sparkSession)
    labelled_docs = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    partial_counts = labelled_docs.mapInArrow(
        _count_ngrams, "lang string, cell long, count double"
    )
    total_counts = partial_counts.groupBy("lang", "cell").agg(
        F.sum("count").alias("count")
    )
    with materialized(total_counts, "ngram_counts") as ngram_counts:
        labels = ngram_counts.select("lang").distinct().limit(max_languages + 1)
        languages = sorted(row.lang for row in labels.collect())
        if len(languages) > max_languages:
            raise ValueError(f"{lang_col} has more than {max_languages} values")
        counts_table = ngram_counts.toArrow()

    counts = np.zeros((MAX_NGRAM_ORDER << HASH_BUCKET_BITS, len(languages)))
    lang_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[counts_table["cell"].to_numpy(), lang_indices] = counts_table[
        "count"
    ].to_numpy()
    counts = counts.reshape(MAX_NGRAM_ORDER, 1 << HASH_BUCKET_BITS, len(languages))
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Share one smoothing floor across languages, so that an unseen n-gram favours none of them.
    floor = SMOOTHING / np.median(totals, axis=2, keepdims=True) if languages else 1.0
    log_likelihoods = np.log1p(counts / totals / floor).astype(np.float32)
    mean_log_likelihoods = (counts / totals * log_likelihoods).sum(axis=1)
    return LanguageModel(
        languages, log_likelihoods, counts[0].any(axis=1), mean_log_likelihoods
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    penalty: LanguagePenalty = LanguagePenalty(),
    with_fit: bool = False,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` to every row, without a shuffle.

    ``mixture`` lists the selected languages with their shares of the words, largest first, and
    ``lang_pred`` is the top one. Ties go to the label that sorts first. ``score`` is its share,
    discounted when an unselected language fits similarly well or letters were unseen in training.
    A text that is null or has no letter gets ``und``, 0 and an empty list, as does every text if
    the model has no languages. Texts are never truncated, duplicate rows are preserved, existing
    output columns are overwritten, and empty input gives empty output.

    ``with_fit`` adds :func:`language_fit` as ``fit`` in the same pass. Computing it separately
    would need a second Python worker per task, which the executor keeps alive for all later jobs.
    """
    field_names = _PREDICTION_TYPE.names
    schema = "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
    if with_fit:
        field_names, schema = [*field_names, "fit"], f"{schema}, fit double"

    def predict_chunk(chunk: pa.Array) -> pa.Array:
        texts = chunk.to_pylist()
        fields = pa.array(
            list(_predict_languages(texts, model, penalty)), _PREDICTION_TYPE
        ).flatten()
        if with_fit:
            fields.append(pa.array(_compute_fit_scores(texts, model)))
        return pa.StructArray.from_arrays(fields, field_names)

    prediction = map_chunks(
        docs.sparkSession, sanitize_text(text_col), predict_chunk, schema
    )
    return docs.withColumns({name: prediction[name] for name in field_names})


def language_fit(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> Column:
    """Score the absolute likelihood of a text's words, each under its best-fitting language.

    The log-likelihood of a word's longest n-grams is normalised by the language's training mean,
    then averaged over the words. Words with a digit are treated as numbers or codes and excluded.
    Text similar to the training data scores about 1, and text with no known n-gram scores 0.
    """
    return map_chunks(
        docs.sparkSession,
        sanitize_text(text_col),
        lambda texts: pa.array(_compute_fit_scores(texts.to_pylist(), model)),
        "double",
    )


def fit_mixture(
    likelihoods: np.ndarray, to_beat: float = -np.inf
) -> tuple[np.ndarray, float]:
    """Run EM on a word-by-language matrix and return the mixture weights and log-likelihood.

    The gradient gives an upper bound on the remaining gain. Iteration stops early once that bound
    is negligible or too small to reach ``to_beat``.
    """
    num_words, num_languages = likelihoods.shape
    weights = np.full(num_languages, 1 / num_languages)
    for _ in range(MAX_ITERATIONS):
        mixture_likelihoods = likelihoods @ weights
        gradient = (1 / mixture_likelihoods) @ likelihoods / num_words
        weights = weights * gradient
        log_likelihood = np.log(mixture_likelihoods).sum()
        max_gain = num_words * np.log(gradient.max())
        if max_gain < TOLERANCE or log_likelihood + max_gain <= to_beat:
            break
    return weights, log_likelihood


def select_languages(
    likelihoods: np.ndarray, monolingual_scores: np.ndarray, penalty: LanguagePenalty
) -> tuple[list[int], np.ndarray]:
    """Return the indices and mixture weights of the languages whose gain exceeds the penalty.

    Greedy selection starts from the best single language. The others are tried by descending
    weight in the full mixture, whose log-likelihood is an upper bound for any subset.
    """
    min_gain = penalty.per_language + penalty.per_word * len(likelihoods)
    selected = [int(monolingual_scores.argmax())]
    weights = np.ones(1)
    score = monolingual_scores.max()
    full_weights, full_score = fit_mixture(likelihoods, to_beat=score + min_gain)
    for language in np.argsort(-full_weights, kind="stable").tolist():
        if full_score <= score + min_gain:
            break
        if language not in selected:
            candidate = sorted([*selected, language])
            candidate_weights, candidate_score = fit_mixture(
                likelihoods[:, candidate], to_beat=score + min_gain
            )
            if candidate_score > score + min_gain:
                selected = candidate
                weights = candidate_weights
                score = candidate_score
    return selected, weights


def _predict_languages(
    texts: list[str], model: LanguageModel, penalty: LanguagePenalty
) -> Iterator[tuple]:
    words = TokenizedTexts(texts, LETTERS)
    codes, unique_indices = _factorize_words(words)
    log_likelihoods, known_ratios = _score_words(words, unique_indices, model)
    likelihoods = np.exp(log_likelihoods)
    for text, start, end in zip(texts, words.offsets, words.offsets[1:], strict=False):
        if not model.languages or not _LETTER_PATTERN.search(text):
            yield UNDETERMINED, 0.0, []
            continue
        doc_codes = codes[start:end]
        monolingual_scores = np.ones(len(doc_codes)) @ log_likelihoods.take(
            doc_codes, axis=0
        )
        selected, weights = select_languages(
            likelihoods.take(doc_codes, axis=0), monolingual_scores, penalty
        )
        ranked = sorted(
            zip(selected, weights.tolist(), strict=True), key=lambda pair: -pair[1]
        )
        (primary, primary_weight), secondary = ranked[0], [
            language for language, _ in ranked[1:]
        ]
        monolingual_scores[secondary] = -np.inf
        odds = np.exp(monolingual_scores - monolingual_scores.max())
        score = (
            primary_weight
            * odds[primary]
            / odds.sum()
            * known_ratios[doc_codes].sum()
            / len(doc_codes)
        )
        mixture = [(model.languages[language], weight) for language, weight in ranked]
        yield model.languages[primary], min(float(score), 1.0), mixture


def _compute_fit_scores(texts: list[str], model: LanguageModel) -> np.ndarray:
    words = TokenizedTexts(texts, LETTERS)
    codes, unique_indices = _factorize_words(words)
    word_scores = np.empty(len(unique_indices))
    baselines = np.where(model.usual > 0, model.usual, 1)
    chunk_size = _VALUES_PER_CHUNK // max(len(model.languages), 1)
    for chunk, offsets, buckets_by_order in _iter_ngram_buckets(
        words, unique_indices, chunk_size
    ):
        lengths = np.diff(offsets)
        max_orders = np.minimum(lengths, MAX_NGRAM_ORDER) - 1
        orders = np.repeat(max_orders, lengths)
        log_likelihoods = model.log_likelihoods[
            orders, np.choose(orders, buckets_by_order)
        ]
        ratios = np.add.reduceat(log_likelihoods, offsets[:-1]) / baselines[max_orders]
        word_scores[chunk] = ratios.max(axis=1, initial=0) / (lengths - max_orders)
    digits = TokenizedTexts(texts, r"\p{N}").points
    is_digit_free = (digits[words.starts - 1] == 0) & (digits[words.ends] == 0)
    row_indices = offsets_to_row_indices(words.offsets)[is_digit_free]
    score_sums = np.bincount(row_indices, word_scores[codes[is_digit_free]], len(texts))
    return score_sums / np.maximum(np.bincount(row_indices, minlength=len(texts)), 1)


def _score_words(
    words: TokenizedTexts, word_indices: np.ndarray, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log-likelihoods relative to its best language, and known-letter ratio."""
    log_likelihoods = np.empty((len(word_indices), len(model.languages)))
    known_ratios = np.empty(len(word_indices))
    chunk_size = _VALUES_PER_CHUNK // max(len(model.languages), 1)
    for chunk, offsets, buckets_by_order in _iter_ngram_buckets(
        words, word_indices, chunk_size
    ):
        lookups = zip(model.log_likelihoods, buckets_by_order, strict=True)
        position_scores = sum(table.take(buckets, axis=0) for table, buckets in lookups)
        # Each n-gram order models the whole word, so orders are averaged rather than multiplied.
        log_likelihoods[chunk] = (
            np.add.reduceat(position_scores, offsets[:-1]) / MAX_NGRAM_ORDER
        )
        known_counts = np.add.reduceat(
            model.known_letters[buckets_by_order[0]], offsets[:-1], dtype=np.int64
        )
        known_ratios[chunk] = known_counts / (np.diff(offsets) - 2)
    log_likelihoods -= log_likelihoods.max(axis=1, keepdims=True, initial=0)
    return np.maximum(log_likelihoods, np.log(MIN_LIKELIHOOD)), known_ratios


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(
        lambda: np.zeros((MAX_NGRAM_ORDER, 1 << HASH_BUCKET_BITS))
    )
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunks(texts):
                _accumulate_ngram_counts(
                    TokenizedTexts(texts[chunk].to_pylist(), LETTERS),
                    counts_by_lang[language],
                )
    for language, counts in counts_by_lang.items():
        counts[:, 0] = 0
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "cell": nonzero,
                "count": counts.flat[nonzero],
            }
        )


def _accumulate_ngram_counts(words: TokenizedTexts, counts: np.ndarray) -> None:
    codes, unique_indices = _factorize_words(words)
    word_counts = np.bincount(codes).astype(float)
    for chunk, offsets, buckets_by_order in _iter_ngram_buckets(
        words, unique_indices, _VALUES_PER_CHUNK
    ):
        weights = np.repeat(word_counts[chunk], np.diff(offsets))
        counts += [
            np.bincount(buckets, weights, 1 << HASH_BUCKET_BITS)
            for buckets in buckets_by_order
        ]


def _factorize_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning their codes and one word index per distinct code."""
    codes, unique_hashes = pd.factorize(words.hashes())
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _iter_ngram_buckets(
    words: TokenizedTexts, word_indices: np.ndarray, chunk_size: int
) -> Iterator[tuple]:
    """Yield the slice, offsets and per-position n-gram buckets for each chunk of the given words.

    Words are padded with a blank on each side. Bucket 0 means no n-gram: either a lone blank or an
    n-gram that would extend past the padding.
    """
    starts = words.starts[word_indices] - 1
    lengths = words.ends[word_indices] + 1 - starts
    for chunk in chunk_slices(np.cumsum(lengths), chunk_size):
        offsets = lengths_to_offsets(lengths[chunk])
        size = offsets[-1]
        code_points = np.pad(
            words.points[ranges(starts[chunk], lengths[chunk])], (0, MAX_NGRAM_ORDER)
        )
        remaining = np.repeat(offsets[1:], lengths[chunk]) - np.arange(size)
        rolling_hash = np.zeros(size, np.uint32)
        buckets_by_order = []
        for order in range(MAX_NGRAM_ORDER):
            rolling_hash = (
                rolling_hash + code_points[order : order + size]
            ) * 0x9E3779B1
            buckets_by_order.append(
                (rolling_hash >> (32 - HASH_BUCKET_BITS)).astype(np.intp)
                * (remaining > order)
            )
        yield chunk, offsets, buckets_by_order
