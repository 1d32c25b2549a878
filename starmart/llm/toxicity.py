"""A toxicity classifier trained to be invariant to the identity group a text mentions.

The model is a logistic regression on binary features: the presence of unigrams, stems and bigrams,
and whether each repeats within a short window. Repeat features distinguish sustained abuse from a
long text that happens to contain a borderline word. Weights are non-negative, so padding an insult
with benign text cannot mask it.

Labelled sentences that contain an identity term are rewritten with other terms substituted, and any
change in the logit is penalised (counterfactual logit pairing: Garg et al., AIES 2019).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    chunk_slices,
)
from starmart.llm.tasks import chunks, map_chunks, prepare_session, sanitize_text
from starmart.llm.words import HASH_BASE, TokenizedTexts
from starmart.operators.frames import union_by_name
from starmart.session import materialized

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
    ),
    ("asians", "africans", "arabs", "latinos", "mexicans", "europeans", "americans"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
SUFFIX_LENGTHS = (1, 2, 3, 4)
MIN_STEM_LENGTH = 3
REPEAT_WITHIN_WORDS = 100
MAX_SWEEPS = 60
# XOR with this salt converts a term's hash to the hash of its repeat feature, and vice versa.
_REPEAT_SALT = 0x5555555555555555
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_REWRITE_BATCH_SIZE = 64
_SCREEN_BATCH_SIZE = 1 << 14
_SORT_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and regularisation settings for training.

    At most ``examples_per_class`` labelled documents are sampled per class, by a hash of their ids.
    All of their features that correlate positively with toxicity, and all distinct changes that
    identity swaps make to those features, are collected to the driver for fitting. The lasso
    penalty performs feature selection.
    """

    examples_per_class: int = 10_000
    lasso: float = 0.2
    ridge: float = 0.02
    counterfactual: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the predicted probability that each text is toxic."""
        rows, columns = _find_feature_occurrences(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[columns], len(texts))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``label_col``, joined on ``key_col``.

    Null keys and other labels are ignored. Texts are deduplicated, and conflicting labels resolve
    to toxic. If there are no toxic examples, every text scores below 0.5.
    """
    prepare_session(docs.sparkSession)
    labels_df = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("toxic")
    ).dropna()
    sampled_labels = union_by_name(
        labels_df.where(F.col("toxic") == label)
        .distinct()
        .orderBy(F.xxhash64("key"), "key")
        .limit(config.examples_per_class)
        for label in (0, 1)
    )
    texts_df = docs.select(
        F.col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    grouped_by_text = texts_df.join(F.broadcast(sampled_labels), "key").groupBy("text")
    with materialized(
        grouped_by_text.agg(F.max("toxic").alias("toxic")), "examples"
    ) as examples:
        features = _rank_toxic_features(examples)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _FeatureIndex(features)
        )
        targets, design_matrix = _build_design_matrix(
            examples, broadcast_index, len(features)
        )
        swaps = _count_identity_swaps(examples, broadcast_index, config).toArrow()
        broadcast_index.destroy()
    weights, bias = _fit_logistic_regression(
        targets, design_matrix, swaps, len(features), config
    )
    # The classes may be downsampled at different rates, which shifts the odds by a known factor.
    class_counts = labels_df.agg(
        *[F.count_if(F.col("toxic") == label) for label in (0, 1)]
    ).first()
    clean_factor, toxic_factor = (
        max(size / config.examples_per_class, 1) for size in class_counts
    )
    is_selected = weights > 0
    return ToxicityModel(
        features[is_selected],
        weights[is_selected],
        bias + math.log(toxic_factor / clean_factor),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts get the baseline score of a text with no toxic features. Texts are never
    truncated, duplicate rows are preserved, existing columns with these names are overwritten, and
    empty input produces empty output. No shuffle is required.
    """
    score = map_chunks(
        docs.sparkSession,
        sanitize_text(text_col),
        lambda texts: pa.array(model.scores(texts.to_pylist())),
        "double",
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def generate_counterfactuals(
    text: str, term_groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs, with each identity term replaced or removed."""
    replacements = {
        term.lower(): [*map(str.lower, group), ""]
        for group in term_groups
        for term in group
    }
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        for term in sorted(replacements.keys() & set(re.findall(r"\w+", sentence))):
            for replacement in replacements[term]:
                if replacement != term:
                    yield sentence, re.sub(rf"\b{term}\b", replacement, sentence)


def _extract_terms(
    words: TokenizedTexts, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token position and hash of every unigram, stem and bigram."""
    unigrams, *stems = words.stem_hashes([0, *SUFFIX_LENGTHS])
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    bigrams = unigrams[bigram_starts] * HASH_BASE + unigrams[bigram_starts + 1]
    term_arrays = [(np.arange(len(unigrams)), unigrams), (bigram_starts, bigrams)]
    for suffix_length, hashes in zip(SUFFIX_LENGTHS, stems, strict=True):
        stem_positions = np.flatnonzero(
            words.ends - words.starts >= MIN_STEM_LENGTH + suffix_length
        )
        term_arrays.append((stem_positions, ~hashes[stem_positions]))
    positions, hashes = map(np.concatenate, zip(*term_arrays, strict=True))
    return positions, hashes.view(np.int64)


def _extract_features(
    texts: Sequence[str], vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the row index and hash of every term and repeat feature.

    If ``vocabulary`` is given, features outside it may be omitted.
    """
    words = TokenizedTexts(texts)
    rows = offsets_to_row_indices(words.offsets)
    positions, hashes = _extract_terms(words, rows)
    if vocabulary is not None:
        in_vocabulary = pd.Index(hashes).isin(
            np.append(vocabulary, vocabulary ^ _REPEAT_SALT)
        )
        positions = positions[in_vocabulary]
        hashes = hashes[in_vocabulary]
    codes, terms = pd.factorize(hashes)
    codes, positions = _distinct_pairs(codes, positions)
    rows, hashes = rows[positions], terms[codes]
    is_repeat = (
        (np.diff(codes) == 0)
        & (np.diff(rows) == 0)
        & (np.diff(positions) <= REPEAT_WITHIN_WORDS)
    )
    hashes[1:][is_repeat] ^= _REPEAT_SALT
    return rows, hashes


def _find_feature_occurrences(
    texts: Sequence[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for matches of ``features``."""
    rows, hashes = _extract_features(texts, features)
    return _known_feature_pairs(rows, pd.Index(features).get_indexer(hashes))


def _known_feature_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _distinct_pairs(rows[columns >= 0], columns[columns >= 0])


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | columns)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


class _FeatureIndex:
    """Maps hashes to their indices in ``features`` by binary search, or to -1 if not found.

    Every worker holds the full set of training features, which can run to millions. This index
    uses 12 bytes per feature, compared with 30 to 50 for a hash table.
    """

    def __init__(self, features: np.ndarray) -> None:
        self.numbers = np.argsort(features).astype(np.int32)
        self.hashes = features[self.numbers]

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        codes, unique_hashes = pd.factorize(hashes, sort=True)
        positions = np.searchsorted(self.hashes[:-1], unique_hashes)
        return np.where(
            self.hashes[positions] == unique_hashes, self.numbers[positions], -1
        )[codes]


def _build_feature_lists(
    texts: Sequence[str], feature_index: _FeatureIndex, salt: int = 0
) -> pa.Array:
    rows, hashes = _extract_features(texts)
    hashes ^= salt
    rows, columns = _known_feature_pairs(rows, feature_index[hashes])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), columns.astype(np.int32))


def _rank_toxic_features(examples: DataFrame) -> np.ndarray:
    """Return all features positively correlated with toxicity, by descending G-test statistic."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunks(batch["text"]):
                rows, hashes = _extract_features(batch["text"][chunk_slice].to_pylist())
                codes, features = pd.factorize(hashes)
                rows, codes = _distinct_pairs(rows, codes)
                toxic_count = np.bincount(
                    codes, batch["toxic"][chunk_slice].to_numpy()[rows]
                ).astype(np.int64)
                yield pa.record_batch(
                    {"id": features, "toxic": toxic_count, "texts": np.bincount(codes)}
                )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    total, total_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    toxic_rate = total_toxic / max(total, 1)
    toxic_count = F.sum("toxic")
    text_count = F.sum("texts")
    log_likelihood_ratio = sum(
        g_test_term(positives, size * toxic_rate)
        + g_test_term(size - positives, size * (1 - toxic_rate))
        for positives, size in (
            (toxic_count, text_count),
            (total_toxic - toxic_count, total - text_count),
        )
    )
    ranked_df = (
        examples.mapInArrow(count_features, "id long, toxic long, texts long")
        .groupBy("id")
        .agg(
            log_likelihood_ratio.alias("evidence"),
            (toxic_count > text_count * toxic_rate).alias("leans_toxic"),
        )
        .where("leans_toxic")
        .orderBy(F.desc("evidence"), "id")
    )
    return ranked_df.select("id").toArrow()["id"].to_numpy()


def _build_design_matrix(
    examples: DataFrame, broadcast_index: Broadcast, size: int
) -> tuple[np.ndarray, _RowsByFeature]:
    """Collect the labels and a sparse binary design matrix with ``size`` feature columns."""
    feature_lists = map_chunks(
        examples.sparkSession,
        F.col("text"),
        lambda chunk: _build_feature_lists(chunk.to_pylist(), broadcast_index.value),
        "array<int>",
    )
    design_table = examples.select("toxic", feature_lists.alias("present")).toArrow()
    return design_table["toxic"].to_numpy(), _RowsByFeature(
        design_table["present"], size
    )


def _count_identity_swaps(
    examples: DataFrame, broadcast_index: Broadcast, config: TrainingConfig
) -> DataFrame:
    """Count identity term swaps, grouped by the features they remove from and add to a sentence.

    Each term's repeat feature is included, since another sentence may mention the same group.
    """
    term_groups = config.identity_terms
    identity_hashes = np.unique(
        TokenizedTexts(list(chain(*term_groups))).hashes()
    ).view(np.int64)
    schema = pa.schema({"lost": pa.list_(pa.int32()), "gained": pa.list_(pa.int32())})

    def generate_sentence_pairs(texts: pa.Array) -> Iterator[tuple[str, str]]:
        for chunk_slice in chunks(texts):
            chunk = texts[chunk_slice].to_pylist()
            for row in np.unique(_find_feature_occurrences(chunk, identity_hashes)[0]):
                yield from generate_counterfactuals(chunk[row], term_groups)

    def compute_feature_diffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(
            generate_sentence_pairs(batch["text"]) for batch in batches
        )
        while sentences := list(chain(*islice(pairs, _REWRITE_BATCH_SIZE))):
            base_features = _build_feature_lists(
                sentences, broadcast_index.value
            ).to_pylist()
            repeat_features = _build_feature_lists(
                sentences, broadcast_index.value, _REPEAT_SALT
            ).to_pylist()
            feature_sets = [
                {*base, *repeats}
                for base, repeats in zip(base_features, repeat_features, strict=True)
            ]
            rows = [
                {"lost": sorted(before - after), "gained": sorted(after - before)}
                for before, after in zip(
                    feature_sets[::2], feature_sets[1::2], strict=True
                )
                if before != after
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    swaps = examples.select("text").mapInArrow(
        compute_feature_diffs, "lost array<int>, gained array<int>"
    )
    return swaps.groupBy("lost", "gained").count().orderBy("lost", "gained")


def _fit_logistic_regression(
    targets: np.ndarray,
    design_matrix: _RowsByFeature,
    swaps: pa.Table,
    size: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss with elastic net and squared logit gap penalties by coordinate descent."""
    lost_matrix, gained_matrix = (
        _RowsByFeature(swaps[column], size) for column in ("lost", "gained")
    )
    swap_weights = config.counterfactual * swaps["count"].to_numpy()
    weights = np.zeros(size)
    bias = float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 1)))
    logits, logit_gaps = np.full(len(targets), bias), np.zeros(len(swaps))

    def screen_features() -> Iterator[int]:
        """Yield features with a positive weight or negative gradient, screening batches lazily."""
        for chunk_slice in chunk_slices(design_matrix.offsets[1:], _SCREEN_BATCH_SIZE):
            gap_gradients = swap_weights * logit_gaps
            gradients = (
                design_matrix.sums(_sigmoid(logits) - targets, chunk_slice)
                + config.lasso
            )
            gradients += lost_matrix.sums(
                gap_gradients, chunk_slice
            ) - gained_matrix.sums(gap_gradients, chunk_slice)
            yield from chunk_slice.start + np.flatnonzero(
                (gradients < 0) | (weights[chunk_slice] > 0)
            )

    for sweep in range(MAX_SWEEPS):
        # Most weights stay at zero, so inactive features are only rechecked every tenth sweep.
        for feature in (
            screen_features() if sweep % 10 == 0 else np.flatnonzero(weights)
        ):
            rows = design_matrix[feature]
            lost = lost_matrix[feature]
            gained = gained_matrix[feature]
            scores = _sigmoid(logits[rows])
            gradient = (
                (scores - targets[rows]).sum()
                + config.lasso
                + config.ridge * weights[feature]
            )
            curvature = scores @ (1 - scores) + config.ridge + 1e-9
            if len(lost) or len(gained):
                gradient += (
                    swap_weights[lost] @ logit_gaps[lost]
                    - swap_weights[gained] @ logit_gaps[gained]
                )
                curvature += swap_weights[lost].sum() + swap_weights[gained].sum()
            if step := max(min(-gradient / curvature, 1.0), -1.0, -weights[feature]):
                weights[feature] += step
                logits[rows] += step
                logit_gaps[lost] += step
                logit_gaps[gained] -= step
        # An empty, non-toxic pseudo-example keeps the bias finite when only one class is present.
        scores = _sigmoid(np.append(logits, bias))
        step = np.clip(
            (targets.sum() + 0.01 - scores.sum()) / (scores @ (1 - scores) + 1e-9),
            -1,
            1,
        )
        bias += float(step)
        logits += step
    return weights, bias


class _RowsByFeature:
    """An inverted index from each of ``size`` features to the rows that contain it."""

    def __init__(self, feature_lists: pa.ChunkedArray, size: int) -> None:
        lengths = pc.list_value_length(feature_lists).to_numpy()
        self.rows = np.empty(lengths.sum(), np.int32)
        offset_dtype = np.int32 if len(self.rows) < 1 << 31 else np.int64
        self.offsets = np.zeros(size + 1, offset_dtype)
        for chunk in feature_lists.chunks:
            np.add.at(self.offsets[1:], chunk.flatten().to_numpy(), offset_dtype(1))
        self.offsets = np.cumsum(self.offsets, dtype=offset_dtype)
        write_offsets = self.offsets.copy()
        # Sort in batches: sorting all the lists at once would use several times their memory.
        for chunk_slice in chunk_slices(np.cumsum(lengths), _SORT_BATCH_SIZE):
            features, rows = _distinct_pairs(
                pc.list_flatten(feature_lists[chunk_slice]).to_numpy().astype(np.int64),
                chunk_slice.start
                + offsets_to_row_indices(lengths_to_offsets(lengths[chunk_slice])),
            )
            features, counts = np.unique(features, return_counts=True)
            self.rows[ranges(write_offsets[features], counts)] = rows
            write_offsets[features] += counts

    def __getitem__(self, feature: int) -> np.ndarray:
        return self.rows[self.offsets[feature] : self.offsets[feature + 1]]

    def sums(self, values: np.ndarray, features: slice) -> np.ndarray:
        """Sum ``values`` over the rows containing each feature in the ``features`` slice."""
        offsets = self.offsets[features.start : features.stop + 1]
        row_values = values[self.rows[offsets[0] : offsets[-1]]]
        return np.bincount(
            offsets_to_row_indices(offsets), row_values, len(offsets) - 1
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
