"""Toxicity classifier: feature extraction, inference and training from text-level labels.

Each word is represented by its word embedding concatenated with a character n-gram embedding, so
unseen spellings of a known insult are still detected. The network scores sliding windows with 50%
overlap, and a small logistic layer aggregates a text's window scores into one probability.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wreckon.llm.arrays import (
    batch_segments,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    unpack,
)
from wreckon.llm.gru import (
    Adam,
    Weights,
    init_weights,
    compute_logits,
    compute_logits_with_backward,
    sigmoid,
)
from wreckon.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    hash_ngrams,
    hash_tokens,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 16
WINDOWS_PER_CALL = 1024

HIDDEN_UNITS = 8
EMBEDDING_WIDTH = 4
NGRAM_BYTES = (4, 7)
NGRAM_BUCKETS = 1 << 19

# Training reads its sample in batches of this size, so it needs little more memory than inference.
PART_BYTES = 1 << 20
MINING_PASSES = 3
STEPS_PER_PASS = 50
# Windows sampled per step from each group: positives, hard negatives and random negatives.
WINDOWS_PER_KIND = 56
NETWORK_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.1
# Among thousands of harmless words, a few reach this log-likelihood ratio by chance.
SIGNIFICANCE_THRESHOLD = 6.0
CALIBRATION_RIDGE = 1.0


class Windows(NamedTuple):
    """Start position and length of each window in words, with per-text offsets into the windows."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class LabelledBatch(NamedTuple):
    words: TokenizedTexts
    toxic: np.ndarray


class Spellings(NamedTuple):
    """Row indices into the word and n-gram embedding tables for each distinct word."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Spellings":
        counts = self.gram_offsets[indices + 1] - self.gram_offsets[indices]
        ngram_rows = self.gram_rows[concat_ranges(self.gram_offsets[indices], counts)]
        return Spellings(
            self.word_rows[indices], ngram_rows, lengths_to_offsets(counts)
        )

    def gram_scale(self) -> np.ndarray:
        return np.diff(self.gram_offsets).astype(np.float32)[:, None] ** -0.5


@dataclass
class ToxicityModel:
    """Model parameters as picklable arrays. The last row of `word_table` is for unknown words."""

    vocabulary: pd.Index
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: Weights
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        words = tokenize_alphanumeric(texts)
        scores = np.zeros(len(texts))
        scores[np.diff(words.offsets) > 0] = sigmoid(
            self.summarize(words) @ self.calibration
        )
        return pa.array(scores)

    def summarize(self, words: TokenizedTexts) -> np.ndarray:
        """Return calibration features for each text that has words.

        These are an intercept, the maximum window logit and log1p of a soft count of toxic windows.
        """
        windows = build_sliding_windows(words)
        logits = self.window_logits(words, windows)
        text_starts = windows.offsets[:-1][np.diff(windows.offsets) > 0]
        max_logits = np.maximum.reduceat(logits, text_starts)
        soft_counts = np.add.reduceat(np.maximum(np.tanh(logits / 2), 0), text_starts)
        return np.column_stack(
            [np.ones(len(text_starts)), max_logits, np.log1p(soft_counts)]
        )

    def window_logits(self, words: TokenizedTexts, windows: Windows) -> np.ndarray:
        embeddings = self.embed(self.spell(words.distinct))
        logits = np.empty(len(windows.starts), np.float32)
        for start in range(0, len(logits), WINDOWS_PER_CALL):
            batch_slice = slice(start, start + WINDOWS_PER_CALL)
            word_ids, mask = _gather_window_words(words, windows, batch_slice)
            inputs = embeddings.take(word_ids, axis=0)
            inputs[~mask] = 0
            logits[batch_slice] = compute_logits(self.weights, inputs, mask)
        return logits

    def spell(self, distinct_words: pa.Array) -> Spellings:
        return Spellings(
            self.vocabulary.get_indexer(hash_tokens(distinct_words)),
            *_hash_ngrams(distinct_words)
        )

    def embed(self, features: Spellings) -> np.ndarray:
        ngram_embeddings = self.gram_table.take(features.gram_rows, axis=0)
        pooled = (
            np.add.reduceat(ngram_embeddings, features.gram_offsets[:-1])
            * features.gram_scale()
        )
        return np.hstack([self.word_table[features.word_rows], pooled])


def build_sliding_windows(words: TokenizedTexts) -> Windows:
    """Build overlapping windows over all words. Each text's last window ends at its last word."""
    word_counts = np.diff(words.offsets)
    max_shifts = np.maximum(word_counts - WINDOW_WORDS, 0)
    counts = (word_counts > 0) + -(-max_shifts // STRIDE_WORDS)
    offsets = lengths_to_offsets(counts)
    text_ids = offsets_to_segment_ids(offsets)
    shifts = np.minimum(
        STRIDE_WORDS * concat_ranges(np.zeros_like(counts), counts),
        max_shifts[text_ids],
    )
    return Windows(
        words.offsets[text_ids] + shifts,
        np.minimum(word_counts, WINDOW_WORDS)[text_ids],
        offsets,
    )


def train(
    texts: pa.Array, is_toxic: np.ndarray, base_rate: float, seed: int = 0
) -> ToxicityModel:
    """Fit a model to labelled texts sampled from a corpus whose toxic fraction is `base_rate`.

    Labels do not locate the toxic content, so training uses multiple-instance learning: it
    alternates between mining each text's highest-scoring window and fitting that window to the
    text's label. If either class is missing, the model predicts `base_rate`.
    """
    rng = np.random.default_rng(seed)
    batches = list(_deduplicate_texts(texts, is_toxic))
    model = _init_model(batches, base_rate, rng)
    if len({label for batch in batches for label in batch.toxic}) < 2:
        return model

    _init_embeddings_from_counts(model, batches)
    optimizer = Adam(model.weights)
    for pass_index in range(MINING_PASSES):
        score_fn = (
            model.window_logits
            if pass_index
            else partial(_score_windows_by_count_ratio, model)
        )
        distinct_words, word_ids, mask, groups = _mine_training_windows(
            batches, score_fn, rng
        )
        features = model.spell(distinct_words)
        for _ in range(STEPS_PER_PASS):
            window_ids = np.concatenate(
                [rng.choice(group, WINDOWS_PER_KIND) for group in groups]
            )
            input_scale = _augment_clean_windows(mask[:, window_ids], rng)
            targets = np.arange(len(window_ids)) < WINDOWS_PER_KIND
            gradients = _train_step(
                model, features, word_ids[:, window_ids], input_scale, targets
            )
            optimizer.step(gradients, NETWORK_LEARNING_RATE / (1 + pass_index))
    text_features = np.vstack([model.summarize(batch.words) for batch in batches])
    model.calibration = _calibrate(
        text_features, np.hstack([batch.toxic for batch in batches]), base_rate
    )
    return model


def _hash_ngrams(distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and per-word offsets into them.

    Words are wrapped in boundary markers, and n-grams are truncated at the end of the word.
    """
    data, offsets = unpack(pc.binary_join_element_wise(b"<", distinct_words, b">", b""))
    counts = np.maximum(np.diff(offsets) - min(NGRAM_BYTES), 0) + 1
    starts = concat_ranges(offsets[:-1], counts)
    padded = np.append(data, np.zeros(8, np.uint8))
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
    remaining = np.repeat(offsets[1:], counts) - starts
    ngrams = [
        chunks << (64 - 8 * np.minimum(remaining, n)).astype(np.uint64)
        for n in NGRAM_BYTES
    ]
    buckets = mix64(np.stack(ngrams, axis=1).ravel()) & NGRAM_BUCKETS - 1
    return buckets.astype(np.int32), len(NGRAM_BYTES) * lengths_to_offsets(counts)


def _gather_window_words(
    words: TokenizedTexts, windows: Windows, selection
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids and a non-padding mask for the selected windows, shaped (step, window)."""
    steps = np.arange(WINDOW_WORDS)[:, None]
    lengths = windows.lengths[selection]
    return (
        words.index[windows.starts[selection] + np.minimum(steps, lengths - 1)],
        steps < lengths,
    )


def _deduplicate_texts(
    texts: pa.Array, is_toxic: np.ndarray
) -> Iterator[LabelledBatch]:
    """Yield size-bounded batches, dropping texts without words and near-duplicates of earlier ones.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as toxic.
    """
    seen_hashes = set()
    for start, end in batch_segments(unpack(texts)[1], PART_BYTES):
        words = tokenize_alphanumeric(texts[start:end])
        unique_rows = []
        for row, hashes in enumerate(
            np.split(words.hashes(), words.offsets[1:-1]), start
        ):
            min_hashes = set(
                np.sort(hash_ngrams(hashes, min(3, max(len(hashes), 1))))[:8].tolist()
            )
            if 2 * len(min_hashes & seen_hashes) < len(min_hashes):
                unique_rows.append(row)
            seen_hashes |= min_hashes
        if unique_rows:
            yield LabelledBatch(
                tokenize_alphanumeric(texts.take(unique_rows)), is_toxic[unique_rows]
            )


def _init_model(
    batches: list[LabelledBatch], base_rate: float, rng: np.random.Generator
) -> ToxicityModel:
    """Create a model that predicts `base_rate`, with a vocabulary of words seen at least twice."""
    occurrences = [np.zeros(0, np.uint64)]
    for words, _ in batches:
        occurrences.append(
            hash_tokens(words.distinct).repeat(np.bincount(words.index).clip(max=2))
        )
    hashes, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    prior = np.clip(base_rate, 1e-9, 1 - 1e-9)
    return ToxicityModel(
        vocabulary=pd.Index(hashes[counts > 1]),
        word_table=np.zeros(((counts > 1).sum() + 1, EMBEDDING_WIDTH), np.float32),
        gram_table=np.zeros((NGRAM_BUCKETS, EMBEDDING_WIDTH), np.float32),
        weights=init_weights(2 * EMBEDDING_WIDTH, HIDDEN_UNITS, rng),
        calibration=np.array([np.log(prior / (1 - prior)), 0, 0]),
    )


def _init_embeddings_from_counts(
    model: ToxicityModel, batches: list[LabelledBatch]
) -> None:
    """Initialize each embedding's first component to its log count ratio (Wang and Manning, 2012).

    This gives the network a useful signal from the first step, so a few hundred labels suffice.
    """
    word_doc_freq = np.zeros((2, len(model.word_table)), np.float32)
    ngram_doc_freq = np.zeros((2, len(model.gram_table)), np.float32)
    for words, is_toxic in batches:
        features = model.spell(words.distinct)
        for word_ids, label in zip(
            np.split(words.index, words.offsets[1:-1]), is_toxic.astype(int)
        ):
            active_features = features.take(word_ids)
            word_doc_freq[label, active_features.word_rows] += 1
            ngram_doc_freq[label, active_features.gram_rows] += 1
    model.word_table[:, 0] = _compute_log_count_ratios(*word_doc_freq)
    model.gram_table[:, 0] = _compute_log_count_ratios(*ngram_doc_freq)


def _compute_log_count_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return each feature's toxic-to-clean log ratio, floored at 0 and shrunk if insignificant."""
    prior = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    smoothed_rate = (toxic_counts + prior) / (toxic_counts + clean_counts + 1)
    toxic_log_ratio = np.log(smoothed_rate / prior)
    clean_log_ratio = np.log((1 - smoothed_rate) / (1 - prior))
    log_likelihood_ratio = (
        toxic_counts * toxic_log_ratio + clean_counts * clean_log_ratio
    )
    return np.maximum(toxic_log_ratio - clean_log_ratio, 0) * sigmoid(
        log_likelihood_ratio - SIGNIFICANCE_THRESHOLD
    )


def _score_windows_by_count_ratio(
    model: ToxicityModel, words: TokenizedTexts, windows: Windows
) -> np.ndarray:
    """Score each window by its highest-scoring word, using only the log count ratios."""
    word_scores = model.embed(model.spell(words.distinct)).sum(axis=1)
    return word_scores[_gather_window_words(words, windows, slice(None))[0]].max(axis=0)


def _mine_training_windows(
    batches: list[LabelledBatch], score_fn: Callable, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Select positive, hard negative and random negative windows for training.

    Returns their distinct words, their word ids and mask as in `_gather_window_words`, and the
    window indices of each group.
    """
    window_words, masks, group_ids = [], [], []
    for words, is_toxic in batches:
        windows = build_sliding_windows(words)
        starts = windows.offsets[:-1]
        ends = windows.offsets[1:]
        top_ids = np.lexsort(
            (-score_fn(words, windows), offsets_to_segment_ids(windows.offsets))
        )[starts]
        random_ids = rng.integers(starts, ends)
        for group_id, window_ids in enumerate(
            [top_ids[is_toxic], top_ids[~is_toxic], random_ids[~is_toxic]]
        ):
            word_ids, mask = _gather_window_words(words, windows, window_ids)
            window_words.append(words.distinct.take(word_ids.T.ravel()))
            masks.append(mask)
            group_ids += [group_id] * len(window_ids)
    encoded = pa.concat_arrays(window_words).dictionary_encode()
    word_ids = encoded.indices.to_numpy().reshape(-1, WINDOW_WORDS).T
    groups = [np.flatnonzero(np.equal(group_ids, group_id)) for group_id in range(3)]
    return encoded.dictionary, word_ids, np.hstack(masks), groups


def _augment_clean_windows(mask: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return per-word input scales that randomly truncate and attenuate the random negatives.

    Their label stays valid, so the network learns that short or unfamiliar text is not toxic.
    """
    input_scale = mask.astype(np.float32)
    lengths = rng.geometric(4 / WINDOW_WORDS, WINDOWS_PER_KIND)
    length_mask = np.arange(WINDOW_WORDS)[:, None] < lengths
    input_scale[:, -WINDOWS_PER_KIND:] *= length_mask * rng.uniform(
        0.01, 1, WINDOWS_PER_KIND
    )
    return input_scale


def _train_step(
    model: ToxicityModel,
    features: Spellings,
    word_ids: np.ndarray,
    input_scale: np.ndarray,
    targets: np.ndarray,
) -> Weights:
    """Apply one log-loss SGD step to the embeddings in place and return the network gradients."""
    distinct_ids, word_ids = np.unique(word_ids, return_inverse=True)
    active_features = features.take(distinct_ids)
    embeddings = model.embed(active_features)
    inputs = embeddings[word_ids] * input_scale[:, :, None]
    logits, backward = compute_logits_with_backward(
        model.weights, inputs, input_scale > 0
    )
    gradients, d_inputs = backward((sigmoid(logits) - targets) / len(targets))

    updates = np.zeros_like(embeddings)
    np.subtract.at(
        updates, word_ids, EMBEDDING_LEARNING_RATE * d_inputs * input_scale[:, :, None]
    )
    word_updates, pooled_updates = np.hsplit(updates, 2)
    ngram_updates = (pooled_updates * active_features.gram_scale())[
        offsets_to_segment_ids(active_features.gram_offsets)
    ]
    np.add.at(model.word_table, active_features.word_rows, word_updates)
    np.add.at(model.gram_table, active_features.gram_rows, ngram_updates)
    return gradients


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, reweighted to the corpus base rate."""
    sample_weight = np.where(
        is_toxic, base_rate / is_toxic.mean(), (1 - base_rate) / (1 - is_toxic.mean())
    )
    ridge = CALIBRATION_RIDGE * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weight * (probs - is_toxic)) + ridge @ coefficients
        )
        hessian = (features.T * sample_weight * probs * (1 - probs)) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
