"""Document quality scoring with heuristic rules and calibrated logistic regression.

Features are word and character n-grams, hashed into a fixed-size vector. Each is weighted by the
square root of its relative frequency so that the most frequent n-grams, which mostly indicate the
language, do not dominate. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    size,
    split,
    xxhash64,
)

from txnwatch.llm.batches import (
    TokenizedTexts,
    map_chunks,
    hash_ngrams,
    pack_keys,
    limit_batch_size,
    list_array,
    struct_array,
)
from txnwatch.llm.expressions import (
    WORD_PATTERN,
    sanitize_utf8,
    coalesce_empty,
    hash_uniform,
)
from txnwatch.storage import materialize

FEATURE_BITS = 17
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (1, 3)

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_HOLDOUT_FRACTION = 0.25
_INITIAL_LEARNING_RATE = 1.0

# L2 penalty strength relative to the summed loss. Prevents overfitting to noisy labels.
_REGULARIZATION = 0.5


@dataclass(frozen=True)
class QualityThresholds:
    """To pass, a document needs at least ``min_words``, at most ``max_repeat_percent`` of its words
    in repeated windows, and a predicted quality probability of at least ``min_probability``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Linear model over hashed features that predicts calibrated log-odds."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def constant(cls, probability: float) -> "QualityModel":
        odds = probability / (1 - probability)
        return cls(np.zeros(1 << FEATURE_BITS, np.float32), float(np.log(odds)))

    def log_odds(self, texts: TokenizedTexts) -> np.ndarray:
        logits = np.full(texts.count, self.intercept)
        for text_idx, feature_idx, values in _extract_ngram_features(texts):
            logits += np.bincount(
                text_idx, self.weights[feature_idx] * values, texts.count
            )
        return logits


def _extract_ngram_features(
    texts: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse (text index, feature index, value) arrays for each n-gram type."""
    characters = np.frombuffer(
        texts.bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    character_counts = texts.count_bytes(_char_start_mask(texts))
    for tokens, counts, ngram_sizes in (
        (texts.words, texts.word_counts, WORD_NGRAM_SIZES),
        (characters, character_counts, CHAR_NGRAM_SIZES),
    ):
        for n in ngram_sizes:
            text_idx, hashes = hash_ngrams(tokens, counts, n)
            keys = text_idx << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(
                np.int64
            )
            keys, occurrences = np.unique(keys.astype(np.int32), return_counts=True)
            text_idx = keys >> FEATURE_BITS
            feature_idx = keys & ((1 << FEATURE_BITS) - 1)
            yield text_idx, feature_idx, np.sqrt(
                occurrences / (counts - n + 1)[text_idx]
            )


def _char_start_mask(texts: TokenizedTexts) -> np.ndarray:
    return texts.bytes & 0xC0 != 0x80


def _count_repeated_words(texts: TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    text_idx, hashes = hash_ngrams(texts.words, texts.word_counts, REPEAT_WINDOW)
    keys = pack_keys(text_idx, hashes)
    sorted_keys = np.sort(keys)
    repeated = np.flatnonzero(
        np.isin(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    # Count only the words each window adds beyond the previous one. Offset each text by a full
    # window so that windows from different texts never overlap.
    gaps = np.diff(
        repeated + REPEAT_WINDOW * text_idx[repeated], prepend=-REPEAT_WINDOW
    )
    covered = np.bincount(
        text_idx[repeated], np.minimum(gaps, REPEAT_WINDOW), texts.count
    )
    return covered.astype(np.int64)


def _compute_quality_metrics(model: QualityModel) -> Column:
    """Return a struct of text statistics and the model's log-odds for the ``text`` column."""
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def process_chunk(chunk: pa.Array) -> pa.Array:
        texts = TokenizedTexts(chunk)
        return struct_array(
            n_words=texts.word_counts,
            word_chars=texts.count_bytes(texts.in_word & _char_start_mask(texts)),
            n_symbols=texts.count_bytes(is_symbol[texts.bytes]),
            n_repeat_words=_count_repeated_words(texts),
            log_odds=model.log_odds(texts),
        )

    @arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_repeat_words long, log_odds double"
    )
    def measure_quality(texts: pa.Array) -> pa.Array:
        return map_chunks(process_chunk, texts)

    return measure_quality(sanitize_utf8("text"))


def _fails_rules(metrics: Column, thresholds: QualityThresholds) -> Column:
    too_repetitive = (
        100 * metrics.n_repeat_words > thresholds.max_repeat_percent * metrics.n_words
    )
    return (metrics.n_words < thresholds.min_words) | too_repetitive


def _quality_probability(metrics: Column) -> Column:
    return 1 / (1 + exp(-metrics.log_odds))


def _passes_quality_filter(metrics: Column, thresholds: QualityThresholds) -> Column:
    return ~_fails_rules(metrics, thresholds) & (
        _quality_probability(metrics) >= thresholds.min_probability
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, full-text statistics, filter flags and ``probability`` for each row.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in windows that occur more than once. ``base_failed`` flags rows that fail the
    rules, and ``kept`` flags rows that pass both the rules and the model. Null text is treated as
    empty and fails the rules. Rows are scored independently, regardless of id, and other columns
    are not read.
    """
    limit_batch_size(documents.sparkSession)
    lines = F.filter(
        split(coalesce_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = col("measures")
    return documents.select(
        "doc_id",
        lines.alias("lines"),
        _compute_quality_metrics(model).alias("measures"),
    ).select(
        "doc_id",
        "measures.n_words",
        "measures.word_chars",
        "measures.n_symbols",
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "measures.n_repeat_words",
        _fails_rules(metrics, thresholds).alias("base_failed"),
        _passes_quality_filter(metrics, thresholds).alias("kept"),
        F.round(_quality_probability(metrics), 4).alias("probability"),
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, preserving columns and duplicates."""
    limit_batch_size(documents.sparkSession)
    return documents.filter(
        _passes_quality_filter(_compute_quality_metrics(model), thresholds)
    )


def _sparse_features() -> Column:
    """Return the sparse feature vector of ``text`` as a struct of ``columns`` and ``values``."""

    def process_chunk(chunk: pa.Array) -> pa.Array:
        text_idx, feature_idx, values = map(
            np.concatenate, zip(*_extract_ngram_features(TokenizedTexts(chunk)))
        )
        keys, inverse = np.unique(
            text_idx << FEATURE_BITS | feature_idx, return_inverse=True
        )
        counts = np.bincount(keys >> FEATURE_BITS, minlength=len(chunk))
        return struct_array(
            columns=list_array(counts, keys & ((1 << FEATURE_BITS) - 1)),
            values=list_array(counts, np.bincount(inverse, values).astype(np.float32)),
        )

    @arrow_udf("columns array<int>, values array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return map_chunks(process_chunk, texts)

    return extract_features("text")


def _fit_sgd(examples: pa.Table, epochs: int) -> QualityModel:
    """Fit logistic regression with SGD, visiting examples in an order determined only by id."""
    rows = zip(*(examples[name] for name in ("doc_id", "label", "columns", "values")))
    sorted_examples = [
        (label.as_py(), columns.values.to_numpy(), values.values.to_numpy())
        for _, label, columns, values in sorted(rows, key=lambda row: row[0].as_py())
    ]
    indices = np.random.default_rng(0).permutation(epochs * len(sorted_examples)) % len(
        sorted_examples
    )
    # Track L2 weight decay as a shared scale factor to avoid updating every weight at each step.
    weights, scale = np.zeros(1 << FEATURE_BITS), 1.0
    for idx, learning_rate in zip(
        indices, np.linspace(_INITIAL_LEARNING_RATE, 0, len(indices))
    ):
        label, columns, values = sorted_examples[idx]
        error = label - _sigmoid(scale * (weights[columns] @ values))
        scale *= 1 - learning_rate * _REGULARIZATION / max(len(sorted_examples), 10)
        weights[columns] += learning_rate * error / scale * values
    return QualityModel((scale * weights).astype(np.float32), 0.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map holdout scores to calibrated log-odds (Platt, 1999).

    Labels are smoothed with one pseudo-count per class, so that the coefficients stay finite
    when the classes are perfectly separable.
    """
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-9 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (fitted - targets))
    return float(coefficients[0]), float(coefficients[1])


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize ``(doc_id, label, text)`` for at most ``max_rows`` ids, sampled by hash."""
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return materialize(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_utf8(coalesce_empty("text"))).alias("text"))
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    max_rows: int = 4_000,
    epochs: int = 15,
) -> QualityModel:
    """Train a model on at most ``max_rows`` documents with a ``quality`` label of 0 or 1.

    Features (about 12 kB per text) are computed in Spark and collected to the driver for training.
    A quarter of the texts are held out for probability calibration. Only those that pass the rules
    are used, since the rest are rejected regardless of the model. Null and conflicting labels are
    ignored. If the training set lacks either class, returns a constant model that predicts the
    smoothed positive rate, which is 0.5 when there are no labels.
    """
    limit_batch_size(documents.sparkSession)
    sample = _sample_labelled_documents(documents, labels, max_rows)
    is_holdout = hash_uniform("text") < _HOLDOUT_FRACTION
    training = sample.filter(~is_holdout).withColumn("features", _sparse_features())
    examples = training.select("doc_id", "label", "features.*").toArrow()
    num_positive = examples["label"].to_numpy().sum()
    if num_positive in (0, len(examples)):
        return QualityModel.constant((num_positive + 1) / (len(examples) + 2))
    base_model = _fit_sgd(examples, epochs)

    holdout = sample.filter(is_holdout).select(
        "label", _compute_quality_metrics(base_model).alias("measures")
    )
    calibration = holdout.filter(~_fails_rules(col("measures"), thresholds))
    scores, y_true = (
        np.array(calibration.select("measures.log_odds", "label").collect())
        .reshape(-1, 2)
        .T
    )
    if len(set(y_true)) < 2:
        return base_model
    slope, intercept = _fit_platt_scaling(scores, y_true == 1)
    return QualityModel(
        base_model.weights * slope, base_model.intercept * slope + intercept
    )
