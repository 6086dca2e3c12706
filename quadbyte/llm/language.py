"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. For each bit, a binary classifier over hashed byte
n-grams separates the +1 languages from the rest. The predicted language is the one whose codeword
has the lowest loss against the classifier margins, with each bit weighted by its classifier's
accuracy on that language (loss-weighted decoding: Escalera, Pujol and Radeva, 2010). Codewords
differ in about half their bits, so decoding tolerates some classifier errors. A prediction with a
close runner-up is flagged as ambiguous.
"""

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.sizes import MIB
from quadbyte.llm.columns import text_or_empty, seeded_uniform, unwrap_row, wrap_row
from quadbyte.llm.tasks import release_memory, use_small_batches
from quadbyte.parallel.joins import LookupTable

UNDETERMINED = "und"
SAMPLE_SIZE = 1024
MIN_SCORE_GAP = 0.02

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = 0x9E3779B1
_RIDGE_PENALTY = 0.1

# Converts loss differences to odds: a loss lower by 0.1 makes a language e**2 times as likely.
_SOFTMAX_SCALE = 20.0

# Up to this many languages, the code has one bit for every possible binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 6

_LETTER_PATTERN = r"\p{L}"
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "ambiguous": "boolean",
    "rejected": "boolean",
}


class LanguageModel(NamedTuple):
    """Binary classifiers and their code matrix. Size depends only on the number of languages."""

    languages: list[str]

    code: np.ndarray
    """Code matrix of +1 and -1 values, with shape (languages, classifiers)."""

    coefficients: np.ndarray
    """Classifier coefficients, with shape (classifiers, features)."""

    trust: np.ndarray
    """The weight of each bit of ``code`` in its language's loss; rows sum to 1."""

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's weighted exponential loss for each row of margins."""
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def build_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for a small number of languages, otherwise a Hadamard code."""
    row_indices = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << max(num_languages - 1, 0)) >> row_indices
    else:
        bits = np.bitwise_count(
            row_indices & np.arange(1, 1 << (num_languages - 1).bit_length())
        )
    return np.where(bits & 1, 1.0, -1.0)


def fit_language_model(
    labelled_docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit the classifiers on at most ``sample_size`` full texts, balanced across languages.

    The sample is deduplicated and drawn deterministically from all labelled rows that contain a
    letter. Training runs in a single task, using 64 KiB of features per text, and only the model is
    collected. If no rows qualify, the model has no languages.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("rank", "ascending"), ("lang", "ascending")])
        features = (_extract_features(text.as_py()) for text in sample["text"])
        model = _fit_ridge(
            np.fromiter(features, (np.float32, _NUM_FEATURES)),
            sample["lang"].to_pylist(),
        )
        release_memory()
        return pa.table({"model": [pickle.dumps(tuple(model))]})

    rows = labelled_docs.select(
        F.col(lang_col).alias("lang"), text_or_empty(text_col).alias("text")
    )
    rows = rows.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER_PATTERN)
    )

    # A uniform draw times the language's text count approximates a rank within that language.
    text_count = F.approx_count_distinct("text")
    ranked = LookupTable(
        rows.groupBy("lang").agg(text_count.alias("count")), ["lang"]
    ).join_to(rows)
    ranked = ranked.select(
        "lang", "text", (seeded_uniform("text") * F.col("count")).alias("rank")
    )
    sample = ranked.filter(F.col("rank") <= sample_size).distinct()
    sample = sample.orderBy("rank", "lang").limit(sample_size)
    if model_row := sample.groupBy().applyInArrow(fit, "model binary").first():
        return LanguageModel(*pickle.loads(model_row.model))
    return _fit_ridge(np.empty((0, _NUM_FEATURES), np.float32), [])


def predict_language(
    text: Column | str, model: LanguageModel, min_gap: float = MIN_SCORE_GAP
) -> Column:
    """Classify the full text and return a struct of ``lang_pred, score, ambiguous, rejected``.

    ``score`` is the softmax probability of the predicted language. A prediction is ambiguous if the
    runner-up's loss is less than ``min_gap`` higher; ties are broken by language name. Text that is
    null or has no letters is labelled ``und`` with score 0. Both of these cases are rejected. A
    model with no languages always predicts ``und`` and rejects only texts without letters.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
    )
    def identify(texts: pa.Array) -> pa.Array:
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        ambiguous = np.zeros(len(texts), bool)
        if model.languages and has_letters.any():
            indices = np.flatnonzero(has_letters)
            margins = [
                model.coefficients @ _extract_features(texts[i].as_py())
                for i in indices
            ]
            losses = model.losses(np.array(margins, np.float64))
            loss_gaps = losses - losses.min(axis=1, keepdims=True)
            labels[indices] = np.array(model.languages, object)[losses.argmin(axis=1)]
            scores[indices] = 1 / np.exp(-_SOFTMAX_SCALE * loss_gaps).sum(axis=1)
            ambiguous[indices] = (loss_gaps < min_gap).sum(axis=1) > 1
        fields = [
            pa.array(labels, pa.string()),
            scores,
            ambiguous,
            ambiguous | ~has_letters,
        ]
        return pa.StructArray.from_arrays(fields, list(_PREDICTION_FIELDS))

    return identify(text_or_empty(text))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_gap: float = MIN_SCORE_GAP,
    text_col: str = "text",
) -> DataFrame:
    """Add the fields of :func:`predict_language` as columns, replacing any with the same name.

    Predictions depend only on the text, so duplicate rows get the same result. Requires no shuffle.
    """
    use_small_batches(docs.sparkSession)
    predictions = docs.select(
        wrap_row(), predict_language(text_col, model, min_gap).alias("verdict")
    )
    return unwrap_row(predictions.select("row", "verdict.*"), *_PREDICTION_FIELDS)


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_gap: float = MIN_SCORE_GAP,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows rejected by :func:`predict_language`, leaving the rest unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(~predict_language(text_col, model, min_gap)["rejected"])


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of a text's hashed n-gram frequencies, as a unit-norm vector."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_NON_LETTERS_TO_SPACES), np.uint8
    )
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for start in range(0, len(text_bytes), MIB):
        window = text_bytes[start : start + MIB + _MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        hashes = np.zeros(len(window) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + window[offset:]) * _HASH_MULTIPLIER
            counts += np.bincount(
                hashes[:MIB] >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
            )
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _fit_ridge(features: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit all classifiers at once by ridge regression, which also yields leave-one-out margins."""
    languages, class_indices = np.unique(labels, return_inverse=True)
    code = build_codewords(len(languages))
    targets = code[class_indices]
    gram_inverse = np.linalg.inv(
        features @ features.T + _RIDGE_PENALTY * np.eye(len(labels))
    )
    dual_coefs = gram_inverse @ targets
    loo_margins = targets - dual_coefs / np.diag(gram_inverse)[:, None]

    correct_counts = np.ones_like(code)
    np.add.at(correct_counts, class_indices, loo_margins * targets > 0)
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages.tolist(),
        code,
        dual_coefs.T.astype(np.float32) @ features,
        bit_weights,
    )
