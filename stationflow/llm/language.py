"""Language identification: predict the language whose model compresses a text best.

Each language has a byte-level context tree (:mod:`context_tree`). Texts are scored in full after
lowercasing and collapsing each run of ASCII digits, punctuation and whitespace to a single space,
so formatting and capitalization do not affect the prediction.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import chunks, flatten_bytes, row_sums
from stationflow.llm.context_tree import (
    MAX_ORDER,
    ContextTree,
    count_grams,
    gram_windows,
)
from stationflow.operators.lookup import Lookup

UNDETERMINED = "und"

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}

# A few rare words can skew a short text, so allow a margin of this / sqrt(n_bytes) bits per byte.
_SPREAD_BITS = 8.0
# Keys, URLs and hashes compress poorly in every language, so they do not indicate an unknown one.
_CODE_PATTERN = "[!-~]{20,}"
# Bottom-k sketch size: texts with the same k smallest word hashes are treated as near-duplicates.
_SKETCH_WORDS = 4


class LanguageModel(NamedTuple):
    """One context tree per language, with contexts of up to ``order`` bytes.

    A language's ceiling is the maximum expected bits per byte for a long text in that language.
    """

    trees: dict[str, ContextTree]
    order: int
    ceilings: Mapping[str, float] = {}

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return code lengths in bits (texts x languages) and each text's normalized byte count."""
        data, offsets = _extract_letter_bytes(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, codes, window_offsets in gram_windows(data, offsets, self.order):
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += row_sums(
                    tree.code_lengths(grams).take(codes), window_offsets
                )
        return bits, np.diff(offsets)


def fit_languages(
    examples: DataFrame, order: int = 4, bytes_per_language: int = 4 << 20
) -> LanguageModel:
    """Fit a context tree on ``text`` for each ``lang``, ignoring rows that lack either value.

    Each language is trained on about ``bytes_per_language`` of whole documents (at least one),
    sampled by a hash of ``doc_id`` and ``text``. Contexts are not pruned, so the sample size also
    bounds the size of each tree sent to the executors.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")

    def count_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in chunks(texts):
                    for window in gram_windows(
                        *_extract_letter_bytes(texts[rows]), order
                    ):
                        grams, counts = count_grams(window)
                        langs = pa.repeat(lang, len(grams))
                        yield pa.record_batch(
                            {"lang": langs, "gram": grams, "n": counts}
                        )

    sample = _sample_per_language(examples, bytes_per_language)
    partial_counts = sample.mapInArrow(
        count_partition_grams, "lang string, gram long, n long"
    )
    gram_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts_pdf = gram_counts.toArrow().to_pandas()
    trees = {
        lang: ContextTree.from_counts(group["gram"].to_numpy(), group["n"].to_numpy())
        for lang, group in counts_pdf.sort_values("gram").groupby("lang")
    }
    return LanguageModel(trees, order)


def fit_ceilings(
    model: LanguageModel,
    holdout: DataFrame,
    quantile: float = 0.95,
    tolerance: float = 1.5,
    bytes_per_language: int = 4 << 20,
) -> LanguageModel:
    """Return the model with ceilings calibrated to reject unknown languages in a known script.

    ``holdout`` contains examples not used in training and is sampled as in :func:`fit_languages`.
    A ceiling is ``tolerance`` times the length-weighted ``quantile`` of bits per byte over a
    language's correctly classified examples. Languages with no such examples get no ceiling.
    Duplicates and most near-duplicates count once, so many copies of one highly compressible text
    cannot push the ceiling below the cost of the other texts.
    """
    predictions = identify_languages(
        _sample_per_language(holdout, bytes_per_language), model._replace(ceilings={})
    )
    hashes = F.transform(
        F.split(F.lower("text"), r"[^\p{L}]+"), lambda word: F.xxhash64(word)
    )
    sketch = F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SKETCH_WORDS)
    baselines = (
        predictions.groupBy("lang", sketch.alias("sketch"))
        .agg(
            F.expr("max(bits_per_byte) FILTER (WHERE lang_pred = lang) AS cost"),
            F.expr("bigint(min(octet_length(text))) AS n_bytes"),
        )
        .where("cost IS NOT NULL")
        .groupBy("lang")
        .agg(F.percentile("cost", quantile, F.col("n_bytes")))
    )
    return model._replace(
        ceilings={lang: tolerance * cost for lang, cost in baselines.collect()}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte``, computed from ``text`` only.

    The score is the predicted language's posterior probability. The candidates include an
    unknown-language baseline of eight bits per byte, so text in an unseen script scores near 0. If
    the best language has a ceiling, the baseline drops to that ceiling plus a margin for short
    texts, so an unknown language in a known script also scores near 0.

    Ties are broken by language name. Null texts, texts without letters, and all texts under an
    empty model get ``und``, a score of 0 and null ``bits_per_byte``. Rows are classified
    independently, without a shuffle.
    """

    @F.arrow_udf(", ".join(map(" ".join, _PREDICTION_FIELDS.items())))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict_languages(model, texts[rows]) for rows in chunks(texts)]
        )

    prediction = predict("text")
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def _sample_per_language(examples: DataFrame, bytes_per_language: int) -> DataFrame:
    """Sample about ``bytes_per_language`` of whole documents, returning ``lang`` and ``text``."""
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), 1 << 52) / (1 << 52)
    labelled = examples.where("lang IS NOT NULL AND text != ''")
    labelled = labelled.select("lang", "text", sample_key.alias("draw"))
    fraction = F.greatest(
        bytes_per_language / F.sum(F.octet_length("text")), F.min("draw")
    )
    fractions = Lookup(labelled.groupBy("lang").agg(fraction.alias("share")), ["lang"])
    return fractions.attach(labelled).where("draw <= share").select("lang", "text")


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    bits, n_bytes = model.code_lengths(texts)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
    best = bits.argmin(axis=1) if model.trees else np.zeros(len(texts), int)

    unknown_bits = _unknown_language_bits(model, texts, bits, n_bytes)
    candidate_bits = np.column_stack([bits, unknown_bits])
    rows = np.arange(len(texts))
    odds = np.exp2(candidate_bits.min(axis=1, keepdims=True) - candidate_bits)
    columns = [
        pa.array([*model.trees, UNDETERMINED]).take(
            np.where(is_scorable, best, len(model.trees))
        ),
        pa.array(np.where(is_scorable, odds[rows, best] / odds.sum(axis=1), 0.0)),
        pa.array(
            candidate_bits[rows, best] / np.maximum(n_bytes, 1), mask=~is_scorable
        ),
    ]
    return pa.StructArray.from_arrays(columns, list(_PREDICTION_FIELDS))


def _unknown_language_bits(
    model: LanguageModel, texts: pa.Array, bits: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    """Return each text's unknown-language code length, given its ``bits`` per known language."""
    if not model.ceilings:
        return 8.0 * n_bytes
    best = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    ceilings = np.array([model.ceilings.get(lang, 8.0) for lang in model.trees])[best]
    unknown_bits = ceilings * n_bytes + _SPREAD_BITS * np.sqrt(n_bytes)
    if len(outliers := np.flatnonzero(min_bits > ceilings * n_bytes)):
        prose = pc.replace_substring_regex(texts.take(outliers), _CODE_PATTERN, " ")
        prose_bits, prose_bytes = model.code_lengths(prose)
        code_bits = (
            min_bits[outliers] - prose_bits[np.arange(len(outliers)), best[outliers]]
        )
        unknown_bits[outliers] += np.maximum(
            code_bits - ceilings[outliers] * (n_bytes[outliers] - prose_bytes), 0
        )
    return np.minimum(unknown_bits, 8.0 * n_bytes)


def _extract_letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as a flat byte array, with each text's offsets into it."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    normalized = _BYTE_NORMALIZATION_TABLE[data]
    is_extra_space = np.zeros(len(normalized) + 1, bool)
    is_extra_space[1:-1] = (normalized[1:] == _SPACE) & (normalized[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return normalized[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
