"""Document quality classification using boosted trees over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import list_column
from stationflow.llm.histogram_trees import FlatTrees, TreeSettings, fit_trees
from stationflow.llm.text_statistics import statistics_matrix


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: TreeSettings = TreeSettings(),
    max_examples: int = 50_000,
) -> FlatTrees:
    """Fit a classifier for ``labels.quality`` (0 or 1) on document text joined by ``doc_id``.

    At most ``max_examples`` labels are sampled by a hash of their id, which bounds the size of both
    the broadcast table and the feature matrix. Labels are deduplicated, and those that are null or
    have no matching document are ignored. With no training examples, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = statistics_matrix(texts)
        return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    sample_order = [F.xxhash64("doc_id"), "quality"]
    valid_df = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sampled_df = valid_df.distinct().orderBy(*sample_order).limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_df), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("statistics"))
        .orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = np.array(list(examples["statistics"].to_numpy()))
    return fit_trees(features, examples["quality"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: FlatTrees, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of quality 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full ``text``, so identical texts get identical scores. Null is
    scored as an empty string. Rows are scored independently, without a shuffle.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics_matrix(texts)))

    score = predict_proba("text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
