"""Exact token counts for any context limit, computed from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. A corpus of ``n`` tokens has fewer
than ``sqrt(2n) + 1`` distinct lengths, so all downstream queries run on a small table.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.encoding import Vocabulary
from stationflow.sources.storage import materialize

_LENGTHS_PER_BAND = 4096


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if it is null or empty."""

    @F.arrow_udf("long")
    def compute_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()
        for texts in batches:
            yield pa.array(
                np.concatenate([np.diff(ids.offsets) for _, ids in encode(texts)])
            )

    return docs.withColumn("n_tokens", compute_lengths("text"))


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Build a histogram of ``n_tokens``, treating null as 0. Duplicate rows are counted.

    ``n_docs`` counts documents of exactly that length, and ``docs_at_least`` and ``tokens_at_least``
    are inclusive suffix sums. ``quantile`` is the fraction of documents of that length or shorter.
    ``truncated_tokens`` is what remains of ``total_tokens`` after truncating all to that length.
    """
    length = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    histogram = materialize(
        token_counts.groupBy(length).agg(F.count("*").alias("n_docs")), "lengths"
    )
    banded = histogram.withColumn("band", F.expr(f"n_tokens div {_LENGTHS_PER_BAND}"))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))

    # Only band totals go through the single-partition window. Sums within bands run in parallel.
    longer_bands = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_bands = longer_bands.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy("band").agg(
        doc_sum.alias("docs"), token_sum.alias("tokens")
    )
    band_totals = band_totals.select(
        "band",
        *(
            F.zeroifnull(F.sum(c).over(longer_bands)).alias(f"longer_{c}")
            for c in ("docs", "tokens")
        ),
        *(F.sum(c).over(all_bands).alias(f"total_{c}") for c in ("docs", "tokens")),
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    suffix_sums = {
        "docs_at_least": F.col("longer_docs") + doc_sum.over(band_window),
        "tokens_at_least": F.col("longer_tokens") + token_sum.over(band_window),
    }
    cumulative = banded.join(band_totals, "band").withColumns(suffix_sums)
    return cumulative.selectExpr(
        "n_tokens",
        "n_docs",
        *suffix_sums,
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` per ``context_limit``."""
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))))
    )
    # Suffix sums decrease with length, so the maximum above a limit covers all longer documents.
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        F.expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS truncated_docs"),
        F.expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    return over_limit.selectExpr(
        "context_limit",
        "truncated_docs",
        "total_tokens - their_tokens + context_limit * truncated_docs AS kept_tokens",
        "their_tokens - context_limit * truncated_docs AS lost_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers at least each given ``share`` of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(sorted(set(map(float, probabilities)))))
    )
    candidates = exploded.filter("quantile >= share")
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
