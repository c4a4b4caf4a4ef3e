"""Mix sources to target weights with exact word budgets, using only Spark SQL.

Each document gets a pseudorandom hash key. Within a source, documents are range-partitioned and
sorted by that key, and prefix sums of their sizes are computed across the ranges. A source's budget
is filled with full passes (epochs), followed by a partial epoch that is truncated where the prefix
sum reaches the remaining budget.

Texts are scanned once to compute their sizes, and planning shuffles only a few numbers per
document.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationflow.llm.numbering import null_safe_join_key, number_rows
from stationflow.operators.lookup import Lookup
from stationflow.sources.storage import materialize

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"

# Use many more ranges than partitions so that hash partitioning balances rows across tasks.
_RANGES_PER_PARTITION = 16
_MAX_DOCS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """Mixture settings: ``total_share`` times the corpus size, up to ``max_epochs`` per source."""

    total_share: float = 1.0
    max_epochs: float = 2.0

    def __post_init__(self) -> None:
        if not (0 <= self.total_share < math.inf and 0 <= self.max_epochs < math.inf):
            raise ValueError(
                "A mixture's share and epochs must be finite and not negative"
            )


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``size`` and content hash (``digest``).

    The size defaults to the number of words separated by ASCII whitespace. Pass ``size`` to use
    another measure, such as a column of token counts. Null or negative sizes count as 0.
    """
    size = F.regexp_count("text", F.lit(_WORD)) if size is None else size
    clamped_size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    return materialize(
        docs.select("doc_id", "source", clamped_size, _row_digest()), "sizes"
    )


def cycle_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle``, in code-point order, nulls last."""
    sources = number_rows(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return ``n_docs``, ``source_size``, ``target`` and the rounded ``budget`` per ``source``.

    The mixture is allocated in proportion to weight. If a source reaches its epoch limit, the
    excess is redistributed to the others, so the mixture is undersized only if all are exhausted.
    Null is treated as a regular source. Sources without a positive, finite weight get no budget,
    and multiple weights for the same source are summed.
    """
    key = null_safe_join_key("source").alias("source_key")
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    sources = materialize(
        sizes.groupBy("source", key)
        .agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(key).agg(F.expr("sum(double(weight)) weight")),
            "source_key",
            "left",
        )
        .withColumn("supply", F.col("source_size") * float(mixture.max_epochs)),
        "sources",
    )
    target = F.least(
        F.zeroifnull("weight") * _size_per_weight(sources, mixture), "supply"
    )
    budget = F.least(F.floor(target + 0.5), F.floor("supply"))
    metrics = "n_docs", "source_size", target.alias("target"), budget.alias("budget")
    return sources.select("source", *metrics)


def plan_mixture(sizes: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to the output of :func:`measure_documents`.

    ``taken`` is the size sampled from a document, including repeats, and sums to exactly the
    source's budget. Within a source, repeat counts differ by at most one, and at most one document
    is truncated. Empty documents have ``taken`` set to 0.

    All rows are preserved, including duplicates and null ids. The result is deterministic for the
    given rows and ``seed``, regardless of row order, partitioning or cluster.
    """
    spark = sizes.sparkSession
    sources = Lookup(
        targets.withColumn("source", null_safe_join_key("source")), ["source"]
    )
    (n_docs,) = sources.table.agg(F.zeroifnull(F.sum("n_docs"))).first()
    n_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    docs_per_range = min(n_docs // n_ranges + 1, _MAX_DOCS_PER_RANGE)

    # Keys are uniformly distributed, so equal-width ranges are balanced without sampling.
    sort_key = F.xxhash64("digest", F.lit(seed))
    key_range = F.floor(
        (sort_key / 2.0**64 + 0.5) * F.ceil(F.col("n_docs") / docs_per_range)
    )
    keyed = sizes.withColumns(
        {"source_name": F.col("source"), "source": null_safe_join_key("source")}
    )
    bucketed = sources.attach(keyed).withColumns(
        {"draw": sort_key, "key_range": key_range}
    )

    range_window = Window.partitionBy("source", "key_range").orderBy(
        "draw", "doc_id", "size"
    )
    range_starts = (
        bucketed.groupBy("source", "key_range")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "range_start",
            _preceding_size(Window.partitionBy("source").orderBy("key_range")),
        )
        .drop("size")
    )
    full_epochs_size = "budget div source_size * size"
    partial_epoch_size = "greatest(least(budget % source_size - start, size), 0)"
    return (
        bucketed.join(range_starts.hint("merge"), ["source", "key_range"])
        .withColumn("start", F.col("range_start") + _preceding_size(range_window))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"if(source_size = 0, 0, {full_epochs_size} + {partial_epoch_size}) AS taken",
            "source_name AS source",
            "digest",
        )
    )


def build_text_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a word-count plan, returning ``doc_id``, ``source``, 0-based ``epoch`` and ``text``.

    A document has one row per epoch it is sampled in. A truncated text ends after its last sampled
    word. Sorting by ``shuffle_key`` randomly interleaves sources and epochs.
    """
    words = F.regexp_extract_all("text", F.lit(rf"\G{_SPACE}*+{_WORD}"), 0)
    return _explode_epochs(
        docs, plan, "text", lambda n_words: F.array_join(F.slice(words, 1, n_words), "")
    )


def build_token_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan like :func:`build_text_mixture`, but to token ``ids`` arrays instead of text.

    The plan must be based on ``measure_documents(docs, size("ids"))``. Each source then contributes
    exactly its token budget. Null and empty arrays produce no rows.
    """
    return _explode_epochs(
        docs, plan, "ids", lambda n_tokens: F.slice("ids", 1, n_tokens)
    )


def summarize_mixture(plan: DataFrame) -> DataFrame:
    """Summarize a plan by ``source``, so it can be reviewed before any text is shuffled.

    ``share`` is the source's fraction of the mixture and ``epochs`` is the number of passes over
    it. Each is null if its denominator is zero. Of the ``n_docs`` documents, ``n_unused`` are not
    sampled (including empty ones), ``n_repeated`` are sampled more than once, and ``n_cut`` are
    truncated.
    """
    agg_exprs = (
        "count(*) AS n_docs",
        "max(source_size) AS source_size",
        "max(target) AS target",
        "sum(taken) AS taken",
        "count_if(taken = 0) AS n_unused",
        "count_if(taken > size) AS n_repeated",
        "count_if(try_mod(taken, size) > 0) AS n_cut",
    )
    sources = materialize(plan.groupBy("source").agg(*map(F.expr, agg_exprs)), "mixed")
    (total,) = sources.agg(F.zeroifnull(F.sum("taken"))).first()
    denominators = {"share": F.lit(total), "epochs": F.col("source_size")}
    return sources.withColumns(
        {name: F.try_divide("taken", denom) for name, denom in denominators.items()}
    )


def _explode_epochs(
    docs: DataFrame,
    plan: DataFrame,
    content_col: str,
    truncate: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per sampled document and epoch, applying ``truncate`` to partial documents."""
    contents = docs.select(
        null_safe_join_key("doc_id").alias("id"), _row_digest(), content_col
    )
    sampled = plan.filter("taken > 0").withColumn("id", null_safe_join_key("doc_id"))
    length = F.expr("least(taken - epoch * size, size)")
    truncated = F.when(length < F.col("size"), truncate(length.cast("int")))
    return (
        sampled.join(contents.dropDuplicates(["id", "digest"]), ["id", "digest"])
        .withColumn("epoch", F.expr("explode(sequence(0, int((taken - 1) div size)))"))
        .select(
            "doc_id",
            "source",
            "epoch",
            truncated.otherwise(F.col(content_col)).alias(content_col),
            F.xxhash64("epoch", "digest").alias("shuffle_key"),
        )
    )


def _size_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Compute the size per unit weight by water-filling, until no more sources are exhausted."""
    unit_size, prev_n_active = 0.0, None
    while True:
        is_active = F.col("weight") * unit_size < F.col("supply")
        total_size, exhausted_size, active_weight, n_active = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(~is_active, F.col("supply")))),
            F.sum(F.when(is_active, F.col("weight"))),
            F.count_if(is_active),
        ).first()
        if n_active in (0, prev_n_active):
            return unit_size
        unit_size = max(
            unit_size,
            (mixture.total_share * total_size - exhausted_size) / active_weight,
        )
        prev_n_active = n_active


def _preceding_size(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "size"
    )


def _row_digest() -> Column:
    return F.xxhash64(
        null_safe_join_key("doc_id"), null_safe_join_key("source"), "text"
    ).alias("digest")
