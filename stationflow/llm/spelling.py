"""Spelling variant clustering: map rare words to frequent words at edit distance 1.

Word pairs come from a finite-state composition (:mod:`automata`), partitioned at its initial state.
A pair either starts with a shared letter and is partitioned by that ``prefix``, or starts with the
edit and is partitioned by the common suffix, ``ending``. Oversized partitions are split recursively
in the same way, so each pair belongs to exactly one partition, and the full vocabulary is never
loaded into a single task or the driver.
"""

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm import automata
from stationflow.operators.lookup import BUSIEST_KEYS, Lookup
from stationflow.sources.storage import WorkingTable, materialize, scratch_scope

LATIN_RUN = r"[A-Za-zÀ-ÿ]+"

# The default partition size is the number of words per task, clamped to this range.
MIN_PARTITION_WORDS = 1000
MAX_PARTITION_WORDS = 50_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_CAPITALS, _CAPITALS.lower())
_TO_UPPER = str.maketrans(_CAPITALS.lower(), _CAPITALS)
_PARTITION_COLUMNS = ["prefix", "ending_length", "ending"]
_PAIR_SCHEMA = "word string, n long, other string, other_n long"
_PAIRS_PER_BATCH = 10_000


def word_occurrences(docs: DataFrame, pattern: str = LATIN_RUN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match in the full text, lowercasing only A-Z.

    Null and empty texts produce no rows.
    """
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    words = F.regexp_extract_all(lowered, F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Build the vocabulary: each ``word`` that meets both thresholds, with its count ``n``.

    Length is measured in code points. Duplicate rows are counted and nulls are ignored.
    """
    long_words = occurrences.filter(F.length("word") >= min_length)
    counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    return materialize(counts.filter(F.col("n") >= min_count), "vocabulary")


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 2, partition_words: int | None = None
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to the output of :func:`count_words`.

    ``form`` is the most frequent of a word's ``n_near`` neighbours, with ties broken by code-point
    order. Unless it is at least ``min_ratio`` times as frequent as the word, it and ``form_n`` are
    null. ``root`` is the end of the chain of ``form`` links, which may be the word itself.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its word, or forms could circle"
        )
    symmetric_pairs = (
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbours = (
        find_near_pairs(vocabulary, partition_words)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near_n, near, near_n)) AS best"),
        )
    )
    form = F.when(F.col("best.near_n") >= min_ratio * F.col("n"), F.col("best"))
    with_forms = (
        vocabulary.select("word", "n")
        .join(neighbours, "word", "left")
        .select(
            "word",
            form["near"].alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            form["near_n"].alias("form_n"),
        )
    )
    words = materialize(with_forms, "forms")
    return words.join(_resolve_roots(words), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, pattern: str = LATIN_RUN
) -> DataFrame:
    """Replace each word in ``text`` with its ``root`` from :func:`group_variants`.

    Filter ``variants`` first to limit replacements. All-caps and initial capitals are preserved, as
    are the text between words, null and empty texts, other columns and duplicate rows. Texts are
    never truncated, and each is joined only with the variants it contains.
    """

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array, roots: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), roots.to_pylist(), strict=True)
        return pa.array(
            [
                _replace_variants(text, dict(pairs or ()), pattern)
                for text, pairs in rows
            ],
            "string",
        )

    row_key = F.monotonically_increasing_id().alias("doc_id")
    rows = materialize(docs.select(row_key, F.struct("*").alias("row")), "unspelt")
    words = word_occurrences(rows.select("doc_id", "row.text"), pattern)
    roots = Lookup(
        variants.filter("root != word").select("word", "root"), ["word"]
    ).attach(words)
    root_map = F.expr("map_from_entries(collect_set(struct(word, root))) AS roots")
    joined = rows.join(roots.groupBy("doc_id").agg(root_map), "doc_id", "left")
    row = F.col("row").withField("text", rewrite("row.text", "roots"))
    return joined.select(row.alias("row")).select("row.*")


def find_near_pairs(
    vocabulary: DataFrame, partition_words: int | None = None
) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` once per pair at edit distance 1.

    An edit inserts, deletes or substitutes one code point. ``partition_words`` limits the number
    of words per automaton and does not affect the result.
    """
    if partition_words is None:
        n_tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        words_per_task = vocabulary.count() // n_tasks
        partition_words = min(
            max(words_per_task, MIN_PARTITION_WORDS), MAX_PARTITION_WORDS
        )
    partitions = partition_vocabulary(vocabulary, partition_words).groupBy(
        _PARTITION_COLUMNS
    )
    return partitions.applyInArrow(_find_partition_pairs, _PAIR_SCHEMA)


def partition_vocabulary(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Assign each word to partitions keyed by ``prefix``, ``ending_length`` and ``ending``.

    If ``ending_length`` is 0, the partition covers all pairs with its prefix. Otherwise it covers
    pairs edited right after the prefix whose common suffix ends in ``ending``. An ``ending`` shorter
    than ``ending_length`` is the entire suffix, so the alphabet size bounds the partition size.
    """
    initial = vocabulary.selectExpr(
        "word", "n", "'' prefix", "0 ending_length", "'' ending"
    )
    table = WorkingTable(
        _split_oversized_partitions(initial.withColumn("is_crowded", F.lit(True))),
        "partitions",
    )
    while True:
        with scratch_scope():
            sizes = (
                table.rows.filter("length(ending) = ending_length")
                .groupBy(_PARTITION_COLUMNS)
                .count()
            )
            flagged = sizes.filter(F.col("count") > max_words).withColumn(
                "is_crowded", F.lit(True)
            )
            oversized = Lookup(flagged, _PARTITION_COLUMNS, counted_in="count")
            if oversized.table.isEmpty():
                return table.rows
            table.advance(
                _split_oversized_partitions(oversized.attach(table.rows, "left"))
            )


def _split_oversized_partitions(df: DataFrame) -> DataFrame:
    """Reassign the words in partitions flagged ``is_crowded`` to their subpartitions."""
    prefix = F.col("prefix")
    length = F.col("ending_length")
    suffix, suffix_after_edit = (
        F.substr("word", F.length(prefix) + start) for start in (1, 2)
    )
    next_length = F.greatest(2 * length, F.lit(1))

    def build_key(*values: Column | str | int) -> Column:
        return F.struct(
            *(
                F.lit(v).alias(name)
                for name, v in zip(_PARTITION_COLUMNS, values, strict=True)
            )
        )

    def build_edit_key(common_suffix: Column) -> Column:
        in_partition = F.right(common_suffix, length) == F.col("ending")
        return F.when(
            in_partition,
            build_key(prefix, next_length, F.right(common_suffix, next_length)),
        )

    next_prefix_key = build_key(F.left("word", F.length(prefix) + 1), 0, "")
    copy_key = F.when((length == 0) & (suffix != ""), next_prefix_key)
    child_keys = F.array(
        copy_key, build_edit_key(suffix), build_edit_key(suffix_after_edit)
    )
    keys = F.when(F.col("is_crowded"), F.array_distinct(F.array_compact(child_keys)))
    return df.select(
        "word", "n", F.inline(keys.otherwise(F.array(F.struct(*_PARTITION_COLUMNS))))
    )


def _find_partition_pairs(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefix, ending_length, _ = (part.as_py() for part in key)
    words = pa.Table.from_batches(batches).select(["word", "n"]).to_pydict()
    counts = {word[len(prefix) :]: n for word, n in zip(*words.values(), strict=True)}
    pairs = automata.one_edit_pairs(
        automata.minimal_acceptor(counts), ending_length > 0
    )
    rows = (
        {
            "word": prefix + left,
            "n": counts[left],
            "other": prefix + right,
            "other_n": counts[right],
        }
        for left, right in pairs
    )
    while batch := list(islice(rows, _PAIRS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _replace_variants(
    text: str | None, roots: dict[str, str], pattern: str
) -> str | None:
    def replace_match(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.translate(_TO_LOWER))) is None:
            return word
        n_upper = len(root) if word.isupper() else int(word[0].isupper())
        return root[:n_upper].translate(_TO_UPPER) + root[n_upper:]

    return re.sub(pattern, replace_match, text) if roots else text


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for each word that has a ``form``, using pointer jumping."""
    links = WorkingTable(
        words.filter("form IS NOT NULL").selectExpr("word", "form root"), "roots"
    )
    while True:
        with scratch_scope():
            parents = Lookup(
                links.rows.selectExpr("word root", "root next"), ["root"], BUSIEST_KEYS
            )
            updated_links = parents.attach(links.rows, "left").selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NOT NULL AS has_moved"
            )
            links.advance(updated_links)
        if links.rows.filter("has_moved").isEmpty():
            return links.rows.drop("has_moved")
