"""I-Match fingerprints (Chowdhury et al. 2002; Kołcz et al. 2004) in pure Spark SQL.

A document is reduced to its sorted distinct mid-frequency terms, which makes it insensitive to stop
words, typos and serial numbers. This lexicon is randomly partitioned into subsets, and the terms of
each subset are hashed into a signature, so a changed term affects only its own subset's signature.
A second lexicon contains every term and has separate signatures, so that texts with few terms in
the IDF band can still be matched. Every text gets signatures from both lexicons.

Terms are the lowercased alphanumeric sequences of the full text, represented as 64-bit hashes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.lookup import Lookup

_SEPARATOR, _LEXICON_SEPARATOR = ":", "/"

# Minimum denominator for in-band similarity, as unrelated texts share a term or two by chance.
_MIN_SIGNATURES = 8


def select_lexicon(
    docs: DataFrame, min_idf: float = math.log(2), max_idf: float = math.log(1000)
) -> DataFrame:
    """Return each ``term`` in the IDF band with its ``idf``, ``ln(n_docs / document frequency)``.

    All rows count, including duplicate and empty ones. By default a term is kept if it occurs in
    0.1% to 50% of rows, so a duplicate group that makes up a third of the rows keeps every term
    that occurs in at most a quarter of the rest. The 0.1% floor caps the lexicon at 1,000 times the
    average number of terms per document, regardless of corpus size.
    """
    terms = docs.select(F.explode(_distinct_terms()).alias("word"))
    doc_freqs = terms.groupBy(F.xxhash64("word").alias("term")).count()
    term_idfs = doc_freqs.select(
        "term", F.ln(docs.count() / F.col("count")).alias("idf")
    )
    return term_idfs.filter(F.col("idf").between(min_idf, max_idf))


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: tuple[str, ...] = ("doc_id",),
    n_bits: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each ``text``, with one signature per subset.

    Each of the two lexicons has ``2 ** n_bits`` subsets, and an empty subset has an empty
    signature. Adding a term therefore changes at most two signatures, regardless of text length.
    A text with no letters or digits is treated as a single term.

    Null is treated as empty, and identical texts have identical fingerprints. Rows with the same
    keys and text are deduplicated. Only term hashes are shuffled, and no shuffle is needed if the
    input is already partitioned by one of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = docs.select(
        *(
            F.col(key).alias(alias)
            for key, alias in zip(keys, key_aliases, strict=True)
        ),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        _distinct_terms().alias("words"),
    ).select(*key_aliases, "text_hash", F.explode_outer("words").alias("word"))
    term = F.when(F.isnotnull("word"), F.xxhash64("word")).otherwise(F.col("text_hash"))
    terms = Lookup(lexicon.select("term", "idf"), ["term"]).attach(
        words.withColumn("term", term).drop("word"), "left"
    )
    seeded_hash = F.xxhash64("term", F.lit(seed))
    doc_terms = terms.groupBy("text_hash", *key_aliases).agg(
        F.collect_list(F.when(F.isnotnull("idf"), seeded_hash)).alias("in_band"),
        F.collect_list(F.when(F.isnull("idf"), seeded_hash)).alias("outside"),
    )

    def build_signatures(hashes: Column) -> Column:
        subsets = _split_by_hash_bits(F.sort_array(F.array_distinct(hashes)), n_bits)
        return F.array_join(F.transform(subsets, _signature), _SEPARATOR)

    parts = build_signatures(F.col("in_band")), build_signatures(
        F.concat("in_band", "outside")
    )
    return doc_terms.select(
        *(
            F.col(alias).alias(key)
            for key, alias in zip(keys, key_aliases, strict=True)
        ),
        F.concat_ws(_LEXICON_SEPARATOR, *parts).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), taking the higher of the two lexicons.

    Signatures that are empty on both sides are ignored, but the in-band denominator is at least 8.
    """

    def lexicon_similarity(index: int, min_count: int) -> Column:
        signatures = (
            F.split(F.split(side, _LEXICON_SEPARATOR)[index], _SEPARATOR)
            for side in (left, right)
        )
        matches = F.zip_with(
            *signatures, lambda a, b: F.when(a != b, False).when(a != "", True)
        )

        def match_ratio(flags: Column) -> Column:
            return F.size(F.array_remove(flags, False)) / F.greatest(
                F.size(flags), F.lit(min_count)
            )

        return F.transform(F.array(F.array_compact(matches)), match_ratio)[0]

    return F.greatest(lexicon_similarity(0, _MIN_SIGNATURES), lexicon_similarity(1, 1))


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    )


def _split_by_hash_bits(terms: Column, n_bits: int) -> Column:
    """Partition term hashes into subsets by their lowest ``n_bits`` bits, preserving order."""

    def split_on_bit(subsets: Column, bit: Column) -> Column:
        def filter_bit(subset: Column, value: int) -> Column:
            return F.filter(subset, lambda term: F.getbit(term, bit) == value)

        return F.flatten(
            F.transform(subsets, lambda s: F.array(filter_bit(s, 0), filter_bit(s, 1)))
        )

    subsets = F.array(terms)
    for bit in range(n_bits):
        subsets = split_on_bit(subsets, F.lit(bit))
    return subsets


def _signature(subset: Column) -> Column:
    low_bits = F.xxhash64(subset).bitwiseAND(0xFFFFFFFF)
    return F.when(F.size(subset) > 0, F.hex(low_bits)).otherwise("")
