"""Build training sequences from raw documents: filter, deduplicate, pseudonymise and pack.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage reads the full output
of the previous stage. All stages except the last preserve the ``documents`` schema and pass extra
columns through unchanged. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    jaccard_join,
    language,
    packing,
    quality,
    queries,
    surrogates,
)
from stationflow.llm.tables import is_held_out, read_table
from stationflow.session import get_session
from stationflow.sources.storage import scratch_scope
from stationflow.sources.tables import Workspace

# The predicted language must be at least as likely as all the alternatives combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Texts are scored without truncation, and null text is treated as empty. Duplicate rows get the
    same score.
    """
    model = quality.fit_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        quality.score_quality(_wrap_rows(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Prediction uses the full text, so a null ``lang`` is allowed. Null texts and texts without
    letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    model = language.fit_languages(docs.filter(~is_held_out()))
    model = language.fit_ceilings(model, docs.filter(is_held_out()))
    scored_df = language.identify_languages(_wrap_rows(docs), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group.

    Texts are compared without truncation, and identical rows are reduced to one. Rows with no
    words or a null id are never treated as duplicates and are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars``.

    No rows are dropped and no texts are truncated. Null and empty texts are unchanged.
    """
    pseudonymised_df = surrogates.replace_entities(
        _wrap_rows(docs), queries.get_surrogate_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in the packed sequences.

    Null or empty text produces only the end token. Long texts are split into pieces, and duplicate
    rows are packed once per occurrence.
    """
    pieces_df = queries.checksummed_pieces(docs, queries.load_vocabulary())
    return packing.pack_pieces(pieces_df, packing.Packing(queries.SEQUENCE_LENGTH))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the last stage's output.

    Each stage writes Parquet under its own name, overwriting any previous run, and the next stage
    reads it back. Without ``output_dir``, outputs are kept only for the application's lifetime.
    """
    workspace = Workspace.at(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so added columns cannot overwrite inputs."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for every stage's table")
    arguments = parser.parse_args()
    session = get_session()
    if not session.conf.get(queries.SURROGATE_KEY_SETTING, None):
        parser.error(
            f"set {queries.SURROGATE_KEY_SETTING}, or anyone could trace the surrogates"
        )
    run(session, arguments.data_dir, arguments.output_dir)
