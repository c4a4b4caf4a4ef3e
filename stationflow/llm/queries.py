"""Queries that run each operator on its full table in a data directory with production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    jaccard_join,
    language,
    mixing,
    packing,
    quality,
    sentence_pieces,
    surrogates,
    token_counts,
    vector_search,
)
from stationflow.llm.encoding import Vocabulary, resolve_tokenizer_path
from stationflow.llm.piece_model import PieceModel
from stationflow.llm.tables import is_held_out, read_table

# Default tokenizer files in TOKENIZER_DIR, used unless a job specifies its own.
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 1024

# Weights are assigned to sources round-robin.
WEIGHT_CYCLE = (5, 2, 1)
MIXTURE = mixing.Mixture(total_share=1.5, max_epochs=2)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.stationflow.surrogates.secret"
TRIAL_KEY = "a public key, only for trying things out"

log = logging.getLogger(__name__)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with models fitted on the training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = language.fit_languages(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document's text with surrogates and list the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, get_surrogate_key(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with boosted trees fitted on the training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity on five-word shingles."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = vector_search.build_index(embeddings)
    return vector_search.search(index, embeddings.filter("vec_id % 100 = 0"))


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents by token length and report what a context of each length would retain."""
    docs = read_table(spark, data_dir, "documents")
    doc_lengths = token_counts.count_tokens(docs, load_vocabulary(tokenizer_path))
    return token_counts.length_histogram(doc_lengths)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences, returning each one's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = checksummed_pieces(docs, load_vocabulary(tokenizer_path)).drop("ids")
    return packing.pack_pieces(pieces, packing.Packing(SEQUENCE_LENGTH))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, with parity and round-trip checks."""
    model = PieceModel.from_file(model_path or resolve_tokenizer_path(PIECE_MODEL_FILE))
    return sentence_pieces.encode_pieces(
        read_table(spark, data_dir, "documents"), model
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word count in a weighted mixture 1.5 times the corpus size."""
    sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.cycle_weights(sizes, WEIGHT_CYCLE), MIXTURE
    )
    return mixing.plan_mixture(sizes, targets).drop("digest")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, or warn and fall back to a publicly known default."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so surrogates can be traced by guessing", SURROGATE_KEY_SETTING
    )
    return TRIAL_KEY


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to the byte-level BPE tokenizer."""
    return Vocabulary.from_file(path or resolve_tokenizer_path(BYTE_BPE_FILE))


def checksummed_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Split documents into pieces for production sequences and add an ``ids_crc32`` checksum."""
    pieces = packing.split_into_pieces(
        docs, vocabulary, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
