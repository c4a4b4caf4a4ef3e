"""SentencePiece encoding and decoding, backed by the ``tokenizers`` library."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationflow.llm.arrays import binary_column, flatten_bytes, list_column
from stationflow.llm.encoding import Encoder, library_ids, split_texts, set_num_threads
from stationflow.llm.piece_model import CONTROL, MARKER, UNKNOWN, PieceModel

_ENCODED_SCHEMA = "doc_id long, ids array<int>, n_tokens long, has_parity boolean, round_trips boolean"

_ROWS_PER_DECODING = 512


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = True, threads: int = 2
) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id``, ``ids`` and ``n_tokens``.

    Each task encodes its batches on ``threads`` threads. With ``verify``, ``has_parity`` indicates
    whether the SentencePiece library produces the same ids from the original model and text, and
    ``round_trips`` whether decoding restores the text exactly. The round trip fails for characters
    that are normalized or out of vocabulary, and for the marker ``▁`` itself. Without
    ``verify``, both columns are null. Null text is treated as an empty string and yields no ids.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_num_threads(threads)
        encoder = _Encoder(model, verify)
        decode = _Decoder(model)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for rows, ids, has_parity in encoder(texts):
                null_flags = pa.nulls(len(ids), pa.bool_())
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "has_parity": has_parity,
                    "round_trips": (
                        pc.equal(decode(ids), texts[rows]) if verify else null_flags
                    ),
                }
                yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, _ENCODED_SCHEMA
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, null where ``ids`` is null.

    Control ids are skipped. Null and out-of-vocabulary ids decode to the unknown piece, and invalid
    UTF-8 bytes to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _Decoder(model)
        for ids in batches:
            starts = range(0, len(ids), _ROWS_PER_DECODING)
            yield pa.concat_arrays(
                [decode(ids.slice(pos, _ROWS_PER_DECODING)) for pos in starts]
            )

    return encoded_df.withColumn("text", decode_batches("ids"))


class _Encoder:
    """A per-task rebuilt tokenizer with an optional parity check against SentencePiece."""

    def __init__(self, model: PieceModel, verify: bool) -> None:
        self._steps = model.normalizing_steps()
        self._dummy_prefix = " " if model.dummy_prefix else ""
        by_word, token_bytes = model.is_wordwise, None
        if by_word and model.byte_fallback:
            token_bytes = np.array([len(surface) for surface in model.surfaces()])
        self._rebuilt = Encoder(
            partial(library_ids, model.tokenizer()), by_word, token_bytes
        )
        self._original = (
            SentencePieceProcessor(model_proto=model.serialized) if verify else None
        )

    def __call__(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, pa.ListArray, pa.Array]]:
        """Yield the row slice, token ids and parity flags for each chunk of rows."""
        for segments, chunks in split_texts(
            self._normalize(texts), self._rebuilt.by_word
        ):
            packed = self._rebuilt.pack(pc.replace_substring(segments, MARKER, " "))
            for chunk in chunks:
                ids, offsets = chunk.gather(packed)
                has_parity = self._compare(texts[chunk.rows], ids, offsets)
                yield chunk.rows, list_column(ids.astype(np.int32), offsets), has_parity

    def _compare(
        self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        if self._original is None:
            return pa.nulls(len(texts), pa.bool_())
        expected_ids = map(self._original.encode, texts.to_pylist())
        actual_ids = (ids[start:stop].tolist() for start, stop in pairwise(offsets))
        return pa.array([a == b for a, b in zip(actual_ids, expected_ids, strict=True)])

    def _normalize(self, texts: pa.Array) -> pa.Array:
        for step in self._steps:
            texts = pa.array(map(step, texts.to_pylist()), texts.type)
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._dummy_prefix)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)


class _Decoder:
    """Decodes token ids by concatenating their bytes and stripping the dummy prefix space."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        kinds = [piece.kind for piece in model.pieces]
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        first_token_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.text.startswith(MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces, strict=True)
        ]
        self._surfaces = pa.array(surfaces + first_token_surfaces, pa.large_binary())
        self._size = len(kinds)
        self._unknown = kinds.index(UNKNOWN)
        self._is_spelled = np.array(kinds) != CONTROL
        self._is_marker = np.array([piece.text == MARKER for piece in model.pieces])
        self._skips_leading_markers = model.squeeze_spaces

    def __call__(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        is_emitted = self._is_spelled[ids]
        ends = lengths.cumsum()
        if self._skips_leading_markers:
            n_non_markers = np.append(0, np.cumsum(is_emitted & ~self._is_marker[ids]))
            is_emitted &= n_non_markers[1:] > np.repeat(
                n_non_markers[ends - lengths], lengths
            )
        emitted_indices = np.flatnonzero(is_emitted)
        ids = ids[emitted_indices]
        offsets = np.searchsorted(emitted_indices, np.append(0, ends))
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = _decode_utf8(binary_column(data, byte_offsets[offsets]))
        return pc.if_else(rows.is_valid(), texts, None)


def _decode_utf8(raw_bytes: pa.Array) -> pa.Array:
    try:
        return raw_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in raw_bytes.to_pylist()
        )
        return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])
