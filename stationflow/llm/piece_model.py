"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` components."""

import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from stationflow.llm.character_map import CharacterMap

MARKER = "▁"

# Enum values and field numbers from the public sentencepiece_model.proto schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "algorithm",
    24: "marker_last",
    35: "byte_fallback",
    44: "unknown_surface",
}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "dummy_prefix",
    4: "squeeze_spaces",
    5: "use_marker",
}

_VARINT, _DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A serialized model and the fields needed to encode and decode, with protobuf defaults."""

    serialized: bytes
    pieces: list[Piece]
    algorithm: int = UNIGRAM
    marker_last: bool = False
    byte_fallback: bool = False
    unknown_surface: bytes = " ⁇ ".encode()
    character_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    use_marker: bool = True

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a model from a local file on the driver."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` if it cannot be rebuilt exactly."""
        pieces, settings = [], {}
        for name, message in _fields(serialized, _MODEL_FIELDS):
            if name == "piece":
                piece = dict(_fields(message, _PIECE_FIELDS))
                (score,) = struct.unpack("<f", piece.get("score", bytes(4)))
                pieces.append(
                    Piece(piece["text"].decode(), score, piece.get("kind", NORMAL))
                )
            else:
                field_names = (
                    _TRAINER_FIELDS if name == "trainer" else _NORMALIZER_FIELDS
                )
                settings.update(_fields(message, field_names))
        model = cls(serialized, pieces, **settings)
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or model.marker_last
            or not model.use_marker
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        if any(piece.kind == UNUSED for piece in pieces):
            raise ValueError("Models with unused pieces are not supported")
        return model

    @property
    def symbols(self) -> list[str]:
        """The user-defined pieces, longest first. The character map leaves them unchanged."""
        texts = (piece.text for piece in self.pieces if piece.kind == USER_DEFINED)
        return sorted(texts, key=len, reverse=True)

    @property
    def is_wordwise(self) -> bool:
        """Whether the space marker is a piece and no piece spans a word and the following space."""
        texts = [piece.text for piece in self.pieces]
        boundary = re.compile(f"[^{MARKER}]{MARKER}")
        return MARKER in texts and not any(map(boundary.search, texts))

    def normalizing_steps(self) -> list[Callable[[str], str]]:
        """Return the character map and whitespace normalizers that the model enables."""
        steps = (
            [CharacterMap(self.character_map, self.symbols)]
            if self.character_map
            else []
        )
        if self.squeeze_spaces:
            collapse_spaces = normalizers.Replace(Regex(" {2,}"), " ")
            trim_spaces = normalizers.Replace(Regex(rf"\A |[ {MARKER}]+\z"), "")
            steps.append(
                normalizers.Sequence([collapse_spaces, trim_spaces]).normalize_str
            )
        return steps

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text that already has its dummy prefix."""
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        # Spaces become markers before lookup, so input can never match a space-prefixed piece.
        tokens = [
            f" {p.text}" if p.kind in (UNKNOWN, CONTROL) else p.text
            for p in self.pieces
        ]
        fallback, added = bool(self.byte_fallback), {}
        if self.algorithm == UNIGRAM:
            vocab = list(zip(tokens, self._unigram_scores(), strict=True))
            model = models.Unigram(vocab, unk_id, fallback)
        else:
            # User-defined symbols are extracted before BPE merges and before spaces become markers.
            added = {symbol: symbol.replace(MARKER, " ") for symbol in self.symbols}
            ids = {
                added.get(token, token): token_id
                for token_id, token in enumerate(tokens)
            }
            model = models.BPE(
                ids,
                self._merges(),
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=fallback,
            )
        tokenizer = Tokenizer(model)
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in added.values()]
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(MARKER, "never", split=False)
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the UTF-8 surface form of each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, text.replace(MARKER, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def _unigram_scores(self) -> list[float]:
        """Return the unigram scores, with overrides for byte and user-defined pieces.

        Byte pieces score below any segmentation of their literal text, so only byte fallback emits
        them. User-defined pieces score above any segmentation, increasing with byte length.
        """
        min_score = min(
            (piece.score for piece in self.pieces if piece.kind == NORMAL), default=0.0
        )
        byte_score = len("<0x00>") * (min(min_score, 0.0) - 10)
        return [
            {BYTE: byte_score, USER_DEFINED: 0.1 * (len(text.encode()) - 1)}.get(
                kind, score
            )
            for text, score, kind in self.pieces
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merges of two pieces into a third, highest score first.

        SentencePiece breaks ties by taking the leftmost merge, e.g. in a run of spaces. Ranking
        longer left-hand pieces first reproduces that behavior.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return [(left, right) for _, _, left, right in ranked_merges]


def _fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield ``(name, value)`` for each protobuf field listed in ``field_names``."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        elif wire_type == _DELIMITED:
            width, pos = _read_varint(message, pos)
            value = message[pos : pos + width]
            pos = pos + width
        elif width := _FIXED_WIDTHS.get(wire_type):
            value = message[pos : pos + width]
            pos = pos + width
        else:
            raise ValueError("This is not a SentencePiece model")
        if pos > len(message):
            raise ValueError("The SentencePiece model is cut short")
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for pos in range(start, len(message)):
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
        if message[pos] < 0x80:
            return value, pos + 1
    raise ValueError("The SentencePiece model is cut short")
