"""A common interface for loading ``tokenizers`` and ``sentencepiece`` model files."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

# Final UTF-8 bytes of whitespace characters (all below U+3001), and a table of all other bytes.
_WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_IS_NON_SPACE_END_BYTE = bytes(code not in _WHITESPACE_END_BYTES for code in range(256))

# Lead bytes of the two-byte characters from U+00C0 onwards, none of which is whitespace.
_IS_NON_SPACE_LEAD_BYTE = bytes(0xC3 <= code <= 0xDF for code in range(256))

_IS_ASCII_LETTER = bytes(bytes([code]).isalpha() for code in range(256))
_BREAKS, _STOPS = b" \n", b".,"

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100))

_SPACE_MARK = "\u2581"

# Detects any normalisation of whitespace, case, control characters or compatibility characters.
_PROBE_TEXT = "  A\tb\x01  \ufb01\u00a0e\u0301\U000f0000\n "


class Vocabulary(NamedTuple):
    """A function that encodes UTF-8 text as token ids, and the bytes that each id represents.

    ``wordwise`` is true if encoding is lossless and no token crosses a boundary found by
    ``word_boundary_mask``. ``prepare`` applies the insertions and replacements that the tokenizer
    itself would make to a text.
    """

    encode: Callable[[bytes], list[int]]
    spellings: list[bytes]
    wordwise: bool
    prepare: Callable[[bytes], bytes] = bytes


def load_vocabulary(path: str, specials_as_text: bool = False) -> Vocabulary:
    """Load a ``.model`` file with ``sentencepiece``, or any other file with ``tokenizers``.

    If ``specials_as_text`` is set, special token strings are encoded as ordinary text.
    SentencePiece always treats them this way.
    """
    if path.endswith(".model"):
        return _from_sentencepiece(SentencePieceProcessor(model_file=path))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return _from_tokenizer(tokenizer)


def word_boundary_mask(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets, 0 through ``len(text)``, where the text can be split."""

    def byte_mask(table: bytes, lag: int) -> np.ndarray:
        return np.frombuffer(padded.translate(table), bool, len(text) + 1, 2 - lag)

    padded = b"  " + text + b"\0"
    is_space, is_punct = (
        bytes(code in chars for code in range(256)) for chars in (_BREAKS, _STOPS)
    )
    after_non_space = byte_mask(_IS_NON_SPACE_END_BYTE, 1) | byte_mask(
        _IS_NON_SPACE_LEAD_BYTE, 2
    )
    return (byte_mask(is_space, 0) & after_non_space) | (
        byte_mask(is_punct, 0) & byte_mask(_IS_ASCII_LETTER, 1)
    )


def _from_tokenizer(tokenizer: Tokenizer) -> Vocabulary:
    def encode(text: bytes) -> list[int]:
        return tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
            0
        ].ids

    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocab = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for piece, token_id in vocab.items():
        decoded = piece.translate(_CHAR_TO_BYTE).encode("latin-1", "replace")
        token_bytes[token_id] = piece.encode() if token_id in added_tokens else decoded
    wordwise = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and vocab.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        and not any(
            set(token.content.encode()) & set(_BREAKS + _STOPS)
            for token in added_tokens.values()
        )
    )
    return Vocabulary(encode, token_bytes, wordwise)


def _from_sentencepiece(model: SentencePieceProcessor) -> Vocabulary:
    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()

    token_bytes = list(map(id_to_bytes, range(model.vocab_size())))
    round_trip = b"".join(
        token_bytes[token_id] for token_id in model.encode(_PROBE_TEXT)
    )
    # There is never a boundary directly before or after a tab, so any match is inside a piece.
    multibyte_pieces = b"\t".join(piece for piece in token_bytes if len(piece) > 1)
    if (
        round_trip != f" {_PROBE_TEXT}".encode()
        or b"\n" in multibyte_pieces
        or word_boundary_mask(multibyte_pieces).any()
    ):
        return Vocabulary(lambda text: model.encode(text.decode()), token_bytes, False)

    # The model prepends a space to every text. Isolate it with a newline, which never merges.
    num_prefix_tokens = len(model.encode("\n"))
    return Vocabulary(
        lambda text: model.encode(f"\n{text.decode()}")[num_prefix_tokens:],
        token_bytes,
        True,
        lambda text: text and b" " + text.replace(_SPACE_MARK.encode(), b" "),
    )
