"""The bytes that the tokens of a vocabulary stand for."""

from __future__ import annotations

import re

import pyarrow as pa

#: Bytes that byte-level vocabularies write as themselves.  The others, in
#: order, are written as the characters from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
HIDDEN = [byte for byte in range(256) if byte not in VISIBLE]
BYTES = {**{chr(byte): byte for byte in VISIBLE}, **{chr(256 + i): byte for i, byte in enumerate(HIDDEN)}}


def byte_level_pieces(tokenizer) -> pa.Array:
    """For each id of a byte-level ``tokenizers`` vocabulary, its bytes.

    An entry with a character that stands for no byte is its own text."""
    tokens = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    pieces = [tokens.get(i, "") for i in range(max(tokens, default=-1) + 1)]
    return pa.array([bytes(map(BYTES.__getitem__, piece)) if BYTES.keys() >= set(piece) else piece.encode()
                     for piece in pieces], pa.binary())


def sentence_pieces(model) -> pa.Array:
    """For each id of a ``sentencepiece`` model, its bytes: U+2581 is a space,
    and <0xHH> a single byte."""
    def spelled(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    return pa.array([spelled(model.id_to_piece(i)) for i in range(model.get_piece_size())], pa.binary())
