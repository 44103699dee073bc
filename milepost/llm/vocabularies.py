"""Readers for the vocabulary files of public tokenizers."""

import base64
import json
import os
from pathlib import Path

_CONTINUATION_PREFIX = "##"


def _byte_characters() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100."""
    replacements = map(chr, range(0x100, 0x200))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(replacements) for c in characters
    )


# Byte-to-Unicode mapping used by byte-level vocabularies, indexed by byte value.
BYTE_CHARACTERS = _byte_characters()
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)}


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Resolve a file name in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return Path(folder) / name


def token_to_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def read_wordpieces(path: str | Path) -> list[bytes]:
    """Read a vocabulary's subword pieces, marking word-initial pieces with a leading space.

    Supports a WordPiece list (``.txt``), a rank file (``.tiktoken``), or a tokenizer file
    (``.json``) with a WordPiece model or a byte-level model that marks word starts.
    """
    path = Path(path)
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".tiktoken":
        return [base64.b64decode(line.split()[0]) for line in text.splitlines()]
    if path.suffix != ".json":
        return [_encode_wordpiece(piece) for piece in text.split("\n") if piece]

    model = json.loads(text)["model"]
    if model["type"] == "WordPiece":
        return [
            _encode_wordpiece(piece, model["continuing_subword_prefix"])
            for piece in model["vocab"]
        ]
    if model.get("end_of_word_suffix") or not set(BYTE_CHARACTERS).issubset(
        model["vocab"]
    ):
        raise ValueError(
            f"{path} holds no byte-level pieces that mark the starts of words."
        )
    return [token_to_bytes(token) for token in model["vocab"]]


def _encode_wordpiece(
    piece: str, continuation_prefix: str = _CONTINUATION_PREFIX
) -> bytes:
    stripped = piece.removeprefix(continuation_prefix)
    return (stripped if stripped not in ("", piece) else f" {piece}").encode()
