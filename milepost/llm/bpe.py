"""Encode and decode text using a byte-level BPE tokenizer file.

Token ids and decoded text match the ``tokenizers`` library, with no special tokens added or
skipped and no truncation or padding. Each distinct word is encoded once per chunk, and no shuffle
is required. Texts and words may have any length. Null texts and lists are treated as empty,
duplicate rows are preserved, and empty input produces an empty result.
"""

import itertools
import json
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, struct

from milepost.llm.frames import (
    add_fields,
    add_text_columns,
    lengths_to_offsets,
    slice_by_size,
)
from milepost.llm.merges import MergeTable
from milepost.llm.vocabularies import BYTE_CHARACTERS, token_to_bytes

_CHUNK_BYTES = 3 << 20
_CHUNK_TOKENS = 1 << 20
# Merging and decoding use up to 100 bytes per byte or token, so chunks are processed in batches.
_SYMBOLS_PER_BATCH = 1 << 17
# The split pattern used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-˿]+")
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class PreTokenizer:
    """Normalises text and splits it into words. BPE merges never cross word boundaries."""

    def __init__(self, config: dict):
        self._normalizers = _steps(config["normalizer"], "normalizers")
        _require_supported(
            all(s["type"] in ("NFC", "Lowercase", "Replace") for s in self._normalizers)
        )
        match _steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._word = regex.compile(_BYTE_LEVEL_PATTERN)
            case [
                {
                    "type": "Split",
                    "pattern": pattern,
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self._word = regex.compile(_as_regex(pattern))
            case _:
                _require_supported(False)
        steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        self._steps = json.dumps(
            steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    def split(self, text: str) -> list[str]:
        """Normalise text and split it into words. The text must not contain special tokens."""
        if any(map(_is_recent_unicode, set("".join(_NON_LATIN_PATTERN.findall(text))))):
            return self._split_by_own_tables(text)
        for step in self._normalizers:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Lowercase":
                text = text.replace(
                    "Σ", "σ"
                ).lower()  # tokenizers has no final-sigma rule.
            else:
                text = step["content"].join(
                    regex.split(_as_regex(step["pattern"]), text)
                )
        return self._word.findall(text)

    def _split_by_own_tables(self, text: str) -> list[str]:
        """Fall back to ``tokenizers``, since Unicode versions differ on recent characters."""
        if self._normalizers:
            text = self._library.normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [token_to_bytes(word).decode() for word, _ in words]

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._steps)


class BytePairTokenizer:
    """A byte-level BPE tokenizer, loaded once on the driver and serialized with each task."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"]
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, _MODEL_OPTIONS))
        )
        _require_supported(
            not any(
                token[option]
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
        )
        _require_supported(decoder is None or decoder["type"] == "ByteLevel")

        self._splitter = PreTokenizer(config)
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(
            regex.escape, sorted(self._special_ids, key=len, reverse=True)
        )
        self._special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        vocab = model["vocab"] | self._special_ids
        suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array([vocab[byte] for byte in BYTE_CHARACTERS])
        self._last_byte_ids = np.array(
            [vocab[byte + suffix] for byte in BYTE_CHARACTERS]
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        n_ids = max(vocab.values()) + 1
        self.merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]), n_ids
        )

        # Without a decoder, tokenizers joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (token_to_bytes, b"") if decoder else (str.encode, b" ")
        )
        id_to_bytes = {i: to_bytes(token) for token, i in model["vocab"].items()}
        id_to_bytes |= {i: token.encode() for token, i in self._special_ids.items()}
        self._spellings = pa.array(map(id_to_bytes.get, range(n_ids)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        words, text_offsets, special_ids_by_pos = self._split_texts(texts)
        slices = slice_by_size(
            pc.binary_length(words.dictionary).to_numpy(), _SYMBOLS_PER_BATCH
        )
        tokens = [
            self._encode_words(words.dictionary[batch_slice]) for batch_slice in slices
        ]
        tokens = (
            pa.chunked_array(tokens, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        ids = np.array(tokens.values)
        word_offsets = tokens.offsets.to_numpy()
        ids[word_offsets[list(special_ids_by_pos)]] = list(special_ids_by_pos.values())
        return pa.ListArray.from_arrays(word_offsets[text_offsets], ids)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode non-null lists of token ids, skipping null and out-of-vocabulary ids."""
        slices = slice_by_size(token_ids.value_lengths().to_numpy(), _SYMBOLS_PER_BATCH)
        return [
            text
            for batch_slice in slices
            for text in self._decode_lists(token_ids[batch_slice])
        ]

    def _split_texts(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, list[int], dict[int, int]]:
        """Return all words, the text offsets into them, and the special token ids by position.

        Words are dictionary-encoded as each text is split, so a repeated word costs four bytes.
        """
        word_to_index = defaultdict(itertools.count().__next__)
        indices = array("i")
        text_offsets = [0]
        special_ids_by_pos = {}
        for text in texts:
            for plain_text, *special in itertools.batched(
                self._special.split(text.as_py()), 2
            ):
                indices.extend(
                    map(word_to_index.__getitem__, self._splitter.split(plain_text))
                )
                if special:
                    special_ids_by_pos[len(indices)] = self._special_ids[special[0]]
                    indices.append(
                        word_to_index["?"]
                    )  # A one-byte placeholder yields one token.
            text_offsets.append(len(indices))
        dictionary = pa.array(list(word_to_index), pa.string())
        return (
            pa.DictionaryArray.from_arrays(np.asarray(indices), dictionary),
            text_offsets,
            special_ids_by_pos,
        )

    def _decode_lists(self, token_ids: pa.ListArray) -> list[str]:
        ids = pc.fill_null(token_ids.flatten(), -1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(token_ids.value_lengths().to_numpy())
        ]
        tokens_per_text = pa.ListArray.from_arrays(offsets, token_bytes.drop_null())
        texts = pc.binary_join(tokens_per_text, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
        symbols = self._byte_ids[data]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        tokens, counts = self.merges.encode(symbols, lengths)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), tokens.astype(np.int32)
        )


def encode_texts(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: Column | str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns for each text, without truncation."""

    def encode(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [ids, ids.value_lengths()]

    return add_text_columns(
        docs, text, encode, "token_ids array<int>, n_tokens long", _CHUNK_BYTES
    )


def decode_tokens(
    docs: DataFrame, tokenizer: BytePairTokenizer, token_ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` text column."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in slice_by_size(
                batch.value_lengths().to_numpy(), _CHUNK_TOKENS
            ):
                yield pa.array(tokenizer.decode(batch[chunk_slice]), pa.string())

    decoded = arrow_udf(decode, "string")(coalesce(token_ids, F.array()))
    return add_fields(docs, struct(decoded.alias("decoded")), ["decoded"])


def encode_and_decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: Column | str = "text"
) -> DataFrame:
    """Encode and decode each text in one pass, adding ``packed_ids`` and ``decoded`` columns.

    Ids are packed as little-endian uint32, the format that training data loaders read.
    """

    def round_trip(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        ids_per_text = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        return [
            [text_ids.tobytes() for text_ids in ids_per_text],
            tokenizer.decode(ids),
        ]

    schema = "packed_ids binary, decoded string"
    return add_text_columns(docs, text, round_trip, schema, _CHUNK_BYTES)


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    if step is None:
        return []
    return step[sequence_key] if step["type"] == "Sequence" else [step]


def _as_regex(pattern: dict) -> str:
    return pattern.get("Regex") or regex.escape(pattern["String"])


def _is_recent_unicode(character: str) -> bool:
    """Return whether a character is unassigned, or postdates Unicode 3.2 and may be normalised."""
    if unicodedata.ucd_3_2_0.category(character) != "Cn":
        return False
    category = unicodedata.category(character)
    return (
        category == "Cn"
        or category[0] == "M"
        or bool(unicodedata.decomposition(character))
    )


def _require_supported(is_supported: bool) -> None:
    if not is_supported:
        raise ValueError(
            "The file uses tokenizer settings beyond plain byte-level BPE."
        )
