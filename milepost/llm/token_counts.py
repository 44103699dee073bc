"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match tokenizers backtrack after every token. Here, each node of the vocabulary trie
has a precomputed failure link: how many tokens to emit when the next byte does not match, and which
node to resume from. Each byte is read only once (Song et al., "Fast WordPiece tokenization", 2021).
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from milepost.llm.frames import add_text_columns

# Each distinct word is tokenized once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 8 << 20
_ROOT = 0
_N_BYTES = 256


class WordPieceCounter:
    """Longest-match automaton over a WordPiece vocabulary. Word-initial pieces start with a space.

    Attributes:
        edges: Maps ``node + byte`` to the child node. Node ids are multiples of 256.
        failures: Maps a node to its failure link and the number of pieces popped by following it.
            Nodes whose prefix cannot be tokenized have no entry.
    """

    def __init__(self, pieces: Iterable[bytes]):
        pieces = set(pieces)
        prefixes = {piece[: i + 1] for piece in pieces for i in range(len(piece))}
        nodes = {b"": _ROOT}
        self.edges: dict[int, int] = {}
        self.failures: dict[int, tuple[int, int]] = {}
        # Failure links point to shorter prefixes, so build those first.
        for prefix in sorted(prefixes, key=len):
            parent = nodes[prefix[:-1]]
            byte = prefix[-1]
            node = len(nodes) * _N_BYTES
            nodes[prefix] = self.edges[parent + byte] = node
            if failure := (
                (_ROOT, 1) if prefix in pieces else self._fail_over(parent, byte)
            ):
                self.failures[node] = failure

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self.edges
        failures = self.failures
        node = _ROOT
        n_pieces = 0
        try:
            for byte in b" " + word:
                while (child := edges.get(node + byte)) is None:
                    node, n_popped = failures[node]
                    n_pieces += n_popped
                node = child
            while node != _ROOT:
                node, n_popped = failures[node]
                n_pieces += n_popped
        except KeyError:
            return 0
        return n_pieces

    def count_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the ``n_words``, ``n_tokens`` and ``n_unknown`` arrays for ``count_tokens``."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_binary())
        is_word = pc.binary_length(distinct_words).to_numpy() > 0
        n_pieces = np.fromiter(
            map(self.count, distinct_words.to_pylist()), np.int64, len(distinct_words)
        )
        # Even an empty text splits into one element, so reduceat never gets an empty segment.
        word_indices = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()[:-1]
        per_word_counts = (1, np.maximum(n_pieces, 1), n_pieces == 0)
        return [
            np.add.reduceat((is_word * n)[word_indices], offsets)
            for n in per_word_counts
        ]

    def _fail_over(self, node: int, byte: int) -> tuple[int, int] | None:
        """Follow failure links until ``byte`` matches. Return (child, pieces popped) or None."""
        total_popped = 0
        while node in self.failures:
            node, n_popped = self.failures[node]
            total_popped += n_popped
            if node + byte in self.edges:
                return self.edges[node + byte], total_popped
        return None


def count_tokens(
    docs: DataFrame, counter: WordPieceCounter, text: Column | str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, without a shuffle.

    Words are split on ASCII whitespace, with no normalization or length limit. A word that cannot
    be tokenized counts as one unknown token. All counts are 0 for null or blank text. Duplicate
    rows are counted independently, and empty input returns an empty result.
    """
    schema = "n_words long, n_tokens long, n_unknown long"
    return add_text_columns(docs, text, counter.count_texts, schema, _CHUNK_BYTES)
