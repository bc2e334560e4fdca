"""SentencePiece BPE encoding and decoding, with seeded merge dropout.

The encoder keeps a priority queue of mergeable adjacent symbols and applies the highest-scoring
merge, leftmost first, until none remain. Dropout (Provilkov et al., "BPE-Dropout", 2020) skips some
candidates, giving a word multiple segmentations that all decode to the same text. Whether a
candidate is skipped depends on a hash of the seed, document id, position and piece. Task retries
are therefore deterministic, and a new seed gives a new tokenization for the next epoch.
"""

import heapq
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martwright.llm.arrays import (
    to_list_array,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    string_bytes,
)
from martwright.llm.batches import with_computed_column

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\u2581"
_NO_MERGE = np.int64(1 << 30)
# Runs are bucketed by these maximum lengths and padded into a matrix for vectorized merging.
_RUN_WIDTHS = (1, 4, 8, 12, 20, 64)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE model. Pairs of pieces are keyed by `_pair_key`."""

    spellings: pa.Array
    char_pieces: np.ndarray
    byte_pieces: np.ndarray
    neighbours: pd.Index
    mergeable: pd.Index
    merged_pieces: np.ndarray
    merge_ranks: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

        Lossless encoding requires a BPE model with byte fallback and no text normalization.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_pieces = {
            int(piece): bytes([byte]) for byte, piece in enumerate(byte_pieces)
        }
        special_pieces |= {piece: b"" for piece in ids if model.is_control(piece)}
        special_pieces[model.unk_id()] = "\ufffd".encode()
        texts = [model.id_to_piece(piece).replace(_SPACE_MARK, " ") for piece in ids]
        text_to_id = {
            texts[piece]: piece for piece in ids if piece not in special_pieces
        }

        char_pieces = np.full(0x110000, -1, np.int32)
        merges, char_bigrams = {}, set()
        for text, piece in text_to_id.items():
            if len(text) == 1:
                char_pieces[ord(text)] = piece
            char_bigrams.update(
                starmap(_pair_key, pairwise(text_to_id.get(char, 0) for char in text))
            )
            for left, right in ((text[:i], text[i:]) for i in range(1, len(text))):
                if left in text_to_id and right in text_to_id:
                    merges[_pair_key(text_to_id[left], text_to_id[right])] = piece
        scores = [-model.get_score(piece) for piece in merges.values()]
        # Index.get_indexer returns -1 for an unknown pair, which selects the sentinels appended here.
        vocabulary = cls(
            pa.array(
                [
                    *(special_pieces.get(n, texts[n].encode()) for n in ids),
                    "\ufffd".encode(),
                ]
            ),
            char_pieces,
            byte_pieces,
            pd.Index(sorted(char_bigrams)),
            pd.Index(list(merges)),
            np.array([*merges.values(), -1]),
            np.append(np.unique(scores, return_inverse=True)[1], _NO_MERGE),
        )
        sample = " Unbelievably  \ufb01ne tokenisation\n2\u00b2 \U0001f9ff"
        if vocabulary.encode(pa.array([sample]), np.zeros(1), 0)[
            0
        ].as_py() != model.encode(sample):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return vocabulary

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids, using its integer key to seed merge dropout."""
        non_null_texts = texts.cast(pa.string()).fill_null("")
        prefix = pc.if_else(pc.equal(non_null_texts, ""), "", " ")
        data, offsets = string_bytes(
            pc.binary_join_element_wise(prefix, non_null_texts, "")
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_starts = np.searchsorted(char_starts, offsets)
        salts = mix64(concat_ranges(mix64(keys).view(np.int64), np.diff(text_starts)))
        symbols = self.char_pieces[code_points(data)].astype(np.int64)

        ids_by_byte = np.full(len(data), -1, np.int32)
        ids_by_byte[char_starts] = _BpeMerger(self, dropout).merge(
            symbols, salts, text_starts
        )
        unknown_idx = np.flatnonzero(symbols < 0)
        fallback_idx = concat_ranges(
            char_starts[unknown_idx],
            np.diff(char_starts, append=len(data))[unknown_idx],
        )
        ids_by_byte[fallback_idx] = self.byte_pieces[data[fallback_idx]]
        starts = np.flatnonzero(ids_by_byte >= 0)
        return to_list_array(
            ids_by_byte[starts], np.searchsorted(starts, offsets), texts.is_null()
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(
                token_bytes, lengths_to_offsets(lengths), token_ids.is_null()
            ),
            b"",
        )
        unprefixed = pc.binary_replace_slice(joined, 0, 1, b"")
        return pc.if_else(pc.starts_with(joined, " "), unprefixed, joined)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize the full text of each row into a `token_ids` column, without a shuffle.

    Each candidate merge is skipped with probability `dropout`. At 0 the ids match SentencePiece,
    except that a literal U+2581 uses byte fallback, as it would otherwise decode to a space.
    Null text returns null and empty text returns no tokens. Rows with the same id and text get the
    same tokens, and a null id is treated as 0. An existing `token_ids` column is replaced, and
    `keep` selects which other columns to retain.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        keys = doc_ids.fill_null(0).to_numpy().astype(np.uint64) ^ mix64(
            np.array([seed])
        )
        return vocabulary.encode(texts, keys, dropout)

    return with_computed_column(
        docs, ["doc_id", "text"], encode_batch, "token_ids array<int>", keep
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    Null input returns null, and control tokens are skipped. Null ids, unknown ids and invalid
    UTF-8 decode to U+FFFD. An existing `decoded` column is replaced.
    """
    decoded_df = with_computed_column(
        encoded_df, ["token_ids"], vocabulary.decode, "decoded binary", keep
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two piece ids into one key, which is negative if either id is -1."""
    return left << 24 | right


class _BpeMerger:
    """Applies BPE merges by priority. Each merge replaces the left symbol and sets the right to -1."""

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        self._vocabulary = vocabulary
        self._piece_keys = mix64(vocabulary.merged_pieces) | np.uint64(1)
        self._skip_below = np.uint64(dropout * 2**32)

    def merge(
        self, symbols: np.ndarray, salts: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Apply merges to the concatenated texts that begin at `text_starts`.

        A merge cannot span two characters that are never adjacent in any piece, so the input is
        split at those boundaries and each run is merged independently.
        """
        pairs = _pair_key(symbols[:-1], symbols[1:])
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = self._vocabulary.neighbours.get_indexer(pairs) < 0
        is_start[text_starts] = True
        run_offsets = np.flatnonzero(is_start)
        lengths = np.diff(run_offsets)
        merged = symbols.copy()
        for prev_width, width in pairwise(_RUN_WIDTHS):
            runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            row_idx = np.arange(width + 1)[:, None]
            valid_mask = row_idx < lengths[runs]
            positions = np.where(valid_mask, run_offsets[runs] + row_idx, 0)
            matrix = np.where(valid_mask, symbols[positions], -1)
            self._merge_side_by_side(matrix, salts[positions].ravel())
            merged[positions[valid_mask]] = matrix[valid_mask]
        for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
            positions = slice(run_offsets[run], run_offsets[run + 1])
            self._merge_from_heap(merged[positions], salts[positions])
        return merged

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merge rank and piece. Unknown or skipped merges rank `_NO_MERGE`."""
        vocabulary = self._vocabulary
        merge_idx = vocabulary.mergeable.get_indexer(_pair_key(left, right))
        dropout_mask = (salts * self._piece_keys[merge_idx]) >> np.uint64(
            32
        ) < self._skip_below
        merge_idx[dropout_mask] = -1
        return vocabulary.merge_ranks[merge_idx], vocabulary.merged_pieces[merge_idx]

    def _merge_side_by_side(self, matrix: np.ndarray, salts: np.ndarray) -> None:
        """Merge runs in place, one per column, applying every column's best candidate at each step.

        The last row is padding and acts as the sentinel neighbour for both ends of a run.
        """
        num_runs = matrix.shape[1]
        symbols = matrix.ravel()
        next_idx = np.arange(matrix.size) + num_runs
        prev_idx = np.arange(matrix.size) - num_runs
        priorities = np.full(matrix.size, _NO_MERGE << 32)
        pieces = np.empty(matrix.size, np.int64)
        dirty_idx = np.flatnonzero(symbols[num_runs:] >= 0)
        while len(dirty_idx):
            right_symbols = symbols[next_idx[dirty_idx]]
            ranks, pieces[dirty_idx] = self._candidates(
                symbols[dirty_idx], right_symbols, salts[dirty_idx]
            )
            priorities[dirty_idx] = ranks << 32 | dirty_idx
            best = priorities.reshape(matrix.shape).min(axis=0)
            left = best[best < _NO_MERGE << 32] & 0xFFFFFFFF
            right = next_idx[left]
            symbols[left], symbols[right], priorities[right] = (
                pieces[left],
                -1,
                _NO_MERGE << 32,
            )
            next_idx[left] = successors = next_idx[right]
            prev_idx[successors] = left
            predecessors = prev_idx[left]
            dirty_idx = np.concatenate([predecessors[predecessors >= 0], left])

    def _merge_from_heap(self, symbols: np.ndarray, salts: np.ndarray) -> None:
        """Merge one long run in place, using a heap to avoid scanning all candidates at each step."""
        vocabulary = self._vocabulary
        length = len(symbols)
        pieces = [*symbols.tolist(), -1]
        next_idx = list(range(1, length + 2))
        prev_idx = list(range(-1, length))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            pair = _pair_key(pieces[left], pieces[next_idx[left]])
            if pair in vocabulary.mergeable:
                merge_idx = vocabulary.mergeable.get_loc(pair)
                dropout_hash = (
                    int(salts[left]) * int(self._piece_keys[merge_idx]) % 2**64 >> 32
                )
                if dropout_hash >= self._skip_below:
                    heapq.heappush(
                        heap,
                        (int(vocabulary.merge_ranks[merge_idx]), left, pair, merge_idx),
                    )

        for left in range(length):
            push_candidate(left)
        while heap:
            _, left, pair, merge_idx = heapq.heappop(heap)
            right = next_idx[left]
            if _pair_key(pieces[left], pieces[right]) == pair:
                pieces[left], pieces[right] = (
                    int(vocabulary.merged_pieces[merge_idx]),
                    -1,
                )
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(left)
                if left:
                    push_candidate(prev_idx[left])
        symbols[:] = pieces[:-1]
