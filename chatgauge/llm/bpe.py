"""Byte-level BPE encoding (by dynamic programming over prefixes) and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own bytes. So of
all tokens that end a given prefix, exactly one is compatible with the last token of the preceding prefix. An
Aho-Corasick automaton finds the tokens ending at each byte, the compatible one is stored, and the encoding is recovered
by backtracking from the last byte. No merges are applied, and the run time is linear regardless of word length.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from chatgauge.llm.arrays import lengths_to_offsets, run_start_mask
from chatgauge.llm.bpe_pieces import pretokenize
from chatgauge.llm.texts import Columns, Texts, annotate
from chatgauge.sources.storage import Folder

MAX_FILE_BYTES = 64 << 20

# Bytes that a byte-level vocabulary maps to their own code points. The rest map, in order, to U+0100 and up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SEPARATOR = 0x100
_PAIR_CACHE_SIZE = 1 << 17
_MIN_VECTORIZED_BATCH = 64
# Pieces are deduplicated per chunk before encoding, so larger chunks are faster but use more memory.
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    ``spellings`` holds the bytes of each token id. ``merges`` maps a pair of ids to its merge rank. ``origins`` maps
    each reachable id to the ``(rank, left, right)`` of the merge that produces it; single bytes have rank -1.
    ``added`` maps added tokens, which match anywhere in a text (such as an end-of-text marker), to their ids.
    """

    spellings: list[bytes]
    merges: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    added: dict[str, int]

    @classmethod
    def parse(cls, tokenizer: dict) -> Vocabulary:
        """The vocabulary in the content of a ``tokenizer.json``. Settings that would change the ids are refused."""
        _require_plain_byte_level(tokenizer)
        ids = tokenizer["model"]["vocab"]
        added = {
            token["content"]: token["id"] for token in tokenizer.get("added_tokens", ())
        }
        remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
        to_byte = {byte: byte for byte in _VISIBLE_BYTES} | dict(
            enumerate(remapped_bytes, 0x100)
        )
        id_to_bytes = {
            id_: token.translate(to_byte).encode("latin-1")
            for token, id_ in ids.items()
            if token not in added
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in added.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        merges = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        origins = {ids[chr(code_point)]: (-1, -1, -1) for code_point in to_byte}
        vocabulary = cls(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            merges,
            origins,
            added,
        )
        id_to_rank = {
            ids[left + right]: rank for rank, (left, right) in enumerate(pairs)
        }
        for (left, right), rank in merges.items():
            if max(id_to_rank.get(left, -1), id_to_rank.get(right, -1)) > rank:
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
            if (
                left in origins
                and right in origins
                and vocabulary.compatible(left, right, rank)
            ):
                origins[ids["".join(pairs[rank])]] = (rank, left, right)
        return vocabulary

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` would cross the boundary between two tokens.

        Undoes the merges that produced the tokens, latest first. For each pair exposed at the boundary, another merge
        must consume one of its tokens before the pair itself can merge. Merges of equal rank apply left to right.
        """
        left_limit = right_limit = rank_limit
        while True:
            rank = self.merges.get((left, right), math.inf)
            if rank < left_limit and rank <= right_limit:
                return False
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, left_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, right_limit = inner_right, right_rank
            else:
                return True


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` from any file system that Spark can reach. Every task gets it, so it is bounded."""
    if Folder(spark, path).size() > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES:,} bytes")
    folder, _, name = path.rpartition("/")
    return Vocabulary.parse(json.loads(Folder(spark, folder or ".").read(name)))


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            " " in token["content"]
            or any(token.get(key) for key in ("single_word", "lstrip", "rstrip"))
            for token in tokenizer.get("added_tokens", ())
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


class Codec:
    """Per-task BPE encoder and decoder. The automaton and a bounded pair compatibility cache are built lazily."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())
        self._sizes = Texts.of(self._spellings).lengths

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.vocabulary.origins:
            automaton.add_word(
                self.vocabulary.spellings[token].decode("latin-1"), token
            )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> Callable[[int, int], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self.vocabulary.compatible)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        texts = Texts.of(
            pa.array(
                [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]
            )
        )
        added = {token.encode(): id_ for token, id_ in self.vocabulary.added.items()}
        pieces = pretokenize(texts, added)
        dict_encoded = pieces.to_arrow().dictionary_encode()
        unique_pieces = Texts.of(dict_encoded.dictionary)
        last_tokens = self._last_tokens(unique_pieces)
        for token, id_ in added.items():
            if (piece_idx := dict_encoded.dictionary.index(token).as_py()) >= 0:
                last_tokens[unique_pieces.offsets[piece_idx + 1] - 1] = id_
        ids = Texts.of(
            self._read_back(unique_pieces, last_tokens).take(dict_encoded.indices)
        )
        return (
            ids.data.view("<i4"),
            ids.offsets[np.searchsorted(pieces.offsets, texts.offsets)] // 4,
        )

    def _matches(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching tokens ordered by end byte, and the index of the first match ending at each byte."""
        delimited = (
            np.insert(pieces.data.astype("<u2"), pieces.offsets[1:], _SEPARATOR)
            .tobytes()
            .decode("utf-16-le")
        )
        ends, tokens = (
            np.fromiter(chain.from_iterable(self._automaton.iter(delimited)), np.int32)
            .reshape(-1, 2)
            .T
        )
        return tokens, np.flatnonzero(run_start_mask(ends))

    def _last_tokens(self, pieces: Texts) -> np.ndarray:
        """Compute the last token in the encoding of every prefix of every piece.

        Vectorized across pieces, one byte per step, while enough pieces remain. The longest finish in a scalar loop.
        """
        tokens, first_matches = self._matches(pieces)
        last_tokens = np.zeros(len(pieces.data), "<i4")
        starts, ends, prefix_len = pieces.offsets[:-1], pieces.offsets[1:], 0
        while len(starts) >= _MIN_VECTORIZED_BATCH:
            positions = starts + prefix_len
            matches, prefix_len = first_matches[positions], prefix_len + 1
            while len(positions):
                last_tokens[positions] = candidates = tokens[matches]
                retry_mask = self._sizes[candidates] < prefix_len
                prev_tokens = last_tokens[
                    positions[retry_mask] - self._sizes[candidates[retry_mask]]
                ]
                retry_mask[retry_mask.copy()] = ~self._all_compatible(
                    prev_tokens, candidates[retry_mask]
                )
                positions = positions[retry_mask]
                matches = matches[retry_mask] + 1
            starts, ends = [
                bounds[ends - starts > prefix_len] for bounds in (starts, ends)
            ]
        for start, end in zip(starts.tolist(), ends.tolist()):
            for pos in range(start + prefix_len, end):
                for token in map(int, tokens[first_matches[pos] :]):
                    prev_tokens = pos - len(self.vocabulary.spellings[token])
                    if prev_tokens < start or self._compatible(
                        int(last_tokens[prev_tokens]), token
                    ):
                        last_tokens[pos] = token
                        break
        return last_tokens

    def _all_compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        unpacked_ids = (
            ids.tolist() for ids in np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        )
        return np.fromiter(map(self._compatible, *unpacked_ids), bool)[
            pairs.indices.to_numpy()
        ]

    def _read_back(self, pieces: Texts, last_tokens: np.ndarray) -> pa.Array:
        """Return each piece's packed token ids by backtracking through ``last_tokens`` from its last byte."""
        is_token_end = np.zeros(len(last_tokens), bool)
        starts, positions = pieces.offsets[:-1], pieces.offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            starts, positions = [
                bounds[positions >= starts] for bounds in (starts, positions)
            ]
        positions = np.flatnonzero(is_token_end)
        return Texts(
            last_tokens[positions].view(np.uint8),
            4 * np.searchsorted(positions, pieces.offsets),
        ).to_arrow()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to texts. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        empty_id = len(self._spellings) - 1
        token_bytes = Texts.of(
            self._spellings.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        texts = (
            Texts(token_bytes.data, token_bytes.offsets[offsets]).to_arrow().to_pylist()
        )
        return [text.decode(errors="replace") for text in texts]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding ``token_ids`` and ``n_tokens``. Does not shuffle.

    The ids are an array or, with ``packed``, binary little-endian 32-bit integers as stored in training files.
    No start or end token is inserted, but added tokens that appear in a text are encoded as their ids. With
    ``round_trip``, the ids are also decoded in the same pass into a ``decoded`` column.

    Null and empty texts have no tokens, and invalid UTF-8 is read as U+FFFD. All rows, including duplicates, are kept
    with their other columns; output columns overwrite those of the same name. Empty input gives an empty result.
    """
    codec = Codec(vocabulary)

    def encode_batch(texts: Texts) -> Columns:
        ids, offsets = codec.encode(texts)
        if packed:
            token_ids = Texts(ids.view(np.uint8), 4 * offsets).to_arrow()
        else:
            token_ids = pa.LargeListArray.from_arrays(offsets, ids)
        decoded = {"decoded": codec.decode(ids, offsets)} if round_trip else {}
        return {"token_ids": token_ids, "n_tokens": np.diff(offsets), **decoded}

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return annotate(
        docs,
        encode_batch,
        f"{schema}, decoded string" if round_trip else schema,
        _CHUNK_BYTES,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode id arrays, including added tokens. Null arrays give empty strings; null and unknown ids are skipped."""
    codec = Codec(vocabulary)

    def decode_batch(id_lists):
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.array(
            codec.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
            ),
            pa.string(),
        )

    return arrow_udf(decode_batch, "string")(token_ids)
