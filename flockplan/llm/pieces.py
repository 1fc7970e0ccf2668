"""SentencePiece encoding and decoding using suffix-array matching.

Each batch of texts is split at boundaries that no piece can span. The segments are deduplicated, concatenated and
indexed once, then tokenized by :mod:`flockplan.llm.lattice`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from flockplan.llm.batches import batch_ranges, batched_udf, make_struct_array
from flockplan.llm.frames import with_struct_fields
from flockplan.llm.lattice import (
    SEPARATOR,
    Edges,
    BpePathSelector,
    PieceIndex,
    UnigramPathSelector,
    find_best_paths,
)
from flockplan.llm.words import byte_strings, counts_to_offsets, raw_bytes

# The marker SentencePiece uses for a space within a piece.
SPACE_MARK = "▁"

_BATCH_BYTES = 3 << 19
_INDEXED_BYTES = 1 << 17


class PieceModel:
    """A tokenizer with byte fallback and no normalization other than adding one leading space.

    Args:
        ids: The token id of each normal piece, keyed by its text with literal spaces.
        scores: The score of every token id.
        byte_ids: The fallback token ids for the bytes 0 to 255.
        merges: True if the scores are byte-pair encoding (BPE) merge ranks, false if they are unigram scores.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        merges: bool,
    ) -> None:
        self._paths = (BpePathSelector if merges else UnigramPathSelector)(ids, scores)
        usable_pieces = {
            piece.encode(): token_id
            for piece, token_id in self._paths.usable.items()
            if "\0" not in piece
        }
        self._index = PieceIndex(usable_pieces)
        self._byte_ids = np.array(byte_ids, np.int32)

        # Reserve one extra sentinel id that decodes to an empty string, like the control ids.
        token_bytes = [b""] * (len(scores) + 1)
        for byte, token_id in enumerate(byte_ids):
            token_bytes[token_id] = bytes([byte])
        self._is_character = np.zeros(len(token_bytes), bool)
        for piece, token_id in ids.items():
            token_bytes[token_id], self._is_character[token_id] = (
                piece.encode(),
                len(piece) == 1,
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.array(list(map(len, token_bytes)), np.int32)

        # Text can be split between two bytes unless they are adjacent within a piece or a UTF-8 character.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in usable_pieces for pair in zip(piece, piece[1:])
        }:
            self._may_cut[first, second] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        filled_texts = texts.fill_null("")
        data, offsets = raw_bytes(
            pc.if_else(
                pc.equal(filled_texts, ""),
                filled_texts,
                pc.binary_replace_slice(filled_texts, 0, 0, " "),
            )
        )
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = byte_strings(data, boundaries).dictionary_encode()

        sizes = pc.binary_length(segments.dictionary).to_numpy()
        encoded_batches = [
            self._encode_segments(segments.dictionary[row_slice])
            for row_slice in batch_ranges(sizes, _INDEXED_BYTES)
        ]
        segment_tokens = (
            pa.chunked_array(encoded_batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        token_offsets = segment_tokens.offsets.take(
            np.searchsorted(boundaries, offsets)
        )
        return pa.ListArray.from_arrays(
            token_offsets, segment_tokens.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        sentinel_id = len(self._spellings) - 1
        flat_ids = np.minimum(
            ids.flatten()
            .cast(pa.int32())
            .fill_null(sentinel_id)
            .to_numpy()
            .view(np.uint32),
            sentinel_id,
        )
        data, offsets = raw_bytes(self._spellings.take(flat_ids))
        text_bytes = byte_strings(
            data,
            offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in text_bytes.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = raw_bytes(segments)
        data = np.insert(data, offsets[:-1], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = self._index.occurrences(data)

        # Use byte fallback for characters that have no piece of their own.
        is_covered = data == SEPARATOR
        is_covered[matches.starts[self._is_character[matches.pieces]]] = True
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        fallback_positions = np.flatnonzero(
            ~np.repeat(is_covered[char_starts], np.diff(char_starts, append=len(data)))
        ).astype(np.int32)
        edges = Edges(
            np.append(matches.starts, fallback_positions),
            np.append(matches.pieces, self._byte_ids[data[fallback_positions]]),
        )

        ids, counts = find_best_paths(
            edges, offsets, self._lengths, self._paths, self._byte_ids[SEPARATOR]
        )
        return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), ids)


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file on the driver; executors receive the vocabulary rather than the file.

    Raises:
        ValueError: If the model normalizes text or lacks byte fallback, which would make encoding lossy.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    all_ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    sample_text = " A  ﬁ\t"
    if not all(map(model.is_byte, byte_ids)) or model.normalize(
        sample_text
    ) != f" {sample_text}".replace(" ", SPACE_MARK):
        raise ValueError(
            f"{path} must have byte fallback, and leave text as it is but for a leading space"
        )
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        token_id
        for token_id in all_ids
        if not any(check(token_id) for check in special_token_checks)
    ]
    ids = {
        model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
        for token_id in normal_ids
    }
    scores = list(map(model.get_score, all_ids))
    # BPE scores are integer ranks, while unigram scores are log-probabilities.
    return PieceModel(
        ids, scores, byte_ids, merges=all(score.is_integer() for score in scores)
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize the ``text`` column without truncation or BOS/EOS tokens. Requires no shuffle.

    The ids match the SentencePiece library, with one exception that keeps the encoding lossless: a literal
    ``SPACE_MARK`` in the text is encoded as bytes instead of being treated as a space. Null text produces
    null ids, empty text produces an empty list, and duplicate rows get identical ids.

    Returns:
        All rows and columns of ``docs``, with these columns added or replaced: ``ids``, ``n_tokens``
        (0 for null text) and, with ``verify``, ``round_trip``: whether decoding reproduces the original text.
    """
    fields = "ids: array<int>, n_tokens: bigint" + (
        ", round_trip: boolean" if verify else ""
    )
    return with_struct_fields(
        docs,
        batched_udf(partial(_encode, model, verify), f"struct<{fields}>", _BATCH_BYTES)(
            "text"
        ),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column, replacing it if it exists.

    A null array produces null text. Null, special and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    return df.withColumn("text", batched_udf(model.decode, "string")("ids"))


def _encode(model: PieceModel, verify: bool, texts: pa.Array) -> pa.StructArray:
    ids = model.encode(texts)
    fields = {"ids": ids, "n_tokens": ids.value_lengths().fill_null(0).cast(pa.int64())}
    if verify:
        fields["round_trip"] = pc.equal(model.decode(ids), texts).fill_null(True)
    return make_struct_array(**fields)
