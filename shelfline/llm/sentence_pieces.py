"""Encode and decode texts with a SentencePiece BPE vocabulary.

Encoding starts from single characters and tracks merge candidates: adjacent pairs that form a piece. The top-scoring
pair (leftmost on ties) is merged until no candidates remain. No piece spans a word and the spaces after it, so each
Arrow batch is split into *words* and BPE runs once per distinct word.

Every batch is validated against the sentencepiece library: all of its distinct words, and one text end to end.
"""

import heapq
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from shelfline.llm.texts import limit_arrow_batch_size

_SPACE_MARK = "▁"
_NO_PIECE = -1

# Words up to this length are merged together using vectorized matrix operations; longer words each use a heap.
_SHORT_WORD_LENGTH = 48
_WORDS_PER_CHECK = 16

# This byte never occurs in UTF-8, so it is a safe sentinel for pieces with no text. Each invalid byte becomes U+FFFD.
_EMPTY_PIECE_MARKER = b"\xff"
_INVALID_BYTE_REPLACEMENTS = {
    0xDC00 + byte: "\N{REPLACEMENT CHARACTER}" for byte in range(128, 255)
} | {0xDCFF: None}


def _read_model(model_file: str) -> tuple[bytes, str]:
    """Return the serialized model and its unknown piece's text. Raise ``ValueError`` if the model is unsupported."""
    model_proto = Path(model_file).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_proto)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "the merge type": trainer.model_type == trainer.BPE,
        "byte fallback": trainer.byte_fallback,
        "no normalization": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "a space mark before every text": normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces,
        "space marks only in front": all(
            _SPACE_MARK not in entry.piece.lstrip(_SPACE_MARK) for entry in model.pieces
        ),
        "no reserved pieces": all(
            entry.type not in (entry.USER_DEFINED, entry.UNUSED)
            for entry in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(
            f"{model_file} is not supported: it must have {', '.join(unmet)}"
        )
    return model_proto, trainer.unk_surface


class Vocabulary:
    """A SentencePiece vocabulary, loaded on the driver and serialized with the tasks."""

    def __init__(self, model_proto: bytes, unknown_text: str):
        library = self.library = SentencePieceProcessor(
            model_proto=model_proto, num_threads=1
        )
        self.size = library.get_piece_size()
        self.byte_ids = np.array(
            [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special = {
            i: _EMPTY_PIECE_MARKER for i in range(self.size) if library.is_control(i)
        }
        special |= {
            i: bytes([min(byte, 254)]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        special[library.unk_id()] = unknown_text.encode()
        texts = [
            library.id_to_piece(i).replace(_SPACE_MARK, " ") for i in range(self.size)
        ]
        ids = {text: i for i, text in enumerate(texts) if i not in special}

        self.surfaces = pa.array(
            [special.get(i, text.encode()) for i, text in enumerate(texts)]
        )
        self.opens_word = np.array([text[0] == " " for text in texts])
        self.is_silent = np.array(
            [special.get(i) == _EMPTY_PIECE_MARKER for i in range(self.size)]
        )
        self.scores = np.array(
            [*map(library.get_score, range(self.size)), -np.inf], np.float32
        )
        self.characters = pd.Series(
            {ord(text): i for text, i in ids.items() if len(text) == 1}
        )
        splits = (
            (text[:pos], text[pos:], i)
            for text, i in ids.items()
            for pos in range(1, len(text))
        )
        self.merges = {
            ids[left] << 32 | ids[right]: i
            for left, right, i in splits
            if left in ids and right in ids
        }
        self.merge_table = pd.Series(self.merges)

    def encode(self, texts: pa.Array, add_eos: bool) -> pa.ListArray:
        """Encode each text as token ids, validating the batch against the sentencepiece library."""
        texts = texts.fill_null("")
        words, first_word_indices = _split_into_words(texts)
        distinct = words.dictionary_encode()
        pieces = self._encode_words(distinct.dictionary)
        self._check_words(distinct.dictionary, pieces)
        ordered_pieces = pieces.take(distinct.indices)
        ids = ordered_pieces.values.to_numpy()
        offsets = ordered_pieces.offsets.to_numpy()[first_word_indices]
        if add_eos:
            ids = np.insert(ids, offsets[1:], self.library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        encoded = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        _require_reference_match(
            encoded[:1].to_pylist()
            == self.library.encode(texts[:1].to_pylist(), add_eos=add_eos)
        )
        return encoded

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Null lists decode to an empty string, and null ids are skipped."""
        texts = []
        for row in ids:
            pieces = (
                row.values.drop_null() if row.is_valid else pa.array([], pa.int32())
            )
            texts.append(self._decode_one(pieces))
            _require_reference_match(
                len(texts) > 1
                or texts[0] == (self.library.decode(pieces.to_pylist()) or "")
            )
        return pa.array(texts, pa.string())

    def _decode_one(self, pieces: pa.Array) -> str:
        content = (
            _get_bytes_and_offsets(self.surfaces.take(pieces))[0]
            .tobytes()
            .strip(_EMPTY_PIECE_MARKER)
        )
        ids = pieces.to_numpy()
        if content and self.opens_word[ids[self.is_silent[ids].argmin()]]:
            content = content[1:]
        try:
            return content.decode()
        except UnicodeDecodeError:
            return content.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            _get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        char_ids = _lookup_pieces(self.characters, code_points.astype(np.int64))
        # Give out-of-vocabulary characters ids beyond the vocabulary range so they never match a merge rule.
        symbols = np.where(char_ids == _NO_PIECE, code_points + self.size, char_ids)
        lengths = pc.utf8_length(words).to_numpy()
        starts = np.append(0, np.cumsum(lengths))

        # Store each word's pieces left-aligned within its character range.
        merged = np.full(len(symbols), _NO_PIECE, np.int32)
        for indices, pieces in self._merge_short_words(symbols, starts, lengths):
            merged[starts[indices, None] + np.arange(pieces.shape[1])] = pieces
        for index in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            pieces = self._merge_long_word(
                symbols[starts[index] : starts[index + 1]].tolist()
            )
            merged[starts[index] : starts[index] + len(pieces)] = pieces

        is_unknown = merged >= self.size
        fallback_bytes = (
            (merged[is_unknown] - self.size).tobytes().decode("utf-32-le").encode()
        )
        counts = (merged != _NO_PIECE).astype(np.int32)
        counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], merged[is_unknown] - self.size, side="right"
        )
        ids = np.repeat(merged, counts)
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts))[starts].astype(np.int32), ids
        )

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and their pieces. Each merge moves a word into the matrix that is one symbol narrower."""
        indices = np.zeros(0, np.int64)
        rows, candidates = np.zeros((0, _SHORT_WORD_LENGTH), np.int32), np.zeros(
            (0, _SHORT_WORD_LENGTH - 1), np.int32
        )
        for width in range(_SHORT_WORD_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_indices, None] + np.arange(width)]
            indices, rows = np.append(indices, new_indices), np.vstack([rows, new_rows])
            if width == 1:
                break
            candidates = np.vstack(
                [candidates, self._pieces_of(new_rows[:, :-1], new_rows[:, 1:])]
            )
            best = self.scores.take(candidates).argmax(axis=1)
            piece = candidates[np.arange(len(best)), best]
            is_done = piece == _NO_PIECE
            yield indices[is_done], rows[is_done]

            indices, rows, candidates, best, piece = (
                arr[~is_done] for arr in (indices, rows, candidates, best, piece)
            )
            is_before = np.arange(width - 1) < best[:, None]
            rows = np.where(is_before, rows[:, :-1], rows[:, 1:])
            rows[np.arange(len(best)), best] = piece
            candidates = np.where(
                is_before[:, :-1], candidates[:, :-1], candidates[:, 1:]
            )
            for positions in (best - 1, best):
                in_bounds = np.flatnonzero((positions >= 0) & (positions < width - 2))
                left = positions[in_bounds]
                candidates[in_bounds, left] = self._pieces_of(
                    rows[in_bounds, left], rows[in_bounds, left + 1]
                )
        yield indices, rows

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges using a heap over a linked list. A heap entry is stale once either symbol has changed."""
        symbols = [_NO_PIECE, *symbols, _NO_PIECE]
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        candidates = []

        def push_candidate(left: int) -> None:
            pair = symbols[left] << 32 | symbols[next_index[left]]
            if pair in self.merges:
                heapq.heappush(
                    candidates, (-self.scores.item(self.merges[pair]), left, pair)
                )

        for left in range(1, len(symbols) - 2):
            push_candidate(left)
        while candidates:
            _, left, pair = heapq.heappop(candidates)
            right = next_index[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self.merges[pair], _NO_PIECE
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != _NO_PIECE]

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _lookup_pieces(self.merge_table, left.astype(np.int64) << 32 | right)

    def _check_words(self, words: pa.Array, pieces: pa.ListArray) -> None:
        """Validate encoded words against the library in small chunks. A space-only word must end its chunk."""
        content, offsets = _get_bytes_and_offsets(words)
        blank_ends = offsets[1:][content[offsets[1:] - 1] == ord(" ")]
        boundaries = np.unique(
            np.concatenate([offsets[::_WORDS_PER_CHECK], blank_ends, offsets[-1:]])
        )
        # Prepend a dummy word, since the library would treat a lone space as empty text.
        chunks = [
            f".{content[start:end].tobytes().decode()}"
            for start, end in pairwise(boundaries.tolist())
        ]
        prefix_length = len(self.library.encode("."))
        expected = chain.from_iterable(
            ids[prefix_length:] for ids in self.library.encode(chunks)
        )
        _require_reference_match(
            np.array_equal(np.fromiter(expected, np.int32), pieces.values.to_numpy())
        )


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a BPE model that uses byte fallback and no input normalization."""
    return Vocabulary(*_read_model(model_file))


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, add_eos: bool = True
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, appending the EOS id if ``add_eos`` is set.

    Null text is treated as empty and has no pieces. Texts are never truncated, and invalid UTF-8 bytes are encoded
    as U+FFFD. All rows are kept, including duplicates, and any existing ``token_ids`` column is replaced.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts, add_eos)

    return documents.withColumn("token_ids", encode(make_valid_utf8("text")))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, adding or replacing ``decoded``. Nulls produce no text; an invalid id raises an error."""
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("decoded", decode("token_ids"))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, add_eos: bool = True
) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single Python UDF."""
    limit_arrow_batch_size(documents.sparkSession)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, add_eos)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result = round_trip(make_valid_utf8("text"))
    return documents.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and the index of each text's first word."""
    plain = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
    content, offsets = _get_bytes_and_offsets(
        pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise("", plain, " "))
    )
    is_space = content == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return words, np.searchsorted(boundaries, offsets)


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of an Arrow string array, which must be newly computed (not sliced)."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1)
    return np.frombuffer(content or b"", np.uint8, offsets[-1]), offsets


def _lookup_pieces(table: pd.Series, keys: np.ndarray) -> np.ndarray:
    indices = table.index.get_indexer(keys.ravel()).reshape(keys.shape)
    return np.where(indices < 0, _NO_PIECE, table.to_numpy().take(indices)).astype(
        np.int32
    )


def _require_reference_match(is_match: bool) -> None:
    if not is_match:
        raise RuntimeError("the result differs from the sentencepiece library's")
