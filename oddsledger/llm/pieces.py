"""SentencePiece encoding and decoding as column functions, using vectorised BPE merge passes.

The distinct words of a batch are stored in one flat array of symbols. Each pass finds every word's
best-ranked pair with a segmented minimum, merges the leftmost such pair in all words at once, and
compacts the array. A word is finished once it has no mergeable pair. No shuffle is required.

Very long words are split into overlapping windows that go through the same passes. The result is
exact: a sequence of pieces is a word's encoding if every adjacent pair is the encoding of its own
characters, which holds for adjacent pieces produced by the same window.
"""

from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from oddsledger.llm import arrays
from oddsledger.llm.frames import or_empty
from oddsledger.llm.piece_model import NO_PIECE, SPACE_MARKER, PieceModel

# A word needs one pass per merge, so longer words are split into windows to avoid quadratic time.
_MAX_UNSPLIT_LENGTH = 256
_BLOCK_SIZE = 32
_NUM_GUESSES = 4
_WINDOWS_PER_BATCH = 8192


def _merge_in_passes(
    model: PieceModel, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
):
    """Apply BPE merges to the words of ``text`` in place.

    Each piece is written to its first position, and its other positions are set to ``NO_PIECE``.
    """
    positions = arrays.concat_ranges(starts, lengths)
    symbols = text[positions]
    text[positions] = NO_PIECE
    pairs = model.merged(symbols, np.roll(symbols, -1))
    pairs[np.cumsum(lengths) - 1] = NO_PIECE
    while len(lengths):
        offsets = arrays.lengths_to_offsets(lengths)
        # Pack the position into the low bits so that rank ties go to the leftmost pair.
        best = np.minimum.reduceat(
            model.ranks[pairs] << 32 | np.arange(offsets[-1]), offsets[:-1]
        )
        can_merge = best >> 32 < model.ranks[NO_PIECE]
        keep_mask = np.repeat(can_merge, lengths)
        finished = np.flatnonzero(~keep_mask)
        text[positions[finished]] = symbols[finished]

        merge_idx = best[can_merge] & 0xFFFFFFFF
        symbols[merge_idx], pairs[merge_idx], keep_mask[merge_idx + 1] = (
            pairs[merge_idx],
            NO_PIECE,
            False,
        )
        left = merge_idx[merge_idx > offsets[:-1][can_merge]]
        right = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
        pairs[left - 1] = model.merged(symbols[left - 1], symbols[left])
        pairs[right] = model.merged(symbols[right], symbols[right + 2])
        remaining = np.flatnonzero(keep_mask)
        symbols = symbols[remaining]
        pairs = pairs[remaining]
        positions = positions[remaining]
        lengths = lengths[can_merge] - 1


def _merge_distinct_windows(
    model: PieceModel, text: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the windows and apply BPE merges to a copy of each.

    Return the merged symbols and, per window, the shift from its position in ``text`` to its copy.
    """
    lengths = stops - starts
    copies = arrays.pack(
        text[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )
    windows = copies.dictionary_encode()
    symbols, offsets = arrays.unpack(windows.dictionary, text.dtype)
    symbols = symbols.copy()
    _merge_in_passes(model, symbols, offsets[:-1], np.diff(offsets))
    return symbols, offsets[np.asarray(windows.indices)] - starts


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[i : i + _WINDOWS_PER_BATCH]
        for i in range(0, len(indices), _WINDOWS_PER_BATCH)
    ]


class _Blocks(NamedTuple):
    """Consecutive segments of words. A block's window includes lookahead up to ``horizon``."""

    word: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    horizon: np.ndarray
    is_last: np.ndarray

    @classmethod
    def cut(cls, starts: np.ndarray, lengths: np.ndarray, size: int) -> "_Blocks":
        counts = np.maximum(lengths // size, 1)
        word = np.repeat(np.arange(len(starts)), counts)
        start = starts[word] + size * arrays.concat_ranges(
            np.zeros_like(counts), counts
        )
        word_end = (starts + lengths)[word]
        is_last = start + 2 * size > word_end
        stop = np.where(is_last, word_end, start + size)
        return cls(word, start, stop, np.minimum(stop + size, word_end), is_last)


def _compute_block_overlaps(
    model: PieceModel, text: np.ndarray, blocks: _Blocks
) -> np.ndarray:
    """Return how far each block's last piece extends into the next block.

    The next window starts where that piece ends, and each overlap depends on where the block's own
    window starts. Most text resynchronizes within a few pieces, so only start offsets produced by a
    preceding window are evaluated. Periodic text never does, so all of its offsets are evaluated at
    once; this is cheap because few of its windows are distinct.
    """
    overlaps = np.full((len(blocks.word), model.longest_piece), -1, np.int16)
    overlaps[blocks.is_last] = 0
    required = np.zeros(overlaps.shape, bool)
    required[:, 0] = True
    for attempt in range(_NUM_GUESSES + 1):
        if attempt == _NUM_GUESSES:
            unresolved_words = blocks.word[(required & (overlaps < 0)).any(1)]
            required[np.isin(blocks.word, unresolved_words)] = True
        for batch in _split_into_batches(np.flatnonzero(required & (overlaps < 0))):
            block, offset = np.divmod(batch, model.longest_piece)
            starts = blocks.start[block] + offset
            symbols, shift = _merge_distinct_windows(
                model, text, starts, blocks.horizon[block]
            )
            boundaries = np.append(np.flatnonzero(symbols != NO_PIECE), len(symbols))
            stops = blocks.stop[block] + shift
            overlaps[block, offset] = (
                boundaries[np.searchsorted(boundaries, stops)] - stops
            )
            required[block + 1, overlaps[block, offset]] = True
    resolved = accumulate(
        overlaps, lambda offset, block_overlaps: block_overlaps[offset], initial=0
    )
    return np.fromiter(resolved, np.int64)[1:]


def _merge_in_windows(
    model: PieceModel, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply ``_merge_in_passes`` to long words, in a number of passes independent of word length.

    Consecutive windows must agree on the piece at their boundary. If they do not, the word is
    retried with double the window size.
    """
    characters = text.copy()
    size = max(_BLOCK_SIZE, model.longest_piece)
    while len(starts):
        blocks = _Blocks.cut(starts, lengths, size)
        overlaps = _compute_block_overlaps(model, characters, blocks)
        start = blocks.start + np.roll(overlaps, 1)
        stop = blocks.stop + overlaps
        expected_next = np.empty(len(start), text.dtype)
        for batch in _split_into_batches(np.arange(len(start))):
            symbols, shift = _merge_distinct_windows(
                model, characters, start[batch], blocks.horizon[batch]
            )
            positions = arrays.concat_ranges(start[batch], stop[batch] - start[batch])
            text[positions] = symbols[
                positions + np.repeat(shift, stop[batch] - start[batch])
            ]
            expected_next[batch] = symbols.take(stop[batch] + shift, mode="clip")
        non_final = np.flatnonzero(~blocks.is_last)
        retry_words = np.unique(
            blocks.word[non_final[expected_next[non_final] != text[stop[non_final]]]]
        )
        starts = starts[retry_words]
        lengths = lengths[retry_words]
        size = 2 * size


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    data, _ = arrays.from_string_array(words)
    offsets = arrays.lengths_to_offsets(np.asarray(pc.utf8_length(words)))
    code_points = np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), "<i4"
    ).astype(np.int64)
    symbols = model.symbols(code_points)

    # Also split between characters that are never adjacent in a piece, as no merge can span them.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~model.may_join(code_points)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    is_short = lengths <= _MAX_UNSPLIT_LENGTH
    _merge_in_passes(model, symbols, starts[is_short], lengths[is_short])
    _merge_in_windows(model, symbols, starts[~is_short], lengths[~is_short])

    is_unknown = symbols >= model.size
    id_counts = (symbols != NO_PIECE).astype(np.int64)
    id_counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
    )
    ids = np.repeat(symbols, id_counts)
    fallback_bytes = (
        code_points[is_unknown].astype("<i4").tobytes().decode("utf-32-le").encode()
    )
    ids[ids >= model.size] = model.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    return arrays.to_list_array(ids, arrays.lengths_to_offsets(id_counts)[offsets])


def encode_batch(
    model: PieceModel, texts: pa.Array, marks: bool = True
) -> pa.ListArray:
    """Encode each text to token ids, adding the BOS and EOS ids if ``marks`` is true."""
    data, offsets = arrays.from_string_array(
        pc.replace_substring(texts, SPACE_MARKER, " ")
    )
    if model.prefix:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(model.prefix))
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = arrays.to_string_array(data, boundaries).dictionary_encode()
    ids, word_offsets = arrays.from_list_array(
        _encode_words(model, words.dictionary).take(words.indices)
    )
    offsets = word_offsets[np.searchsorted(boundaries, offsets)]
    if marks:
        insert_positions = np.repeat(offsets, 2)[1:-1]
        ids = np.insert(
            ids, insert_positions, np.tile([model.begin_id, model.end_id], len(texts))
        )
        offsets = offsets + 2 * np.arange(len(offsets))
    return arrays.to_list_array(ids, offsets)


def _find_invalid_utf8_bytes(
    model: PieceModel, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positions of byte pieces that are not part of a valid UTF-8 sequence."""
    id_to_byte = np.zeros(model.size, np.uint8)
    id_to_byte[model.byte_ids] = np.arange(256)
    delimited = np.insert(id_to_byte[ids], offsets, 0)
    # Each invalid byte is replaced by a single question mark, which preserves positions.
    sanitized = (
        delimited.tobytes().decode(errors="surrogateescape").encode(errors="replace")
    )
    is_invalid = np.frombuffer(sanitized, np.uint8) != delimited
    return np.flatnonzero(np.delete(is_invalid, offsets + np.arange(len(offsets))))


def decode_batch(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids, offsets = arrays.from_list_array(id_lists)
    if not ((ids >= 0) & (ids < model.size)).all():
        raise ValueError(f"ids must lie between 0 and {model.size - 1}")
    non_control = np.append(np.flatnonzero(~model.is_control[ids]), len(ids))
    first_positions = non_control[np.searchsorted(non_control, offsets[:-1])]
    surface_indices = ids.astype(np.int32)
    surface_indices[first_positions[first_positions < offsets[1:]]] += model.size
    surface_indices[_find_invalid_utf8_bytes(model, ids, offsets)] = 2 * model.size
    data, piece_offsets = arrays.from_string_array(model.surfaces.take(surface_indices))
    return arrays.to_string_array(data, piece_offsets[offsets]).cast(pa.string())


def _apply_text_udf(
    function: Callable[[pa.Array], pa.Array], kind: str, text: str
) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(function, texts)

    return arrow_udf(apply, kind)(make_valid_utf8(or_empty(text)))


def encode(text: str, model: PieceModel, marks: bool = True) -> Column:
    """Encode the full text to SentencePiece token ids. Null text is treated as empty."""
    return _apply_text_udf(
        lambda texts: encode_batch(model, texts, marks), "array<int>", text
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode SentencePiece ids to text. Null is treated as empty; an out-of-range id raises."""

    def apply(id_lists: pa.Array) -> pa.Array:
        return decode_batch(model, id_lists)

    return arrow_udf(apply, "string")(ids)


def round_trip(text: str, model: PieceModel) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, computed in a single UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_batch(model, texts)
        return pa.StructArray.from_arrays(
            [ids, decode_batch(model, ids)], ["ids", "decoded"]
        )

    return _apply_text_udf(encode_and_decode, "ids array<int>, decoded string", text)


def tokenize(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` (including BOS and EOS), ``n_tokens``, and a ``lossless`` round-trip flag.

    Only text containing SentencePiece's own space marker fails to round-trip. Null text is treated
    as empty and yields two ids. Rows are processed independently, so duplicates get identical ids
    and empty input returns an empty DataFrame. Existing columns with these names are overwritten.
    """
    result = round_trip("text", model)
    lossless = result["decoded"] == or_empty("text")
    n_tokens = F.size(result["ids"]).cast("long")
    return docs.withColumns(
        {"ids": result["ids"], "n_tokens": n_tokens, "lossless": lossless}
    )
