"""Byte-level BPE vocabulary loading and batch encoding with word deduplication."""

import base64
import json
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import arrays

# GPT-2 pre-tokenization pattern. Tokens never cross a match boundary.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Flags the UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_ranks(path: str) -> list[bytes]:
    """Read tokens from a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return _order_by_rank(
        {int(rank): base64.b64decode(token) for token, rank in filter(None, lines)}
    )


def read_tokenizer_json(path: str) -> list[bytes]:
    """Read the non-special tokens from a plain byte-level BPE ``tokenizers`` file."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model.get("merges", ())
    )
    merge_ids = [model["vocab"].get("".join(pair)) for pair in pairs]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        config["normalizer"]
        or not is_plain_byte_level
        or merge_ids != list(range(256, 256 + len(merge_ids)))
    ):
        raise ValueError(
            f"{path} is not byte-level BPE with ids in the order of its merges"
        )

    # The file stores visible Latin-1 bytes as is and maps the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    decoded = {
        rank: token.translate(byte_decoder) for token, rank in model["vocab"].items()
    }
    return _order_by_rank(
        {rank: decoded[rank].encode("latin-1") for rank in range(256 + len(merge_ids))}
    )


def _order_by_rank(tokens: dict[int, bytes]) -> list[bytes]:
    n_byte_tokens = sum(len(token) == 1 for token in tokens.values())
    if sorted(tokens) != list(range(len(tokens))) or n_byte_tokens < 256:
        raise ValueError(
            "a vocabulary needs ranks without gaps, and a token for every byte"
        )
    return [tokens[rank] for rank in range(len(tokens))]


def encode_distinct(
    texts: pa.Array,
    encode: Callable[[list[str]], np.ndarray],
    token_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return token IDs and per-text offsets, encoding each distinct word only once.

    ``encode`` maps strings to their concatenated token IDs; ``token_lengths`` is in bytes.
    Under ``PRETOKENIZE_PATTERN``, a space or line feed before a visible character always starts a
    match, so texts can be split there, deduplicated and rejoined without changing any match.
    """
    data, text_offsets = arrays.to_byte_buffer(texts)
    splits = np.append(_mark_match_starts(data), True)
    splits[text_offsets] = True
    splits = np.flatnonzero(splits)
    words = pc.dictionary_encode(arrays.from_byte_buffer(data, splits))

    # A text's first word may have no leading space, in which case it must start a new string.
    word_bytes, word_offsets = arrays.to_byte_buffer(words.dictionary)
    joinable = _mark_match_starts(word_bytes)[word_offsets[:-1]] & (
        np.diff(word_offsets) > 1
    )
    chunk_offsets = [0, *word_offsets[:-1][~joinable].tolist(), len(word_bytes)]
    ids = encode(
        [
            word_bytes[start:end].tobytes().decode()
            for start, end in pairwise(chunk_offsets)
        ]
    )

    id_offsets = np.searchsorted(
        arrays.lengths_to_offsets(token_lengths[ids]), word_offsets
    )
    encoded = pa.ListArray.from_arrays(id_offsets, ids).take(words.indices)
    return (
        encoded.values.to_numpy(),
        encoded.offsets.to_numpy()[np.searchsorted(splits, text_offsets)],
    )


def _mark_match_starts(data: np.ndarray) -> np.ndarray:
    is_start = (data == 32) | (data == 10)
    candidates = np.flatnonzero(is_start)
    is_start[
        candidates[_WHITESPACE_LEAD_BYTE_MASK[data.take(candidates + 1, mode="clip")]]
    ] = False
    return is_start
