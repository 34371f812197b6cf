r"""Vectorized pre-tokenization of text batches for byte-level BPE.

Boundaries are found by comparing adjacent characters in arrays and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A letter, a digit and a symbol. A character that shares a pre-token with none is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


def find_pretoken_offsets(
    data: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of pre-token boundaries in concatenated UTF-8 texts, with both ends.

    Each special token is a single pre-token, and the text on either side is split independently.
    """
    special_spans = _find_special_tokens(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True
    is_lead_byte = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    codepoints = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    is_boundary[:-1][is_lead_byte] = _is_pretoken_start(
        codepoints, is_boundary[:-1][is_lead_byte]
    )
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_special_tokens(
    data: bytes, offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if present := [token for token in tokens if token in data]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _is_pretoken_start(codepoints: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    classes = _classify_characters(codepoints)
    is_start = is_text_start.copy()
    is_start[1:] |= classes[1:] != classes[:-1]
    # The last whitespace before non-whitespace starts a pre-token; a space prefixes what follows.
    is_last_ws = (
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_text_start[1:]
    )
    is_start[:-1] |= is_last_ws
    is_start[1:] &= ~(is_last_ws & (codepoints[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes[apostrophes + len(suffix) < len(codepoints)]
        for i, letter in enumerate(suffix, start=1):
            starts = starts[
                (codepoints[starts + i] == ord(letter)) & ~is_text_start[starts + i]
            ]
        ends = starts + 1 + len(suffix)
        is_start[starts + 1] = False
        is_start[ends[ends < len(codepoints)]] = True
    return is_start


def _classify_characters(codepoints: np.ndarray) -> np.ndarray:
    """Classify characters by probing ``ByteLevel``, so classes match its Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_lookup = np.full(codepoints.max(initial=127) + 1, _WHITESPACE_CLASS, np.uint8)
    for codepoint in [*range(128), *np.unique(codepoints[codepoints > 127])]:
        for char_class, sample in enumerate(_CHAR_CLASS_SAMPLES):
            if len(pre_tokenize(sample + chr(codepoint))) == 1:
                class_lookup[codepoint] = char_class
                break
    return class_lookup[codepoints]
