"""Byte-level BPE token ids from a public tokenizer's ``.json`` file."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken

# How this family of tokenizers splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in Unicode's sense, more in a row than the pattern above can look ahead over.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def _byte_of_character() -> dict[str, int]:
    """The file writes each byte as one printable character; others are numbered from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.cache
def encoder(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The encoder for the vocabulary in ``path``, loaded once in each Python process.

    The file must be readable where tasks run.  A special token's string inside
    a text stands for that token, as the vocabulary file declares it.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_of_character()
    ranks = {
        bytes(letters[c] for c in piece): rank
        for piece, rank in spec["model"]["vocab"].items()
        if piece not in special
    }
    return tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> np.ndarray:
    """The ids of ``text`` as unsigned 32-bit integers."""
    parts, at = [], 0
    for space in LONG_SPACE.finditer(text):
        # All but its last character is one piece; that one belongs to what follows.
        end = space.end() - (space.end() < len(text))
        parts.append(_encode(encoder(path), text[at : space.start()]))
        parts.append(_encode(encoder(path, r"\s+"), text[space.start() : end]))
        at = end
    last = _encode(encoder(path), text[at:])
    return np.concatenate([*parts, last]) if parts else last


def _encode(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    return coder.encode_to_numpy(text, allowed_special="all", disallowed_special=())
