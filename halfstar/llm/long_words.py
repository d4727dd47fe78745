"""Byte-pair encoding (BPE) of long words in roughly linear time, using short windows.

Merging one pair at a time is quadratic in word length. However, a token list is a word's encoding if and only if
each adjacent pair is the encoding of its own bytes (Berglund and van der Merwe 2023). A word can therefore be
tokenized in chunks and retokenized in a window around each chunk boundary, until the window's first and last
tokens are unchanged. This module performs no BPE merges itself: it only selects substrings and batches them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

PIECE_BYTES = 64

_SEAM_TOKENS = 3


def tokenize_in_windows(
    words: Sequence[bytes],
    tokenize_batch: Callable[[list[bytes]], Sequence[list[bytes]]],
) -> list[list[bytes]]:
    """Return each word's tokens, identical to running ``tokenize_batch`` on the whole word."""
    token_cache: dict[bytes, list[bytes]] = {}
    pending = {word: set(_pieces(word)) for word in words}
    while pending:
        substrings = list(set().union(*pending.values()))
        token_cache.update(zip(substrings, tokenize_batch(substrings)))
        for word in list(pending):
            tokens, pending[word] = _merge_window_tokens(word, token_cache)
            if not pending[word]:
                token_cache[word] = tokens
                del pending[word]
    return [token_cache[word] for word in words]


def _pieces(word: bytes) -> list[bytes]:
    return [
        word[start : start + PIECE_BYTES] for start in range(0, len(word), PIECE_BYTES)
    ]


def _merge_window_tokens(
    word: bytes, token_cache: Mapping[bytes, list[bytes]]
) -> tuple[list[bytes], set[bytes]]:
    """Return a word's tokens and any uncached windows. The tokens are final only if no window is missing."""
    tokens: list[bytes] = []
    missing = set()
    for chunk in _pieces(word):
        remaining = token_cache[chunk]
        lookback = _SEAM_TOKENS
        while tokens and remaining:
            old_tokens = tokens[-lookback:] + remaining[:_SEAM_TOKENS]
            window = b"".join(old_tokens)
            if window not in token_cache:
                missing.add(window)
                break
            new_tokens = token_cache[window]
            if new_tokens[0] != old_tokens[0] and lookback < len(tokens):
                lookback *= 2
                continue
            tokens[-lookback:] = new_tokens
            remaining = remaining[_SEAM_TOKENS:]
            lookback = _SEAM_TOKENS
            if new_tokens[-1] == old_tokens[-1]:
                break
        tokens += remaining
    return tokens, missing
