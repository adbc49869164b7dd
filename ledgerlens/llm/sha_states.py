"""SHA-256 over many messages at once, with states that can be kept and resumed.

A digest written as 64 hexadecimal characters fills exactly one SHA-256 block.
The state after some digests is therefore just eight words, and hashing can go
on from there with others.  States and blocks have one column per message.
"""

from __future__ import annotations

import numpy as np

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, int(p ** 0.5) + 1))]


def _fractions(power: float, primes: list[int]) -> np.ndarray:
    """The first 32 bits after the point of a root of each prime, as the standard defines its constants."""
    return np.array([int(p ** power * 2 ** 32) & 0xFFFFFFFF for p in primes], np.uint32)


START, ROUND_WORDS = _fractions(1 / 2, _PRIMES[:8]), _fractions(1 / 3, _PRIMES)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _turned(x: np.ndarray, *places: int) -> np.ndarray:
    """Exclusive or of ``x`` rotated right by each of ``places``."""
    out = np.zeros_like(x)
    for n in places:
        out ^= (x >> np.uint32(n)) | (x << np.uint32(32 - n))
    return out


def absorb(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The states, 8 rows, after one more block of 16 words each."""
    w = list(block)
    for t in range(16, 64):
        a, b = w[t - 15], w[t - 2]
        w.append(w[t - 16] + w[t - 7] + (_turned(a, 7, 18) ^ (a >> np.uint32(3))) + (_turned(b, 17, 19) ^ (b >> np.uint32(10))))
    a, b, c, d, e, f, g, h = state
    for word, constant in zip(w, ROUND_WORDS, strict=True):
        first = h + _turned(e, 6, 11, 25) + (g ^ (e & (f ^ g))) + constant + word
        second = _turned(a, 2, 13, 22) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def start(n: int) -> np.ndarray:
    """The states of ``n`` messages before their first block."""
    return np.repeat(START[:, None], n, axis=1)


def as_text(digests: np.ndarray) -> np.ndarray:
    """Blocks holding each digest, a row of 32 bytes, in hexadecimal characters."""
    text = _HEX[np.stack([digests >> 4, digests & 15], axis=2)].reshape(len(digests), 64)
    return np.ascontiguousarray(text.view(">u4").T.astype(np.uint32))


def finish(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests, one row of 32 bytes each, of messages that end after so many whole ``blocks``."""
    end = np.zeros((16, state.shape[1]), np.uint32)
    end[0], end[15] = 1 << 31, np.asarray(blocks, np.uint32) * np.uint32(512)
    return np.ascontiguousarray(absorb(state, end).T.astype(">u4")).view(np.uint8)
