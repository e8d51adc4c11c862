"""Content-defined phrases of byte strings: rolling-hash triggers with a guaranteed density."""

from __future__ import annotations

import numpy as np

from quarry.llm.bytescan import mix

GRAM = 20
_PLACE = np.uint64((1 << 24) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of ``data[i:i + width]`` for every i, built by doubling the width."""
    single = mix(data.astype(np.uint64) + np.uint64(1))
    total, done, power, piece = None, 0, 1, single
    step = np.array([_STEP])  # an array, whose products wrap around silently
    while power <= width:
        if width & power:
            part = piece[done:]
            total = part if total is None else total[:len(part)] * step + part
            done += power
        if power * 2 <= width:
            piece = piece[:-power] * step + piece[power:] if len(piece) > power else piece[:0]
            step = step * step * np.uint64(3) + np.uint64(2)
        power *= 2
    return mix(total[:max(len(data) - width + 1, 0)])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        move = min(done, width - done)
        values = np.minimum(values[:-move], values[move:]) if len(values) > move else values[:0]
        done += move
    return values


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of ``length`` bytes of each text into runs by their trigger.

    The trigger of a string is its ``GRAM``-byte part with the least hash, the
    first one if several tie, so equal strings have equal triggers wherever
    they stand.  Returns per run its text, the first and one past the last
    start of its strings, and the trigger's hash.  The bytes of a run,
    ``data[first:last + length - 1]``, form a phrase.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = rolling_hashes(data, GRAM)
    placed = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    trigger = sliding_min(placed, length - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(trigger)] == text[length - 1:]
    new = np.ones(len(trigger), dtype=bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:len(trigger)] != text[:len(trigger) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(trigger))
    first, last = first[whole[first]], last[whole[first]]
    return text[first], first, last, mix(trigger[first] & ~_PLACE)
