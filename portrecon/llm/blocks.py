"""Windows of bytes in many texts at once, cut into blocks that equal passages share."""

from __future__ import annotations

import numpy as np

WINDOW = 100
_GRAM = 32
_MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3]


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(_MULTIPLIERS[-1])
    x ^= x >> np.uint64(29)
    return x


def _joined(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """Hash of two neighbouring strings from theirs."""
    n = min(len(left), len(right))
    x = left[:n] * np.uint64(_MULTIPLIERS[level])
    x += right[:n]
    x ^= x >> np.uint64(31)
    return x


def hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place of ``data``, the hashes of the next 32 and of the next 100 bytes."""
    by_length = {1: _mixed(np.arange(1, 257, dtype=np.uint64))[data]}
    for level in range(6):
        n = 2 ** level
        by_length[2 * n] = _joined(by_length[n], by_length[n][n:], level)
    whole = _joined(by_length[64], by_length[32][64:], 5)
    return _mixed(by_length[_GRAM]), _mixed(_joined(whole, by_length[4][96:], 6))


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[:len(values) - (width - n)], values[width - n:]) if width > n else values


def _repeat_inside(short: np.ndarray, whole: np.ndarray, least: np.ndarray, first: np.ndarray, block: np.ndarray,
                   parts: int) -> np.ndarray:
    """For each block whether two of its windows may be equal, as in a text that says one thing over and over."""
    found = np.zeros(block[-1] + 1, bool)
    if parts > 1:
        order = np.lexsort((whole[first], block))
        same = (whole[first][order][1:] == whole[first][order][:-1]) & (block[order][1:] == block[order][:-1])
        found[block[order][1:][same]] = True
        return found
    # The short string that names a window then occurs twice within reach of its neighbours.
    reach = WINDOW - _GRAM + 1
    rim = np.zeros(reach - 1, np.uint64)
    names = ~least_of_each(~np.concatenate([rim, least, rim]), reach)
    at = np.flatnonzero(short[:len(names)] == names)
    twice = at[1:][(short[at[1:]] == short[at[:-1]]) & (np.diff(at) <= reach)]
    window = np.searchsorted(first, np.maximum(twice - reach + 1, 0))
    found[block[np.minimum(window, len(first) - 1)]] = True
    found[block[np.maximum(window - 1, 0)]] = True  # where the text ends before that window
    return found


def blocks(data: np.ndarray, ends: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """The windows of the texts that end at ``ends`` of ``data``, in runs: name, content, first window and number of
    each, and whether windows inside it may be equal.

    A window's name is the least hash of its short strings, taken over each of
    ``parts`` equal stretches of it, so equal windows have equal names wherever
    they stand. Neighbours with one name make a block; more parts make shorter
    ones, and 0 leaves every window on its own. Blocks of equal content consist
    of equal windows.
    """
    if len(data) < WINDOW:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none, none > 0
    short, whole = hashes(data)
    sizes = np.diff(ends, prepend=0)
    first = np.flatnonzero(np.arange(len(whole)) + WINDOW <= np.repeat(ends, sizes)[:len(whole)])
    if not len(first):
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), first, first, first > 0)
    if not parts:
        return whole[first], whole[first] * np.uint64(3) + short[first], first, np.ones(len(first), np.int64), np.zeros(len(first), bool)
    stretch = (WINDOW - _GRAM + 1) // parts
    least = least_of_each(short, stretch)
    name = least[first]
    for k in range(1, parts):
        name = name * np.uint64(_MULTIPLIERS[0]) + least[np.minimum(first + k * stretch, len(least) - 1)]
    new = np.ones(len(first), bool)
    new[1:] = (name[1:] != name[:-1]) | (first[1:] != first[:-1] + 1)
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(first)))
    place = np.arange(len(first)) - np.repeat(at, count)
    content = np.add.reduceat(whole[first] * _mixed((place + 1).astype(np.uint64)), at)
    inside = _repeat_inside(short, whole, least, first, np.cumsum(new) - 1, parts)
    return name[at], content, first[at], count, inside
