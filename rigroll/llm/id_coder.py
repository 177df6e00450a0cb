"""An adaptive arithmetic coder for token ids that codes many blocks side by side.

Symbols are ranks: 0 is the commonest id of a shard.  Three predictions share the
coder's range at every symbol:

* order 2 names the symbol that last followed the two symbols before this one;
* order 1 names the symbol that last followed the one before;
* order 0 spreads what is left over classes of ranks by how often each class has
  occurred so far.  The commonest ranks are classes of their own; the ranks inside a
  wider class are as likely as each other.

How much orders 2 and 1 get is mixed anew at every symbol from how often they have been
right lately; where both name the same symbol, it gets both shares.  Every block starts
from the same empty state, so each can be decoded alone.

One array operation handles the same position of all blocks, which is what makes the coder
fast without compiled code: its time follows the length of a block, its memory their number.
"""

from __future__ import annotations

import numpy as np

CONTEXTS = 2048  # followers kept per order and block
_WORD, _LOW = 16, 1 << 32  # the range stays between 2^32 and 2^48 and gives off 16-bit words
_MIX = 1 << 16


def classes(symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class of every rank, first rank of every class, bits that tell its ranks apart)."""
    first, bits = list(range(min(symbols, 8))), [0] * min(symbols, 8)
    while first and first[-1] + (1 << bits[-1]) < symbols:
        first.append(first[-1] + (1 << bits[-1]))
        bits.append(first[-1].bit_length() - 2)  # two classes up to each doubling
    return (
        np.repeat(np.arange(len(first), dtype=np.int16), [1 << b for b in bits])[:symbols],
        np.array(first, np.int64),
        np.array(bits, np.int64),
    )


class _Model:
    """What all blocks have seen up to the same position."""

    def __init__(self, blocks: int, length: int, symbols: int):
        self.of, self.first, self.bits = classes(symbols)
        k = len(self.first)
        self.lane = np.arange(blocks)
        # Row c: how often classes below c have occurred.  All blocks have the same total.
        self.below = np.repeat(np.arange(k + 1, dtype=np.int16)[:, None], blocks, 1)
        self.rows = np.arange(k + 1, dtype=np.int16)[:, None]
        self.total = k
        self.empty = symbols
        kind = np.uint16 if symbols < 1 << 16 else np.uint32
        self.followers = [np.full(CONTEXTS * blocks, symbols, kind) for _ in range(2)]
        self.at = [self.lane * CONTEXTS, self.lane * CONTEXTS]
        self.right = [np.full(blocks, 1 << 12), np.full(blocks, 1 << 12)]
        self.last = np.zeros(blocks, np.int64)

    def predict(self):
        """The symbols that orders 1 and 2 name, and where the shares of orders 2 and 1 end."""
        one, two = (f[at] for f, at in zip(self.followers, self.at))
        share2 = np.where(two == self.empty, 0, self.right[1])
        share1 = np.where(one == self.empty, 0, self.right[0])
        both = share2 + (share1 * (_MIX - share2) >> 16)
        return one, two, np.where(one == two, both, share2), both

    def learn(self, symbol: np.ndarray, kind: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        for order, named in enumerate((one, two)):
            right = self.right[order]
            # Stays between 2^5 and 2^16 - 2^11, so that no share ever ends up empty or full.
            right += ((named == symbol) * (_MIX - (1 << 11)) + 32 - right) >> 5
            self.followers[order][self.at[order]] = symbol
        self.below -= (kind - self.rows) >> 15  # 1 in the rows after the class
        self.total += 1
        base = self.lane * CONTEXTS
        self.at = [base + (symbol & CONTEXTS - 1), base + (symbol * 40503 + self.last * 30011 >> 3 & CONTEXTS - 1)]
        self.last = symbol


def encode(ranks: np.ndarray, symbols: int) -> list[bytes]:
    """``ranks`` has a row per block, with values below ``symbols``; returns each block's code."""
    blocks, length = ranks.shape
    model = _Model(blocks, length, symbols)
    low, width = np.zeros(blocks, np.int64), np.full(blocks, 1 << 48)
    room = 4 * length + 8
    words, used = np.zeros(blocks * room, np.int32), np.arange(blocks) * room

    def give_off(at):
        words[used[at]] = low[at] >> 32  # may hold a carry into the word before
        used[at] += 1
        low[at] = (low[at] & (_LOW - 1)) << _WORD
        width[at] <<= _WORD

    def settle():
        while (at := np.flatnonzero(width < _LOW)).size:
            give_off(at)

    columns = np.ascontiguousarray(ranks.T).astype(np.int64)
    for symbol in columns:
        one, two, end2, end1 = model.predict()
        kind = model.of[symbol]
        hit2, hit = two == symbol, (two == symbol) | (one == symbol)
        start = np.where(hit2, 0, np.where(hit, end2, end1))
        end = np.where(hit2, end2, np.where(hit, end1, _MIX))
        part = width >> 16
        low += part * start
        width[:] = part * (end - start)
        flat = kind * np.int64(blocks) + model.lane
        under = model.below.ravel()[flat]
        share = model.below.ravel()[flat + blocks] - under
        part = width // model.total
        low += np.where(hit, 0, part * under)
        np.copyto(width, part * share, where=~hit)
        settle()
        bits = np.where(hit, 0, model.bits[kind])
        width >>= bits
        low += np.where(hit, 0, width * (symbol - model.first[kind]))
        settle()
        model.learn(symbol, kind, one, two)
    for _ in range(3):
        give_off(slice(None))
    while (at := np.flatnonzero(words >> _WORD)).size:  # carries
        words[at - 1] += words[at] >> _WORD
        words[at] &= (1 << _WORD) - 1
    starts = np.arange(blocks) * room
    return [words[a:b].astype("<u2").tobytes() for a, b in zip(starts, used)]


def decode(codes: list[bytes], length: int, symbols: int) -> np.ndarray:
    """The ranks that ``encode`` was given."""
    blocks = len(codes)
    model = _Model(blocks, length, symbols)
    words = np.frombuffer(b"".join(codes) + bytes(8), "<u2").astype(np.int64)
    next_ = np.cumsum([0, *map(len, codes)][:-1]) // 2
    width, ahead = np.full(blocks, 1 << 48), np.zeros(blocks, np.int64)
    for _ in range(3):
        ahead = ahead << _WORD | words[next_]
        next_ += 1

    def settle():
        while (at := np.flatnonzero(width < _LOW)).size:
            ahead[at] = ahead[at] << _WORD | words[next_[at]]
            next_[at] += 1
            width[at] <<= _WORD

    out = np.empty((length, blocks), np.uint32)
    for row in out:
        one, two, end2, end1 = model.predict()
        part = width >> 16
        place = (ahead / part).astype(np.int64)  # exact: both are below 2^48 and the quotient below 2^16
        hit2, hit = place < end2, place < end1
        start = np.where(hit2, 0, np.where(hit, end2, end1))
        end = np.where(hit2, end2, np.where(hit, end1, _MIX))
        ahead -= part * start
        width[:] = part * (end - start)
        part = width // model.total
        place = (ahead / part).astype(model.below.dtype)
        kind = np.add.reduce((model.below[1:] <= place).view(np.int8), axis=0, dtype=np.int8) * ~hit
        flat = kind * np.int64(blocks) + model.lane
        under = model.below.ravel()[flat]
        share = model.below.ravel()[flat + blocks] - under
        ahead -= np.where(hit, 0, part * under)
        np.copyto(width, part * share, where=~hit)
        settle()
        bits = np.where(hit, 0, model.bits[kind])
        width >>= bits
        offset = (ahead / width).astype(np.int64) * ~hit
        ahead -= offset * width
        symbol = np.where(hit2, two, np.where(hit, one, model.first[kind] + offset)).astype(np.int64)
        settle()
        row[:] = symbol
        model.learn(symbol, model.of[symbol], one, two)
    return out.T
