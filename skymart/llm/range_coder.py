"""Arithmetic coding of token ids under an adaptive mixture of predictions.

Every block starts from an empty model, so blocks can be read one by one.
Within a block an id is known by its slot, the order of its first appearance.
Four predictions compete for the next slot: the one that followed the last two
ids before (order 2), the one that followed the last id (order 1), how often
each slot came so far (order 0), and a slot not seen yet.  Their weights follow
how often each has been right.  A range coder turns the mixture into bits.

An adaptive model moves symbol by symbol, which Python does slowly.  So many
blocks are coded side by side: step t handles the t-th id of every block with
a few numpy operations.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 4096  # ids of a block, and slots that a model has room for
# Slots are counted in 64 classes: the first 32 alone, later and rarer ones in ever wider ranges.
WIDTHS = np.repeat([1, 8, 16, 32, 64, 128, 256], [32, 4, 4, 4, 4, 4, 12])
LOWEST = np.cumsum(WIDTHS) - WIDTHS
CLASS = np.repeat(np.arange(64), WIDTHS)
WHOLE = 1 << 15  # the weights of all predictions sum to this
SURE, UNLIKELY, AT_FIRST = 30_000, 500, 6_000  # weights tend to the first or second as a prediction is right or wrong
TRUST = 7  # how often in a row a prediction has been right, counted up to this
WORD, TOP, ALL = np.uint64(32), np.uint64(1 << 32), np.uint64(2**64 - 1)


class _Mixture:
    """The models of many blocks, each in a lane of its own."""

    def __init__(self, lanes: int):
        self.lanes, self.lane = lanes, np.arange(lanes)
        self.counts = np.zeros((65, lanes), np.uint16)  # ids so far in lower classes
        self.follow = np.zeros(2 * lanes * BLOCK_IDS, np.uint16)  # what followed a context of order 1 or 2: slot and trust
        self.odds = np.full(3 * lanes * (TRUST + 1), AT_FIRST, np.int32)
        self.contexts = np.arange(2 * lanes).reshape(2, lanes) * BLOCK_IDS
        self.context, self.row = self.contexts.copy(), np.arange(3 * lanes).reshape(3, lanes) * (TRUST + 1)
        self.rows, self.right = self.row[:2].copy(), np.zeros((3, lanes), bool)
        self.used = np.zeros(lanes, np.int64)
        self.last = self.before = np.zeros(lanes, np.int64)

    def predict(self, t: int) -> None:
        """Set the guesses and, of a code space of ``t`` times WHOLE, where the parts for order 2, order 1, new and counted slots end."""
        np.add(self.contexts[0], self.last, out=self.context[0])
        np.add(self.contexts[1], (self.last * 2029 + self.before * 977) & (BLOCK_IDS - 1), out=self.context[1])
        guess = self.follow.take(self.context)
        self.trust, self.guess = guess & np.uint16(TRUST), guess >> np.uint16(3)
        np.add(self.rows, self.trust, out=self.row[:2])
        self.shares = self.odds.take(self.row)
        second = self.shares[1]
        first = second + ((WHOLE - second) * self.shares[0] >> 15)
        new = first + ((WHOLE - first) * self.shares[2] >> 15)
        self.ends, self.rest = (second * t, first * t, new * t), WHOLE - new

    def interval(self, slot: np.ndarray, guessed: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and size of the part of the code space that stands for ``slot``, and the slots of its class that share it.

        ``guessed`` is false where ``slot`` only names its class.
        """
        second, first, new = self.ends
        kind = CLASS.take(slot)
        at = kind * self.lanes + self.lane
        lower, upper = self.counts.take(at), self.counts.take(at + self.lanes)
        low, high, width = new + self.rest * lower, new + self.rest * upper, WIDTHS.take(kind)
        np.equal(self.guess, slot, out=self.right[:2])
        np.equal(self.used, slot, out=self.right[2])
        self.right &= guessed
        one, two, fresh = self.right
        for hit, a, b in ((fresh, first, new), (one, second, first), (two, 0, second)):
            np.copyto(low, a, where=hit)
            np.copyto(high, b, where=hit)
        np.copyto(high, first, where=one & two)  # guesses that agree pool their weights
        np.copyto(width, 1, where=one | two | fresh)
        return low, high - low, width

    def find(self, place: np.ndarray) -> np.ndarray:
        """The slot whose interval holds ``place``; of a class of several, the first."""
        second, first, new = self.ends
        rank = (np.maximum(place - new, 0) // self.rest).astype(np.uint16)
        slot = LOWEST.take(np.add.reduce(self.counts[1:] <= rank, axis=0, dtype=np.uint8))
        np.copyto(slot, self.used, where=place < new)
        np.copyto(slot, self.guess[0], where=place < first)
        np.copyto(slot, self.guess[1], where=place < second)
        return slot

    def learn(self, slot: np.ndarray, t: int) -> None:
        """Count ``slot`` and let the predictions gain or lose weight."""
        if t:
            self.odds[self.row] = self.shares + ((np.where(self.right, np.int32(SURE), np.int32(UNLIKELY)) - self.shares) >> 5)
            trust = np.minimum(self.trust + np.uint16(1), np.uint16(TRUST)) * self.right[:2]
            self.follow[self.context] = trust | (slot << 3).astype(np.uint16)
        self.used += slot == self.used
        self.counts += np.arange(65, dtype=np.uint8)[:, None] > CLASS.take(slot).astype(np.uint8)
        self.before, self.last = self.last, slot


def first_slots(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``ids`` the slot of each id, how many different ids came before its first appearance; and where ids appear first."""
    order = ids.argsort(axis=1, kind="stable")
    ranked = np.take_along_axis(ids, order, 1)
    new = np.ones(ids.shape, bool)
    new[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
    fresh = np.zeros(ids.shape, bool)
    np.put_along_axis(fresh, order, new, 1)
    slot = fresh.cumsum(axis=1, dtype=np.uint16) - np.uint16(1)
    heads = np.take_along_axis(slot, order, 1)[new]  # each id's slot, row by row in order of ids
    out = np.empty(ids.shape, np.uint16)
    np.put_along_axis(out, order, np.repeat(heads, np.diff(np.append(np.flatnonzero(new), new.size))).reshape(ids.shape), 1)
    return out, fresh


def encode(slots: np.ndarray) -> list[bytes]:
    """Code each row of ``slots`` (see ``first_slots``); all rows are of one length."""
    lanes, steps = slots.shape
    model, words, size = _Mixture(lanes), np.zeros((lanes, steps + 3), np.uint32), np.zeros(lanes, np.int64)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ALL)
    for t, row in enumerate(np.ascontiguousarray(slots.T)):
        slot = row.astype(np.int64)
        if t:  # the first id always takes slot 0
            model.predict(t)
            start, share, width = model.interval(slot)
            span //= np.uint64(t * WHOLE)
            step = span * start.astype(np.uint64)
            span *= share.astype(np.uint64)
            several = np.flatnonzero(width > 1)
            span[several] //= width[several].astype(np.uint64)
            inner = slot[several]
            step[several] += span[several] * (inner - LOWEST.take(CLASS.take(inner))).astype(np.uint64)
            low += step
            carry = np.flatnonzero(low < step)
            at = size[carry] - 1
            while len(carry):
                words[carry, at] += np.uint32(1)
                more = words[carry, at] == 0
                carry, at = carry[more], at[more] - 1
            full = np.flatnonzero(span < TOP)
            words[full, size[full]] = low[full] >> WORD
            size[full] += 1
            low[full] <<= WORD
            span[full] <<= WORD
        model.learn(slot, t)
    words[model.lane, size], words[model.lane, size + 1] = low >> WORD, low & (TOP - np.uint64(1))
    return [row[: n + 2].astype("<u4").tobytes() for row, n in zip(words, size)]


def decode(blocks: list[bytes], steps: int) -> np.ndarray:
    """The first ``steps`` slots of each block; those beyond a block's end mean nothing."""
    lanes = len(blocks)
    words = np.zeros((lanes, max(map(len, blocks)) // 4 + 1), np.uint64)
    for row, block in zip(words, blocks):
        row[: len(block) // 4] = np.frombuffer(block, "<u4")
    model, out, size = _Mixture(lanes), np.zeros((steps, lanes), np.uint16), np.full(lanes, 2)
    ahead, span = words[:, 0] << WORD | words[:, 1], np.full(lanes, ALL)
    slot = np.zeros(lanes, np.int64)
    for t in range(steps):
        if t:
            model.predict(t)
            span //= np.uint64(t * WHOLE)
            place = np.minimum(ahead // span, np.uint64(t * WHOLE - 1)).astype(np.int64)
            slot = model.find(place)
            start, share, width = model.interval(slot, place < model.ends[2])
            ahead -= span * start.astype(np.uint64)
            span *= share.astype(np.uint64)
            several = np.flatnonzero(width > 1)
            wide = width[several].astype(np.uint64)
            span[several] //= wide
            offset = np.minimum(ahead[several] // span[several], wide - np.uint64(1))
            ahead[several] -= span[several] * offset
            slot[several] += offset.astype(np.int64)
            out[t] = slot
            full = np.flatnonzero(span < TOP)
            ahead[full] = ahead[full] << WORD | words[full, np.minimum(size[full], words.shape[1] - 1)]
            size[full] += 1
            span[full] <<= WORD
        model.learn(slot, t)
    return out.T
