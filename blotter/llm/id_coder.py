"""A context-mixing range coder for token ids below 65,536.

Ids are cut into blocks of BLOCK ids. Each block starts with empty models, so it can be read alone, and has
a checksum. Many blocks are coded side by side: one numpy step codes one id of each.

For every id, three models bid: order 2 names the id that last followed the two ids before, order 1 the one that
last followed the id before, and order 0 gives the id's size class, since frequent ids are small. The symbol says
which bid held. How often each did is counted in two contexts, by whether order 2 or 1 named the last id, and the one before
it. Every PERIOD ids both counts are mixed into new probabilities, which drive the arithmetic coder.
The symbols depend on no id, so a reader decodes them first, and then looks up the ids that they name.

Bytes of a run of blocks, in little-endian numbers of 32 bits: the number of ids; each block's crc32, its number of code units
and its number of units for the low bits of ids that only order 0 gave; then each block's code units; then each block's low
bits. The last block is filled up with zeros.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
PERIOD = 64
#: Size classes: ids below 2**SMALL, then one class for each further bit.
SMALL = 10
SYMBOLS = 2 + 16 - SMALL + 1
TABLE_BITS = 10
#: Probabilities are multiples of 2**-SCALE.
SCALE = 12
_U = np.uint64
_UNIT = _U(32)
#: The coder's interval is widened by a unit when it is narrower. Two symbols take 24 bits at most, so every second one is soon enough.
_NARROW = _U(1 << 32)
#: By symbol: how many bits of the id follow as they are, and the least id of the class.
_RAW = np.array([0, 0, SMALL, *range(SMALL, 16)], np.uint8)
_BASE = np.array([0, 0, 0, *(1 << b for b in range(SMALL, 16))], np.uint16)
#: Four numbers of 15 bits share 64 bits; the top bit of each field shows the outcome of a comparison.
_FIELDS = _U(0x0001000100010001)
_TOPS = _U(0x8000800080008000)


class BlockError(ValueError):
    """A block's ids do not have its checksum."""


class _Followers:
    """By lane, the id that last followed the two ids before (order 2), and the one before (order 1)."""

    def __init__(self, lanes: int):
        self.ids = np.zeros(2 * lanes << TABLE_BITS, np.uint16)
        self.tables = np.arange(2 * lanes).reshape(2, lanes) << TABLE_BITS

    def slots(self, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Where both orders keep what follows these ids; works for one step or many, with the steps second."""
        own = last * np.uint32(0x9E3779B1)
        slots = np.empty((2, *last.shape), np.int64)
        slots[0], slots[1] = own + second * np.uint32(0x85EBCA77) >> np.uint32(7), own >> np.uint32(9)
        slots &= (1 << TABLE_BITS) - 1
        slots += self.tables if last.ndim == 1 else self.tables[:, None]
        return slots


class _Bids:
    """How often each symbol held, by whether orders 2 and 1 named the last id, and the one before it."""

    def __init__(self, lanes: int):
        self.lanes = lanes
        self.held = np.ones((2, 2, SYMBOLS, lanes))

    def bounds(self) -> np.ndarray:
        """(symbol, context, lane): where a symbol's share of the interval starts; one symbol more closes it."""
        mixed = (self.held[0][:, None] + self.held[1][None, :]).reshape(4, SYMBOLS, self.lanes)
        share = 1 + np.floor(mixed * ((1 << SCALE) - SYMBOLS) / mixed.sum(axis=1, keepdims=True))
        bounds = np.zeros((SYMBOLS + 1, 4, self.lanes), np.uint64)
        for symbol in range(1, SYMBOLS):
            bounds[symbol] = bounds[symbol - 1] + share[:, symbol - 1].astype(np.uint64)
        bounds[-1] = 1 << SCALE
        return bounds

    def learn(self, places: np.ndarray) -> None:
        """Count a period's symbols, given as (symbol * 4 + context) * lanes + lane; older periods count half."""
        new = np.bincount(places.reshape(-1), minlength=SYMBOLS * 4 * self.lanes).reshape(SYMBOLS, 2, 2, self.lanes)
        for order in range(2):
            self.held[order] = np.floor((self.held[order] + 1) / 2) + 16 * new.sum(axis=2 - order).transpose(1, 0, 2)


def _shares(bounds: np.ndarray) -> np.ndarray:
    """Start and width of each symbol's share in one number, at (symbol * 4 + context) * lanes + lane."""
    return (bounds[:-1] << _U(16) | bounds[1:] - bounds[:-1]).reshape(-1)


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _pack(values: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(units, units of each lane): the lowest bits of the values, one after the other; both have a row for each lane."""
    ends = np.cumsum(widths, axis=1, dtype=np.int32)
    counts = (ends[:, -1].astype(np.int64) + 31) // 32
    at = ends - widths + 32 * _starts(counts)[:, None]
    used = widths > 0
    at, values = at[used], values[used].astype(np.uint64) << (at[used] & 31).astype(np.uint64)
    units = np.zeros(int(counts.sum()) + 1, np.uint64)
    unit = at >> 5
    first = np.flatnonzero(np.diff(unit, prepend=-1))
    if len(first):
        sums = np.add.reduceat(values, first)  # bits of different values never overlap
        units[unit[first]] = sums & _U(0xFFFFFFFF)
        units[unit[first] + 1] += sums >> _UNIT
    return units[:-1].astype("<u4"), counts


def _unpack(units: np.ndarray, counts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The values that _pack packed."""
    at = np.cumsum(widths, axis=1, dtype=np.int32) - widths + 32 * _starts(counts)[:, None]
    pairs = np.zeros(len(units) + 1, np.uint64)
    pairs[:-1] = units
    pairs[:-1] |= pairs[1:] << _UNIT
    values = pairs.take(at >> 5, mode="clip")
    values >>= (at & 31).astype(np.uint64)
    return values.astype(np.uint16) & ((1 << widths.astype(np.uint32)) - 1).astype(np.uint16)


def _carry(units: np.ndarray, last: np.ndarray) -> None:
    """Add one to the numbers that end with these units."""
    while len(last):
        units[last] += np.uint32(1)
        last = last[units[last] == 0] - 1


def encode(ids: np.ndarray) -> bytes:
    lanes = -(-len(ids) // BLOCK)
    if not lanes:
        return bytes(4)
    grid = np.zeros((lanes, BLOCK), np.uint16)
    grid.reshape(-1)[: len(ids)] = ids
    now = np.zeros((BLOCK + 2, lanes), np.uint32)
    now[2:] = grid.T
    lane, room = np.arange(lanes), BLOCK // 2 + 3  # a unit for every second symbol, two at the end
    followers, bids = _Followers(lanes), _Bids(lanes)
    symbols, context = np.empty((BLOCK, lanes), np.uint8), np.zeros((PERIOD + 2, lanes), np.int64)
    low, span = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    units, filled = np.zeros(lanes * room, np.uint32), lane * room + 1
    for begin in range(0, BLOCK, PERIOD):
        own = now[begin + 2 : begin + 2 + PERIOD]
        slots, named = followers.slots(now[begin + 1 : begin + 1 + PERIOD], now[begin : begin + PERIOD]), np.empty((2, PERIOD, lanes), np.uint16)
        for at in range(PERIOD):
            named[:, at] = followers.ids[slots[:, at]]
            followers.ids[slots[:, at]] = own[at]
        symbol = np.where(named[0] == own, 0, np.where(named[1] == own, 1, np.maximum(np.frexp(own.astype(np.float32))[1] - SMALL, 0) + 2))
        symbols[begin : begin + PERIOD] = symbol
        context[:2], context[2:] = context[-2:], symbol < 2
        places = (symbol * 4 + 2 * context[1:-1] + context[:-2]) * lanes + lane
        shares = _shares(bids.bounds())[places]
        start, width = shares >> _U(16), shares & _U(0xFFFF)
        for at in range(PERIOD):
            span >>= _U(SCALE)
            more = span * start[at]
            low += more
            over = low < more
            if over.any():
                _carry(units, filled[over] - 1)
            span *= width[at]
            if at % 2:
                due = np.flatnonzero(span < _NARROW)
                first = low[due]
                units[filled[due]] = first >> _UNIT
                filled[due] += 1
                low[due] = first << _UNIT
                span[due] <<= _UNIT
        bids.learn(places)
    for _ in range(2):
        units[filled] = low >> _UNIT
        filled += 1
        low <<= _UNIT
    inside = np.arange(room) < (filled - lane * room)[:, None]
    inside[:, 0] = False
    symbols = np.ascontiguousarray(symbols.T)
    raw, raw_counts = _pack(grid - _BASE[symbols], _RAW[symbols])
    heads = np.stack((np.array([zlib.crc32(row) for row in grid.astype("<u2")]), inside.sum(axis=1), raw_counts), axis=1)
    return b"".join((np.uint32(len(ids)).astype("<u4").tobytes(), heads.astype("<u4").tobytes(), units.reshape(lanes, room)[inside].astype("<u4").tobytes(), raw.tobytes()))


def _symbols(units: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """(step, lane): the symbols of all lanes; taken says where the units of each start."""
    lanes = len(taken)
    lane, bids = np.arange(lanes), _Bids(lanes)
    code, span = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    for _ in range(2):
        code = code << _UNIT | units.take(taken, mode="clip")
        taken = taken + 1
    symbols, places = np.empty((BLOCK, lanes), np.uint8), np.empty((PERIOD, lanes), np.int64)
    last = before = np.zeros(lanes, np.int64)
    for begin in range(0, BLOCK, PERIOD):
        bounds = bids.bounds()
        shares = _shares(bounds)
        inner = bounds[1:-1].reshape(2, 4, -1)
        inner = inner[:, 0] | inner[:, 1] << _U(16) | inner[:, 2] << _U(32) | inner[:, 3] << _U(48)
        for at in range(PERIOD):
            span >>= _U(SCALE)
            aim = code // span
            aim *= _FIELDS
            aim |= _TOPS
            place = (2 * last + before) * lanes + lane
            reached = aim - inner.take(place, axis=1)
            reached &= _TOPS
            found = np.bitwise_count(reached)
            symbol = np.add(found[0], found[1], out=symbols[begin + at])
            place += symbol * np.int64(4 * lanes)
            places[at] = place
            share = shares.take(place)
            code -= span * (share >> _U(16))
            span *= share & _U(0xFFFF)
            before, last = last, (symbol < 2).astype(np.int64)
            if at % 2:
                due = np.flatnonzero(span < _NARROW)
                own = taken[due]
                code[due] = code[due] << _UNIT | units.take(own, mode="clip")
                taken[due] = own + 1
                span[due] <<= _UNIT
        bids.learn(places)
    return symbols


def decode(data: bytes) -> np.ndarray:
    """The ids; raises BlockError if a checksum does not fit."""
    length = int(np.frombuffer(data, "<u4", 1)[0])
    lanes = -(-length // BLOCK)
    if not lanes:
        return np.zeros(0, np.uint16)
    if len(data) < 4 + 12 * lanes:
        raise BlockError("the blocks are cut short")
    checks, counts, raw_counts = np.frombuffer(data, "<u4", 3 * lanes, 4).reshape(lanes, 3).T.astype(np.int64)
    units = np.frombuffer(data, "<u4", -1, 4 + 12 * lanes)
    if len(units) != counts.sum() + raw_counts.sum() or not counts.all():
        raise BlockError("the blocks have another length than they should")
    symbols = _symbols(units[: counts.sum()].astype(np.uint64), _starts(counts))
    by_lane = np.ascontiguousarray(symbols.T)
    given = np.ascontiguousarray((_unpack(units[counts.sum() :], raw_counts, _RAW[by_lane]) + _BASE[by_lane]).T)
    followers, lane = _Followers(lanes), np.arange(lanes)
    bids, ids = np.empty((3, lanes), np.uint16), np.empty((BLOCK, lanes), np.uint16)
    last = second = np.zeros(lanes, np.uint32)
    for at in range(BLOCK):
        slots = followers.slots(last, second)
        bids[:2], bids[2] = followers.ids.take(slots), given[at]
        now = bids.reshape(-1).take(np.minimum(symbols[at], 2) * np.int64(lanes) + lane, out=ids[at], mode="clip")
        followers.ids[slots] = now
        last, second = now.astype(np.uint32), last
    grid = np.ascontiguousarray(ids.T, "<u2")
    for k, check in enumerate(checks.tolist()):
        if zlib.crc32(grid[k]) != check:
            raise BlockError(f"block {k} is damaged")
    return grid.reshape(-1)[:length]
