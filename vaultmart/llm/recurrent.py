"""A gated recurrent language model in numpy with a class-factored softmax.

Symbols are numbers in order of frequency, and those that are predicted form
classes of consecutive ones: few in the frequent classes, more and more in the
rarer ones.  A symbol's probability is that of its class times that inside the
class.  Documents are laid side by side in streams, and a stream's state runs through all windows of
a document and starts anew with the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

#: Symbols that the model can read, and how many of them are also predicted (the first ones).
INPUTS, SHARED = 4096, 512
HIDDEN, STREAMS, WINDOW = 16, 512, 16
#: Parameters that read symbols and carry the state; those that predict follow them.
READING = (INPUTS + 1 + HIDDEN) * 3 * HIDDEN
#: Predictions that are computed together.
ROWS = 2048
#: A class that begins at a symbol holds about this many times its square root.  With frequencies that fall with the
#: rank, this keeps the sum of classes and of symbols inside a class, which is what a prediction costs, near its least.
CLASS_GROWTH = 3.2


def class_starts(symbols: int) -> np.ndarray:
    """First symbol of each class, and the number of symbols as the end."""
    classes = math.ceil(2 * math.sqrt(symbols) / CLASS_GROWTH) + 1
    starts = np.unique((np.arange(classes) * CLASS_GROWTH / 2).astype(np.int64) ** 2)
    return np.append(starts[starts < symbols], symbols)


def views(flat: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The class starts, which follow from the length, and the parameters by name, as parts of the flat vector."""
    both = (len(flat) - READING) // (HIDDEN + 1)  # symbols and classes
    symbols = next(n for n in range(both - 1, 0, -1) if len(class_starts(n)) - 1 + n == both)
    starts = class_starts(symbols)
    shapes = {
        "read": (INPUTS + 1, 3 * HIDDEN), "carry": (HIDDEN, 3 * HIDDEN),
        "classes": (HIDDEN + 1, len(starts) - 1), "words": (HIDDEN + 1, symbols),
    }
    out, at = {}, 0
    for name, shape in shapes.items():
        out[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
        at += out[name].size
    return starts, out


def initial(shares: np.ndarray) -> np.ndarray:
    """Start values; ``shares`` are the symbols' shares of the corpus, which the biases begin with."""
    starts = class_starts(len(shares))
    size = READING + (HIDDEN + 1) * (len(starts) - 1 + len(shares))
    flat = np.random.default_rng(5).normal(0, 0.1, size).astype(np.float32)
    _, p = views(flat)
    of_class = np.add.reduceat(shares, starts[:-1])
    p["classes"][-1] = np.log(of_class)
    p["words"][-1] = np.log(shares / np.repeat(of_class, np.diff(starts)))
    return flat


def streams(inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Lay whole documents into ``width`` streams of about equal length.

    Returns (inputs, targets, document numbers), each of steps x streams, the
    longest stream first; a document number of -1 marks places after a stream's
    last document.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    ends, place, lane = np.zeros(width, np.int64), np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for start in range(0, len(order), width):  # the longest of each round go to the shortest streams
        docs = order[start : start + width]
        free = np.argsort(ends, kind="stable")[: len(docs)]
        lane[docs], place[docs] = free, ends[free]
        ends[free] += sizes[docs]
    rank = np.empty(width, np.int64)
    rank[np.argsort(-ends, kind="stable")] = np.arange(width)
    lane = rank[lane]
    document = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(document)) - offsets[document] + place[document]
    steps = int(ends.max()) if len(sizes) else 0
    out = np.zeros((steps, width), np.int32), np.zeros((steps, width), np.int32), np.full((steps, width), -1, np.int64)
    for grid, values in zip(out, (inputs, targets, document), strict=True):
        grid[step, lane[document]] = values
    return out


def _exponentials(scores: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in the ratio of the softmax of each row, and their sum by row.

    The greatest score of a row is taken off first only where sums get out of range without.
    """
    found = np.exp(scores)
    total = found @ ones
    if not (total.min() > 1e-25 and total.max() < 1e25):
        found = np.exp(scores - scores.max(axis=1, keepdims=True))
        total = found @ ones
    return found, total


def _forward(p: dict, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step (first: before), and what the way back needs."""
    hidden, kept = np.empty((len(inputs) + 1, *state.shape), np.float32), []
    hidden[0] = state
    read, carry, h = p["read"], p["carry"], HIDDEN
    for t, symbols in enumerate(inputs):
        before = hidden[t] * fresh[t][:, None]
        above, below = read.take(symbols, 0), before @ carry
        gates = above[:, : 2 * h] + below[:, : 2 * h]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(above[:, 2 * h :] + reset * below[:, 2 * h :])
        hidden[t + 1] = new + update * (before - new)
        kept.append((before, gates, below[:, 2 * h :], new))
    return hidden, kept


def _outputs(p: dict, starts: np.ndarray, hidden: np.ndarray, targets: np.ndarray, learn: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of each target; with ``learn``, also the gradient of the states, and adds those of the weights.

    ``hidden`` holds states, each followed by a one for the bias.
    """
    kinds = np.searchsorted(starts, targets, "right") - 1
    order = np.argsort(kinds.astype(np.int16), kind="stable")
    if (kinds[1:] < kinds[:-1]).any():
        hidden = hidden[order]
    kinds, words = kinds[order], (targets - starts[kinds])[order]
    found, rows = np.ones(len(targets), np.float32), np.arange(ROWS)
    ones = np.ones(max(len(starts), np.diff(starts).max()), np.float32)
    back = None if learn is None else np.zeros((len(targets), HIDDEN), np.float32)

    def choose(name: str, columns: slice, first: int, end: int, at: np.ndarray) -> None:
        weights = p[name][:, columns]
        for i in range(first, end, ROWS):  # parts that stay in the processor's cache
            own = slice(i, min(i + ROWS, end))
            shares, total = _exponentials(hidden[own] @ weights, ones[: weights.shape[1]])
            chosen = rows[: len(total)], at[own]
            likely = shares[chosen]
            found[own] *= likely / total
            if learn is not None:
                shares[chosen] = likely - total
                scale = (1 / total)[:, None]
                learn[name][:, columns] += (hidden[own] * scale).T @ shares
                back[own] += (shares @ weights[:-1].T) * scale

    old = np.seterr(over="ignore")  # sums out of range are seen and taken again
    choose("classes", slice(None), 0, len(targets), kinds)
    cuts = np.searchsorted(kinds, np.arange(len(starts)))
    for k in np.flatnonzero(np.diff(cuts)):
        choose("words", slice(starts[k], starts[k + 1]), cuts[k], cuts[k + 1], words)
    np.seterr(**old)
    placed = np.empty_like(found)
    placed[order] = found
    if back is not None:
        unsorted = np.empty_like(back)
        unsorted[order] = back
        back = unsorted
    return placed, back


def _with_ones(states: np.ndarray) -> np.ndarray:
    out = np.ones((len(states), HIDDEN + 1), np.float32)
    out[:, :-1] = states
    return out


def _descend(values: np.ndarray, history: np.ndarray, gradient: np.ndarray, n: int, rate: float) -> None:
    """One adaptive step along ``gradient`` / ``n``, which is zero afterwards; in parts that stay in the processor's cache."""
    for i in range(0, len(values), 16 * ROWS):
        part = slice(i, i + 16 * ROWS)
        step, seen = gradient[part], history[part]
        step /= n
        size = step * step
        seen += size
        np.sqrt(seen, out=size)
        step *= rate
        step /= size
        values[part] -= step
        step[:] = 0


def windows(document: np.ndarray, size: int) -> Iterator[tuple[tuple[slice, slice], np.ndarray]]:
    """Windows of steps over the streams that still run, each with a factor per place that is 0 where a document begins."""
    last = np.full(document.shape[1], -1, np.int64)
    for start in range(0, len(document), size):
        part = slice(start, start + size), slice(0, int((document[start] >= 0).sum()))
        before = np.vstack([last[part[1]], document[part][:-1]])
        yield part, (document[part] == before).astype(np.float32)
        last = document[part][-1]


def log_probabilities(flat: np.ndarray, inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The decimal logarithm of each document's probability, its state carried through all of it."""
    total = np.zeros(len(offsets) - 1)
    if not len(inputs):
        return total
    starts, p = views(flat)
    # a long document makes all streams long, so there are fewer beside it
    width = int(min(STREAMS, len(offsets) - 1, max(1, 2 * len(inputs) // np.diff(offsets).max())))
    grid, wanted, document = streams(inputs, targets, offsets, width)
    used = document >= 0
    wanted, owner = wanted[used], document[used]
    order = np.argsort((np.searchsorted(starts, wanted, "right") - 1).astype(np.int16), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    state, states, done = np.zeros((width, HIDDEN), np.float32), np.ones((len(order), HIDDEN + 1), np.float32), 0
    for part, fresh in windows(document, 32):
        hidden, _ = _forward(p, grid[part], fresh, state[part[1]])
        state = hidden[-1]
        own = hidden[1:][used[part]]
        states[place[done : done + len(own)], :-1] = own
        done += len(own)
    del grid, document, used, place
    found, _ = _outputs(p, starts, states, wanted[order], None)  # all states first, so that each class is opened once
    return np.bincount(owner[order], np.log10(np.maximum(found, 1e-30)), len(total))


def train(flat: np.ndarray, seen: np.ndarray, inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """One pass of truncated backpropagation over the documents, with adaptive steps; returns new parameters and their history.

    Documents longer than a stream's share are learned in pieces side by side.
    """
    flat, seen = flat.copy(), seen.copy()
    if not len(inputs):
        return flat, seen
    h = HIDDEN
    starts, p = views(flat)
    width = int(min(STREAMS, max(1, len(inputs) // (16 * WINDOW))))
    longest, sizes = max(WINDOW, len(inputs) // width), np.diff(offsets)
    pieces = np.maximum(1, -(-sizes // longest))
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    offsets = np.append(np.repeat(offsets[:-1], pieces) + number * longest, offsets[-1])
    grid, wanted, document = streams(inputs, targets, offsets, width)
    state, gradient = np.zeros((width, HIDDEN), np.float32), np.zeros_like(flat)
    g, history = views(gradient)[1], views(seen)[1]
    dense = slice(p["read"].size, None)
    for part, fresh in windows(document, WINDOW):
        read, used = grid[part], document[part] >= 0
        hidden, kept = _forward(p, read, fresh, state[part[1]])
        state = hidden[-1]
        _, back = _outputs(p, starts, _with_ones(hidden[1:][used]), wanted[part][used], g)
        after = np.zeros((*read.shape, h), np.float32)
        after[used] = back
        above, below = np.empty((2, *read.shape, 3 * h), np.float32)
        carried = np.zeros((read.shape[1], h), np.float32)
        for t in range(len(read) - 1, -1, -1):
            before, gates, inner, new = kept[t]
            update, reset = gates[:, :h], gates[:, h:]
            carried += after[t]
            to_new = carried * (1 - update) * (1 - new * new)
            above[t, :, :h] = carried * (before - new) * update * (1 - update)
            above[t, :, h : 2 * h] = to_new * inner * reset * (1 - reset)
            above[t, :, 2 * h :] = to_new
            below[t] = above[t]
            below[t, :, 2 * h :] *= reset
            carried = (carried * update + below[t] @ p["carry"].T) * fresh[t][:, None]
        g["carry"] += np.concatenate([k[0] for k in kept]).T @ below.reshape(-1, 3 * h)
        n = max(1, int(used.sum()))
        flat_symbols = read.ravel()
        order = np.argsort(flat_symbols, kind="stable")
        ordered = flat_symbols[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        step = np.add.reduceat(above.reshape(-1, 3 * h)[order], first, axis=0) / n
        rows = ordered[first]
        history["read"][rows] += step * step
        p["read"][rows] -= rate * step / np.sqrt(history["read"][rows])
        _descend(flat[dense], seen[dense], gradient[dense], n, rate)
    return flat, seen
