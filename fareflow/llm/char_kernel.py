"""A subsequence string kernel and its support vector machine, for short insults in long texts.

The kernel compares two short windows by the four-letter subsequences they
share.  Between neighbouring letters of a subsequence one other character may
stand, and each such gap multiplies its weight by ``DECAY``.  So "idiot",
"id.iot" and "i d i o t" share most of their features.  Letters count without
case, accents and styles; digits and punctuation never match, but can be gaps.
Where four letters or more stand apart one by one, what separates them is left
out first, however much it is, so that a word spelled out fits a window.

Windows begin at every word, and at every letter of an unbroken run that is too
long for one window, such as a link, a chain of hyphens or text in a script
without spaces.  Each window begins with a blank, so an insult has the same
features wherever it stands.

Training picks landmark windows, maps all windows to their kernel values with
the landmarks (Nystroem), and fits a linear machine there.  Since the kernel is
a plain sum over subsequences, the trained machine folds into one table of
2**20 subsequence weights, and scoring a text costs eight look-ups a character
however many landmarks there are.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import product

import numpy as np

from fareflow.llm.tables import slices

SPACE = 27
WIDTH = 13
DECAY = 0.85
CHUNK = 1 << 19
#: Letters that stand apart one by one, with gaps of less than ``APART``, are joined if there are so many.
SPELLED, APART = 4, 7
#: Distances between the letters of a subsequence, with their weights.
STEPS = [(a, b, c, DECAY ** (a + b + c - 3)) for a, b, c in product((1, 2), repeat=3)]


@cache
def letter_codes() -> np.ndarray:
    """For each code point below 131072: 1-26 for a-z, 27 for white space, 28-31 for other letters, else 0."""
    codes = np.zeros(0x20000, dtype=np.uint32)
    for point in [*range(0xD800), *range(0xE000, 0x1FFFF)]:
        char = chr(point)
        if char.isspace():
            codes[point] = SPACE
        elif char.isalpha():
            base = unicodedata.normalize("NFKD", char.casefold())[0].casefold()[0]
            codes[point] = ord(base) - 96 if "a" <= base <= "z" else 28 + ord(base) % 4
    return codes


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, each after one space and before ``WIDTH`` blanks, and where each text begins."""
    joined = "".join(" " + t + "\0" * WIDTH for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    firsts = np.cumsum([0, *(len(t) + 1 + WIDTH for t in texts)])
    codes = letter_codes()[np.minimum(points, 0x1FFFF)]
    keep = ~_separators(codes)
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[firsts]


def _separators(codes: np.ndarray) -> np.ndarray:
    """Which characters only separate the letters of a word that is spelled out."""
    out = np.zeros(len(codes), dtype=bool)
    letters = np.flatnonzero((codes != 0) & (codes != SPACE))
    if len(letters) < SPELLED:
        return out
    gap = np.diff(letters)
    single = np.append(True, gap > 1) & np.append(gap > 1, True)
    linked = single[:-1] & single[1:] & (gap < APART)
    turns = np.flatnonzero(np.diff(np.concatenate([[0], linked.view(np.int8), [0]])))
    for a, b in zip(turns[::2], turns[1::2]):
        if b - a >= SPELLED - 1:
            out[letters[a] : letters[b]] = True
            out[letters[a : b + 1]] = False
    return out


def subsequences(codes: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """For each pattern of gaps: the subsequence that begins at each position, as a number, and its weight."""
    n = len(codes) - 6
    near, far = (codes[:-1] << 5) | codes[1:], (codes[:-2] << 5) | codes[2:]
    pair = {1: near, 2: far}
    return [((pair[a][:n] << 10) | pair[c][a + b : a + b + n], w) for a, b, c, w in STEPS]


def blocked() -> np.ndarray:
    """Which of the 2**20 subsequences hold a character that never matches."""
    n = np.arange(1 << 20)
    return ((n & 31) == 0) | ((n >> 5 & 31) == 0) | ((n >> 10 & 31) == 0) | ((n >> 15) == 0)


def beginnings(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions just before all words, and just before all other letters of the runs that exceed a window."""
    space = codes == SPACE
    words = np.flatnonzero(space[:-1] & ~space[1:])
    place = np.arange(len(codes), dtype=np.int32)
    place[(codes == 0) | space] = 0
    length = np.maximum(np.maximum.reduceat(place, words) - words, 0)  # up to the run's last letter
    far = length >= WIDTH
    steps = length[far] - 1
    within = np.repeat(words[far] + 1 - np.cumsum(steps) + steps, steps) + np.arange(steps.sum())
    return words, within[codes[within + 1] != 0]


def window_scores(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where windows begin, in order, and the machine's value of each.

    A window is a blank and the ``WIDTH`` - 1 characters behind its position.
    """
    words, within = beginnings(codes)
    scores, inner = np.empty(len(words)), np.empty(len(within))
    for lo in range(0, len(codes), CHUNK):
        part = codes[lo : lo + CHUNK + WIDTH]
        if len(part) < WIDTH:
            break
        value = np.zeros(len(part) - 6, dtype=np.float32)
        for index, w in subsequences(part):
            value += np.float32(w) * weights[index]
        total = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
        own = slice(*np.searchsorted(words, [lo, lo + CHUNK]))
        begin = words[own] - lo
        scores[own] = total[begin + WIDTH - 6] - total[begin]
        own = slice(*np.searchsorted(within, [lo, lo + CHUNK]))
        begin = within[own] - lo
        inner[own] = total[begin + WIDTH - 6] - total[begin + 1]
        for a, b, c, w in STEPS:
            index = (SPACE << 15) | (part[begin + a] << 10) | (part[begin + a + b] << 5) | part[begin + a + b + c]
            inner[own] += np.float32(w) * weights[index]
    at = np.concatenate([words, within])
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate([scores, inner])[order]


def best_windows(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """For each text the values of its best and second best window."""
    codes, firsts = encode(texts)
    at, scores = window_scores(codes, weights)
    bounds = np.searchsorted(at, firsts[:-1])
    best = np.maximum.reduceat(scores, bounds)
    rest = scores.copy()
    owner = np.repeat(np.arange(len(texts)), np.diff([*bounds, len(at)]))
    top = np.flatnonzero(scores == best[owner])
    rest[top[np.unique(owner[top], return_index=True)[1]]] = -np.inf
    second = np.maximum.reduceat(rest, bounds)
    return np.stack([best, np.where(np.isfinite(second), second, np.minimum(best, 0))], axis=1)


def _top(texts: list[str], weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best windows of each text as letter codes, and the text of each."""
    parts = [(lo, *_top_at_once(texts[lo:hi], weights, most)) for lo, hi in slices([len(t) for t in texts], 1_000_000)]
    return np.concatenate([w for _, w, _ in parts]), np.concatenate([lo + owner for lo, _, owner in parts])


def _top_at_once(texts: list[str], weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    codes, firsts = encode(texts)
    at, scores = window_scores(codes, weights)
    owner = np.searchsorted(firsts, at, side="right") - 1
    order = np.lexsort((at, -scores, owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    picked = order[place < most]
    windows = codes[at[picked][:, None] + np.arange(WIDTH)]
    windows[:, 0] = SPACE
    return windows, owner[picked]


def _features(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subsequences of each window and their weights."""
    n = WIDTH - 6
    flat = [(np.stack([(windows[:, i] << 15) | (windows[:, i + a] << 10) | (windows[:, i + a + b] << 5) | windows[:, i + a + b + c] for i in range(n)], axis=1), w) for a, b, c, w in STEPS]
    return np.concatenate([x for x, _ in flat], axis=1), np.repeat([w for _, w in flat], n).astype(np.float32)


def _kernel(windows: np.ndarray, landmarks: np.ndarray, stop: np.ndarray) -> np.ndarray:
    index, w = _features(windows)
    marks, _ = _features(landmarks)
    out = np.empty((len(windows), len(landmarks)), dtype=np.float32)
    table = np.zeros(1 << 20, dtype=np.float32)
    for j, own in enumerate(marks):
        np.add.at(table, own, w)
        table[own[stop[own]]] = 0
        out[:, j] = table[index] @ w
        table[own] = 0
    return out


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps over the rows inside the margin."""
    beta = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    inside = np.ones(len(y), dtype=bool)
    for _ in range(30):
        own = x[inside] * np.sqrt(weight[inside, None]).astype(x.dtype)
        beta = np.linalg.solve(penalty + own.T @ own, own.T @ (y * np.sqrt(weight))[inside])
        now = y * (x @ beta) < 1
        if (now == inside).all():
            break
        inside = now
    return beta


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method with halved steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6

    def loss(b: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, -(2 * y - 1) * (x @ b)) + penalty @ b**2 / 2)

    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -40, 40)))
        slope = x.T @ (weight * (p - y)) + penalty * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        size = 1.0
        while size > 1e-6 and loss(beta - size * step) > loss(beta):
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return beta


def train(texts: list[str], y: np.ndarray, landmarks: int = 400, rounds: int = 3, per_text: int = 3) -> np.ndarray:
    """Weights of all subsequences, learned from texts of which only some windows make them positive.

    The first windows come from subsequences that are more frequent in positive
    texts than chance allows.  Each round trains on the best windows of every
    text, the positive texts' as positive examples and all best windows of the
    others so far as negative ones.
    """
    stop = blocked()
    seen = np.zeros((2, 1 << 20), dtype=np.float32)
    for text, label in zip(texts, y, strict=True):
        codes, _ = encode([text])
        found = np.unique(subsequences(codes)[0][0])
        seen[int(label), found] += 1
    total = np.array([(y == 0).sum(), (y == 1).sum()], dtype=np.float32)
    rate = seen / np.maximum(total, 1)[:, None]
    pooled = seen.sum(0) / max(1.0, float(total.sum()))
    spread = np.sqrt(pooled * (1 - pooled) * (1 / max(total[0], 1) + 1 / max(total[1], 1))) + 1e-3
    weights = np.maximum(0, (rate[1] - rate[0]) / spread - 3).astype(np.float32)
    weights[stop] = 0
    good, bad = [t for t, v in zip(texts, y, strict=True) if not v], [t for t, v in zip(texts, y, strict=True) if v]
    if not good or not bad:
        return np.zeros(1 << 20, dtype=np.float32)
    against = np.empty((0, WIDTH), dtype=np.uint32)
    for _ in range(rounds):
        for_, owner = _top(bad, weights, per_text)
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        against = np.unique(np.concatenate([against, _top(good, weights, per_text)[0]]), axis=0)
        pick = np.random.default_rng(7)
        marks = np.concatenate([pick.permutation(np.unique(for_[first], axis=0))[: landmarks // 2], pick.permutation(against)[: landmarks // 2]])
        inner = _kernel(marks, marks, stop).astype(np.float64)
        scale, axes = np.linalg.eigh(inner)
        use = scale > 1e-6 * scale.max()
        to_space = (axes[:, use] / np.sqrt(scale[use])).astype(np.float32)
        x = np.concatenate([for_, against])
        target = np.concatenate([np.ones(len(for_)), -np.ones(len(against))])
        weight = np.where(target > 0, np.concatenate([np.where(first, 1.0, 0.3), np.zeros(len(against))]), len(for_) / len(against))
        beta = _machine(np.column_stack([_kernel(x, marks, stop) @ to_space, np.ones(len(x), np.float32)]), target, weight)
        alpha = to_space @ beta[:-1]
        own, w = _features(marks)
        table = np.zeros(1 << 20)
        np.add.at(table, own, alpha[:, None] * w[None, :])
        table[stop] = 0
        weights = table.astype(np.float32)
    return weights
