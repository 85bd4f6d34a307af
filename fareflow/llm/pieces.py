"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

For a byte-pair model with byte fallback.  The distinct words of a batch are
laid end to end in one buffer, whose suffixes are sorted.  Binary search then
finds, for every piece of the vocabulary at once, the range of suffixes that
begin with it: all places where it occurs.  Each place is an edge from its first
to its last byte.  Edges are relaxed in the order of their ends: a piece is the
last one of the text up to there if it can follow the last piece of the text up
to its start.  A byte-pair text has exactly one such path, the one that merging
pairs by rank gives.

Whether a piece can follow another depends on the two alone: while both are
merged from their characters, no pair across their border may be merged first.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import islice

import numpy as np

from fareflow.llm.wordhash import mix

SPACE = "▁"
#: A run of spaces belongs to the word after it; no piece holds a line end.
WORD = re.compile(r" *[^ \n]+|\n| +")
NEVER = np.int64(2) ** 40
#: Words of more bytes are relaxed one after the other; shorter ones all at once, byte by byte.
LONG = 300


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


@dataclass
class Vocabulary:
    """The pieces of a model, and how each is merged."""

    texts: list[bytes]
    #: Pieces that text can become, as positions in ``texts``.
    usable: np.ndarray
    bytes_from: int
    #: Sorted keys left * size + right of all mergeable pairs, and the rank of each.
    pairs: np.ndarray
    ranks: np.ndarray
    #: By piece and depth: the pieces at its left and right edge while it is merged, and when each begins and ends.
    edges: dict[str, np.ndarray]
    known: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    answers: np.ndarray = field(default_factory=lambda: np.empty(0, bool))

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the border between two pieces outlives their merging."""
        keys, back = np.unique(left * len(self.texts) + right, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, keys), max(0, len(self.known) - 1))
        found = self.known[at] == keys if len(self.known) else np.zeros(len(keys), bool)
        out = np.empty(len(keys), bool)
        out[found] = self.answers[at[found]]
        new = keys[~found]
        if len(new):
            out[~found] = self._outlives(new // len(self.texts), new % len(self.texts))
            if len(self.known) > 4_000_000:
                self.known, self.answers = self.known[:0], self.answers[:0]
            order = np.argsort(both := np.concatenate([self.known, new]), kind="stable")
            self.known, self.answers = both[order], np.concatenate([self.answers, out[~found]])[order]
        return out[back]

    def _outlives(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        e, good = self.edges, np.ones(len(a), bool)
        for i in range(e["right"].shape[1]):
            for j in range(e["left"].shape[1]):
                x, y = e["right"][a, i], e["left"][b, j]
                k = np.flatnonzero(good & (x >= 0) & (y >= 0))
                if not len(k):
                    continue
                keys = x[k] * len(self.texts) + y[k]
                at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
                hit = self.pairs[at] == keys
                k, rank = k[hit], self.ranks[at[hit]]
                # (time, rank): what is due at once goes by rank, and to the left first.
                time = np.maximum(rank, np.maximum(e["right_from"][a[k], i], e["left_from"][b[k], j]))
                lt, lr = e["right_to"][a[k], i], e["right_rank"][a[k], i]
                rt, rr = e["left_to"][b[k], j], e["left_rank"][b[k], j]
                before_left = (time < lt) | ((time == lt) & (rank < lr))
                before_right = (time < rt) | ((time == rt) & (rank <= rr))
                good[k[before_left & before_right]] = False
        return good


def load(model: bytes) -> Vocabulary:
    """The vocabulary of a serialised byte-pair model with byte fallback."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = own.get_piece_size()
    names = [own.id_to_piece(i) for i in range(n)]
    plain = [not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i)) for i in range(n)]
    number = {p: i for i, p in enumerate(names) if plain[i]}
    rank = {i: int(round(-own.get_score(i))) for i in number.values()}
    pairs = {}
    for piece, i in number.items():
        for cut in range(1, len(piece)):
            left, right = number.get(piece[:cut]), number.get(piece[cut:])
            if left is not None and right is not None:
                pairs[left, right] = i
    trees = {i: tree for piece, i in number.items() if (tree := _merged(piece, number, pairs, rank))}
    depth = 1 + max(max(_depth(t, 0), _depth(t, 1)) for t in trees.values())
    edges = {f"{side}{what}": np.full((n + 1, depth), -1, dtype=np.int64) for side in ("left", "right") for what in ("", "_from", "_to", "_rank")}
    for i, tree in trees.items():
        for side, child in (("left", 0), ("right", 1)):
            node, due, due_rank, at = tree, NEVER, NEVER, 0
            while node:
                for what, value in (("", node[0]), ("_from", node[1]), ("_to", due), ("_rank", due_rank)):
                    edges[f"{side}{what}"][i, at] = value
                due, due_rank, at = node[1], rank[node[0]], at + 1
                node = node[2 + child]
    keys = np.array([a * (n + 1) + b for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys)
    texts = [bytes([int(p[3:5], 16)]) if own.is_byte(i) else p.replace(SPACE, " ").encode() if plain[i] else b"" for i, p in enumerate(names)]
    first = next(i for i in range(n) if own.is_byte(i))
    return Vocabulary([*texts, b""], np.array(sorted(trees)), first, keys[order], np.array([rank[i] for i in pairs.values()])[order], edges)


def _depth(tree: tuple, child: int) -> int:
    return 0 if tree[2 + child] is None else 1 + _depth(tree[2 + child], child)


def _merged(piece: str, number: dict, pairs: dict, rank: dict) -> tuple | None:
    """How ``piece`` is merged from its characters: (piece, time, left, right); None if it ends as several."""
    row = [(number[c], -1, None, None) if c in number else None for c in piece]
    if None in row:
        return None
    while len(row) > 1:
        due = [(rank[m], k, m) for k in range(len(row) - 1) if (m := pairs.get((row[k][0], row[k + 1][0]))) is not None]
        if not due:
            return None
        r, k, m = min(due)
        row[k : k + 2] = [(m, max(r, row[k][1], row[k + 1][1]), row[k], row[k + 1])]
    return row[0]


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in one array, and how many each word has."""
    raw = [w.encode("utf-8", "replace") for w in words]
    sizes = np.array([len(r) for r in raw])
    longest = max(len(vocabulary.texts[i]) for i in vocabulary.usable)
    buffer = np.frombuffer(b"\xff".join(raw) + b"\xff" * (longest + 1), dtype=np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    total = int(begins[-1] + sizes[-1])
    heads = np.flatnonzero(((buffer[:total] & 0xC0) != 0x80) & (buffer[:total] != 0xFF))
    suffixes = np.lib.stride_tricks.sliding_window_view(buffer, longest)[heads].view(f"S{longest}")[:, 0]
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    own = [vocabulary.texts[i] for i in vocabulary.usable]
    low = np.searchsorted(suffixes, np.array(own, dtype=f"S{longest}"))
    high = np.searchsorted(suffixes, np.array([t.ljust(longest, b"\xff") for t in own]), side="right")
    start = heads[order[ranges(low, high - low)]]
    piece = np.repeat(vocabulary.usable, high - low)
    length = np.repeat(np.array([len(t) for t in own]), high - low)
    # A character without a piece is an edge that follows and precedes anything; its bytes come later.
    single = np.zeros(len(buffer), dtype=bool)
    width = np.diff([*heads, total])
    ends_word = np.flatnonzero(buffer[np.minimum(heads + width - 1, total - 1)] == 0xFF)
    width[ends_word] -= heads[ends_word] + width[ends_word] < total + 1
    width_at = np.zeros(len(buffer), dtype=np.int64)
    width_at[heads] = width
    single[start[length == width_at[start]]] = True
    odd = heads[~single[heads]]
    none = len(vocabulary.texts) - 1
    start, piece, length = np.concatenate([start, odd]), np.concatenate([piece, np.full(len(odd), none)]), np.concatenate([length, width_at[odd]])
    word = np.searchsorted(begins, start, side="right") - 1
    end = start + length
    reach = end - begins[word]
    by_end = np.argsort(reach, kind="stable")
    is_long = sizes > LONG
    by_word = np.flatnonzero(is_long[word])
    by_word = by_word[np.argsort(word[by_word], kind="stable")]
    steps = []
    for w in np.flatnonzero(is_long):
        own = by_word[slice(*np.searchsorted(word[by_word], [w, w + 1]))]
        found = _long_word(start[own], piece[own], end[own], int(begins[w]), int(begins[w] + sizes[w]), none, vocabulary)
        steps.append((np.full(len(found[0]), w), *found))
    by_end = by_end[~is_long[word[by_end]]]
    start, piece, end, first = start[by_end], piece[by_end], end[by_end], (start == begins[word])[by_end]
    last = np.full(len(buffer) + 1, -1, dtype=np.int64)
    came = np.zeros(len(buffer) + 1, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(reach[by_end], prepend=-1))
    for lo, hi in zip(cuts, np.append(cuts, len(start))[1:], strict=True):
        s, p = start[lo:hi], piece[lo:hi]
        before = last[s]
        good = first[lo:hi] | ((before >= 0) & ((p == none) | (before == none)))
        ask = np.flatnonzero(~good & (before >= 0))
        if len(ask):
            good[ask] = vocabulary.follows(before[ask], p[ask])
        last[end[lo:hi][good]], came[end[lo:hi][good]] = p[good], s[good]
    # Walk all words back from their ends at once.
    at, alive = begins + sizes, np.flatnonzero((sizes > 0) & ~is_long)
    at = at[alive]
    while len(alive):
        steps.append((alive, last[at], came[at], at))
        at = came[at]
        more = at > begins[alive]
        alive, at = alive[more], at[more]
    owner, ids, came_from, to = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(to, kind="stable")
    owner, ids, came_from, to = owner[order], ids[order], came_from[order], to[order]
    count = np.where(ids == none, to - came_from, 1)
    out = np.repeat(ids, count)
    spelled = np.repeat(ids == none, count)
    out[spelled] = vocabulary.bytes_from + buffer[ranges(came_from, count)[spelled]].astype(np.int64)
    return out, np.bincount(owner, weights=count, minlength=len(words)).astype(np.int64)


def _long_word(
    start: np.ndarray, piece: np.ndarray, end: np.ndarray, first: int, final: int, none: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of one long word, and where each begins and ends.

    Which pieces can follow each other is asked once for all of them, so the
    edges are then relaxed by plain look-ups.  Places where the same pieces end
    and begin need one question between them.
    """
    by_start, by_end = np.argsort(start, kind="stable"), np.argsort(end, kind="stable")
    here, opens, n_opens = np.unique(start[by_start], return_index=True, return_counts=True)
    there, closes, n_closes = np.unique(end[by_end], return_index=True, return_counts=True)
    at, i, j = np.intersect1d(here, there, assume_unique=True, return_indices=True)
    if len(at):
        mark = mix(piece.astype(np.uint64) + np.uint64(1))
        begun, ended = np.add.reduceat(mark[by_start], opens)[i], np.add.reduceat(mark[by_end], closes)[j]
        _, kinds = np.unique(mix(begun) + ended, return_index=True)
        i, j = i[kinds], j[kinds]
        right = by_start[ranges(opens[i], n_opens[i])]
        before = np.repeat(j, n_opens[i])
        left = by_end[ranges(closes[before], n_closes[before])]
        keys = np.unique(piece[left] * (none + 1) + np.repeat(piece[right], n_closes[before]))
        keys = keys[(keys // (none + 1) != none) & (keys % (none + 1) != none)]
        allowed = set(keys[vocabulary.follows(keys // (none + 1), keys % (none + 1))].tolist())
    else:
        allowed = set()
    last: dict[int, tuple[int, int]] = {}
    for s, p, e in zip(start[by_end].tolist(), piece[by_end].tolist(), end[by_end].tolist(), strict=True):
        if s == first:
            last[e] = p, s
        elif s in last:
            q = last[s][0]
            if p == none or q == none or q * (none + 1) + p in allowed:
                last[e] = p, s
    path, to = [], final
    while to > first:
        p, s = last[to]
        path.append((p, s, to))
        to = s
    return tuple(np.array(path, dtype=np.int64).T)


class Encoder:
    """Encodes and decodes texts, and remembers the words it has seen up to a bound."""

    def __init__(self, vocabulary: Vocabulary, most_words: int = 1_000_000):
        self.vocabulary, self.most = vocabulary, most_words
        self.parts = np.array([len(t) for t in vocabulary.texts])
        self.joined = np.frombuffer(b"".join(vocabulary.texts), dtype=np.uint8)
        self.offsets = np.cumsum(self.parts) - self.parts
        self._clear()

    def _clear(self) -> None:
        self.seen: defaultdict[str, int] = defaultdict()
        self.seen.default_factory = self.seen.__len__  # a new word gets the next number
        self.ids, self.sizes, self.at = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text; a text gets one space before it, an empty one has no pieces."""
        if len(self.seen) > self.most:
            self._clear()
        seen, before, rows, counts = self.seen, len(self.seen), [], []
        for text in texts:
            words = WORD.findall(" " + text.replace(SPACE, " ")) if text else []
            rows.append(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if len(seen) > before:
            ids, sizes = encode_words(list(islice(seen, before, None)), self.vocabulary)
            self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(sizes) - sizes])
            self.ids, self.sizes = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.sizes, sizes])
        rows = np.concatenate(rows) if rows else np.empty(0, np.int64)
        flat = self.ids[ranges(self.at[rows], self.sizes[rows])]
        bounds = np.concatenate([[0], np.cumsum(self.sizes[rows])])[np.cumsum([0, *counts])]
        return [flat[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space before it."""
        raw = self.joined[ranges(self.offsets[ids], self.parts[ids])].tobytes()
        return raw.removeprefix(b" ").decode("utf-8", "replace")
