"""Licence notices in documents: which, where, and how completely.

The templates' three-word fingerprints are winnowed (in every window of four the
smallest stays), and an inverted index maps each to its places.  Each document's
fingerprints are looked up at once; hits on nearby diagonals make a candidate.
A banded local alignment of the template with the words around the candidate then
gives the words that match in order, the template's coverage and the span.
Related notices share most of their words; those that tell them apart decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.license_texts import NOTICES, TELLING, WHOLE_TEXTS
from fareflow.llm.tables import slices
from fareflow.llm.wordhash import byte_values, runs_of, words_of
from fareflow.sources.tables import read_table

GRAM, WINDOW, BAND = 3, 4, 8
COVERAGE = 0.8
#: So many matched words in order are a notice even if the rest of the wording is missing.
ENOUGH_WORDS = 20
#: Score of a matched word and of one that is missing, added or altered.
MATCHED, MISSED = 3, -2
MATCH = "doc_id long, license string, coverage double, matched_words int, first_byte long, end_byte long, matched_text string"

#: Words are letters and digits; all other ASCII characters part them.
_VALUES = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def winnow(prints: np.ndarray) -> list[int]:
    """Places of the smallest fingerprint in every window, the last of equal ones."""
    if len(prints) <= WINDOW:
        return list(range(len(prints)))
    return sorted({i + WINDOW - 1 - int(np.argmin(prints[i : i + WINDOW][::-1])) for i in range(len(prints) - WINDOW + 1)})


class TemplateIndex:
    """Winnowed fingerprints of all templates, with the templates and places that have them.

    A notice's template keeps the telling words it has; a whole text has None.
    """

    def __init__(self, notices: Mapping[str, list[str]], whole_texts: Mapping[str, str]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        n_notices = len(self.names)
        self.names += whole_texts
        hashes, bounds, _, _ = words_of([t for texts in notices.values() for t in texts] + [*whole_texts.values()], _VALUES)
        self.words = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.telling = set(words_of([" ".join(TELLING)], _VALUES)[0].tolist())
        self.told = [self.telling.intersection(w.tolist()) if k < n_notices else None for k, w in enumerate(self.words)]
        places = defaultdict(list)
        for number, words in enumerate(self.words):
            prints = runs_of(words, GRAM)
            for at in winnow(prints):
                places[int(prints[at])].append((number, at))
        self.places = dict(places)
        self.prints = np.array(sorted(places), dtype=np.uint64)

    def candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """(template, place in ``words`` where it would begin), one for all hits that one band covers.

        Places half a template apart are two notices, one behind the other.
        """
        prints = runs_of(words, GRAM)
        found = sorted({(t, int(i) - at) for i in np.flatnonzero(np.isin(prints, self.prints)) for t, at in self.places[int(prints[i])]})
        kept: list[tuple[int, int]] = []
        for template, begin in found:
            if not kept or template != kept[-1][0] or begin - kept[-1][1] > band_of(self.words[template]):
                kept.append((template, begin))
        return kept

    def fits(self, template: int, words: np.ndarray) -> bool:
        """Whether ``words``, which match ``template``, have its telling words and not those of a relative."""
        return self.told[template] is None or self.told[template] == self.telling.intersection(words.tolist())


def band_of(template: np.ndarray) -> int:
    """How far an alignment may leave its diagonal: less than would reach the next notice."""
    return min(BAND, len(template) // 2)


def align(template: np.ndarray, words: np.ndarray, begin: int) -> tuple[int, int, int]:
    """The best local alignment near the diagonal from ``begin``: matched words, the first and last place in ``words``.

    Cell (i, j) of the band is template word i at place ``begin`` + i + j.  Missing,
    added and altered words cost, so the alignment ends where the wording does.
    Of equally good ones the shortest span wins.
    """
    band = band_of(template)
    width = 2 * band + 1
    none = (0, 0, 0, 0)  # score, matched words, the span's first place, minus its last
    row, best = [none] * (width + 1), none
    for i, word in enumerate(template.tolist()):
        new = []
        at = begin + i - band
        near = words[max(at, 0) : max(at + width, 0)].tolist()
        near = [None] * (width - len(near)) + near if at < 0 else near + [None] * (width - len(near))
        for j, other in enumerate(near):
            before = max(row[j], row[j + 1], new[-1] if new else none)
            here = (before[0] + MISSED, *before[1:]) if before[0] > -MISSED else none
            if other == word:
                score, n, first, _ = row[j]
                here = max(here, (score + MATCHED, n + 1, first if n else at + j, -at - j))
                best = max(best, here)
            new.append(here)
        row = [*new, none]
    return best[1], best[2], -best[3]


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, list[str]] = NOTICES,
    whole_texts: Mapping[str, str] = WHOLE_TEXTS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """One row for each notice in each document that has at least ``coverage`` of a template's words in order.

    A longer wording that was cut or altered is found from 20 words on; its
    coverage says how much is there.  Bytes count in the text's UTF-8 form.  Of
    overlapping notices the one with most matched words stays, then the shorter
    wording.  Null and empty texts have none; repeated rows each have their own.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(notices, whole_texts)
        for batch in batches:
            texts, rows = ["" if t is None else t for t in batch["text"]], []
            ids = batch["doc_id"].astype("Int64")
            for lo, hi in slices([len(t) for t in texts], 1_000_000):
                hashes, bounds, start, end = words_of(texts[lo:hi], _VALUES)
                hit = np.flatnonzero(np.isin(runs_of(hashes, GRAM), index.prints))
                for k in np.unique(np.searchsorted(bounds, hit, side="right") - 1):
                    own = slice(bounds[k], bounds[k + 1])
                    for name, share, n, a, b in _matches(index, hashes[own], coverage):
                        a, b = int(start[own][a]), int(end[own][b])
                        text = texts[lo + k].encode("utf-8", "surrogatepass")[a:b].decode("utf-8", "replace")
                        rows.append((ids.iloc[lo + k], name, share, n, a, b, text))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCH.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, MATCH)


def _matches(index: TemplateIndex, words: np.ndarray, coverage: float) -> list[tuple[str, float, int, int, int]]:
    found = []
    for number, begin in index.candidates(words):
        n, first, last = align(index.words[number], words, begin)
        share = n / len(index.words[number])
        if (share >= coverage or n >= ENOUGH_WORDS) and index.fits(number, words[first : last + 1]):
            found.append((-n, -share, first, last, index.names[number]))
    kept: list[tuple] = []
    for n, share, first, last, name in sorted(found):
        if all(last < a or first > b for _, _, _, a, b in kept):
            kept.append((name, -share, -n, first, last))
    return sorted(kept, key=lambda x: x[3])


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All licence notices in all documents."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
