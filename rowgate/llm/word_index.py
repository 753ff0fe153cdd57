"""An FM-index over a list of words that finds words with one error.

The words are one delimited text.  Its suffixes are sorted, and a pattern is held as the interval of ranks
of the suffixes that begin with it; putting a letter before the pattern maps the interval to a new one.  All
patterns of a call move on together, one letter a step.
"""

from __future__ import annotations

import numpy as np


def _letters(words: np.ndarray) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


class WordIndex:
    """``words`` are distinct and sorted by code point."""

    def __init__(self, words: np.ndarray):
        self.n_words = len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        self.alphabet, letters = np.unique(_letters(words), return_inverse=True)
        size = len(letters) + len(words)
        ends = np.cumsum(lengths + 1) - 1
        # Each word's delimiter is a letter of its own, before all others.
        is_end = np.zeros(size, bool)
        is_end[ends] = True
        text = np.empty(size, np.int64)
        text[is_end], text[~is_end] = np.arange(len(words)), letters + len(words)
        ranked = self._sorted_suffixes(text)
        before = np.roll(text, 1)[ranked] - len(words)  # below 0 where a word begins
        ranks = np.arange(size)
        self.begins = ranks[before < 0]
        self.width = size + 1
        self.places = np.sort(before[before >= 0] * self.width + ranks[before >= 0])

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Places of the suffixes in order, by the ranks of their first 1, 2, 4, ... letters."""
        rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
        while True:
            after = np.zeros(len(text), np.int64)
            after[:-step] = rank[step:] + 1
            pair = rank * (len(text) + 1) + after
            order = np.argsort(pair, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) > 0)]) if len(text) else order
            if not len(text) or new[-1] == len(text) - 1:
                return order
            rank[order] = new
            step *= 2

    def _before(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after ``letter`` is put before each pattern."""
        return tuple(self.n_words + np.searchsorted(self.places, letter * self.width + end) for end in (low, high))

    def one_error(self, patterns: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (pattern, word), as places in both lists, that are one edit apart.

        The last ``exact`` letters must agree; the edit lies before them.  A pair may come several times.
        """
        lengths = np.array([len(p) for p in patterns], np.int64)
        letters = _letters(patterns)
        codes = np.searchsorted(self.alphabet, letters)
        known = codes < len(self.alphabet)
        known[known] = self.alphabet[codes[known]] == letters[known]
        codes = np.where(known, codes, len(self.alphabet))  # a letter after all others matches nothing
        last, rest = np.cumsum(lengths) - 1, lengths - exact
        query, low, high = np.arange(len(patterns)), np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n_words)

        def matching(query, low, high):
            some = low < high
            return query[some], low[some], high[some]

        def joined(*states):
            return tuple(np.concatenate(column) for column in zip(*states))

        for step in range(int(exact.max(initial=0))):
            going = exact[query] > step
            low[going], high[going] = self._before(codes[last[query[going]] - step], low[going], high[going])
            query, low, high = matching(query, low, high)

        right = query, low, high  # without an error so far
        none = (np.empty(0, np.int64),) * 3
        wrong, found = none, []  # with one
        step = 0
        while len(right[0]) or len(wrong[0]):
            # A letter that only the word has: the pattern stays where it is.  One that differs: it moves on.
            ended = rest[right[0]] == step
            expected = np.where(ended, -1, codes[np.where(ended, 0, last[right[0]] - exact[right[0]] - step)])
            inserted, replaced = [wrong], [none]
            for letter in range(len(self.alphabet)):
                query, low, high = right[0], *self._before(letter, *right[1:])
                some = low < high
                inserted.append((query[some], low[some], high[some]))
                some &= (expected != letter) & ~ended
                replaced.append((query[some], low[some], high[some]))
            wrong = joined(*inserted)
            done = rest[wrong[0]] == step
            found.append(tuple(c[done] for c in wrong))
            wrong = tuple(c[~done] for c in wrong)
            deleted = tuple(c[~ended] for c in right)

            def onward(query, low, high):
                return matching(query, *self._before(codes[last[query] - exact[query] - step], low, high))

            wrong, right = joined(onward(*wrong), *replaced, deleted), onward(*deleted)
            step += 1
        query, low, high = joined(none, *found)
        # Where a whole word begins: the k-th such rank belongs to the k-th word.
        first, after = np.searchsorted(self.begins, low), np.searchsorted(self.begins, high)
        whole = first < after
        return query[whole], first[whole]
