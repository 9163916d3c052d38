"""Acyclic automata that give phrases their counts.

A phrase is a path of word hashes from the root; the arc of its last word bears
the count.  Built from sorted phrases, all that begin alike lie next to each
other, so a state is a range of rows and the states of one depth are found in
one array pass.  States that count the same continuations alike are one state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from clicklake.llm import text_arrays as ta

_BETWEEN = np.uint64(0x9E6C63D0876A9A35)


def paths(phrases: ta.Texts, letters: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every phrase, a row each and 0 where it has ended, and the end byte of every word."""
    words, n = ta.words(phrases, letters), len(phrases.offsets) - 1
    place = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
    labels, ends = np.zeros((n, depth), np.uint64), np.zeros((n, depth), np.int64)
    labels[words.text, place], ends[words.text, place] = words.hashes, words.ends
    return labels, ends


def prefix_ranges(labels: np.ndarray) -> Iterator[np.ndarray]:
    """For every depth, the first rows of the ranges of phrases that agree that far."""
    new = np.zeros(len(labels), bool)
    new[:1] = True
    for k in range(labels.shape[1]):
        new[1:] |= labels[1:, k] != labels[:-1, k]
        yield np.flatnonzero(new)


class CountAutomaton:
    """Counts of distinct phrases, given as sorted ``labels``."""

    def __init__(self, labels: np.ndarray, counts: np.ndarray):
        depth, counts = labels.shape[1], counts.astype(np.int64)
        length = (labels != 0).sum(1)
        ranges = [np.zeros(min(1, len(labels)), np.int64), *prefix_ranges(labels)]
        arcs, targets, outputs = [], [], []
        below = np.zeros(len(ranges[-1]), np.uint64)
        # A state is named by a hash of what it leads to, from the last words up: equal states have one name.
        for k in range(depth, 0, -1):
            rows, parents = ranges[k], ranges[k - 1]
            real = labels[rows, k - 1] != 0
            output = np.where(length[rows] == k, counts[rows], 0)
            step = ta.mixed(ta.mixed(labels[rows, k - 1] + below) + output.astype(np.uint64) * _BETWEEN)
            states = np.add.reduceat(np.where(real, step, np.uint64(0)), np.searchsorted(rows, parents)) if len(rows) else below
            states = ta.mixed(states + np.uint64(k))
            source = states[np.searchsorted(parents, rows, "right") - 1]
            arcs.append(ta.mixed(source + labels[rows, k - 1] * _BETWEEN)[real])
            targets.append(below[real])
            outputs.append(output[real])
            below = states
        self.root = below[0] if len(below) else np.uint64(0)
        self.arcs, first = np.unique(np.concatenate(arcs), return_index=True)
        self.targets, self.outputs = np.concatenate(targets)[first], np.concatenate(outputs)[first]

    def counts(self, labels: np.ndarray) -> np.ndarray:
        """Count of every phrase; 0 for those that the automaton doesn't accept."""
        found = np.zeros(len(labels), np.int64)
        if not len(self.arcs):
            return found
        rows, state = np.arange(len(labels)), np.full(len(labels), self.root)
        for k in range(labels.shape[1]):
            going = labels[rows, k] != 0
            rows, state = rows[going], state[going]
            arc = ta.mixed(state + labels[rows, k] * _BETWEEN)
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[at] == arc
            found[rows[~known]] = 0
            rows, at = rows[known], at[known]
            state = self.targets[at]
            found[rows] = self.outputs[at]
        return found
