"""Periodic runs in texts: stretches in which a few words repeat over and over.

A suffix automaton of a text's words holds, as the path from a prefix's state up its suffix links,
all suffixes of that prefix. When a word is appended, that path is recoloured with the word's place,
so each state's colour is where its words ended last. A link-cut tree keeps paths of one colour
together: an access passes few segments, and each tells the distance from the new end back to the
previous one, and how many words both ends have in common. If these reach back at least as far as
the distance, the words repeat directly after each other. Such squares with the same start and
period, found word after word, add up to a run.

Only stretches of a text whose groups of consecutive words all occur twice can hold a run. The rest
of a text never enters an automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

words_of = re.compile(r"[^\x20\x09-\x0D]+").findall
# A run is at least this long, in words and in repeats of its period.
MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"


def suffix_automaton(words: list[str]) -> tuple[list[int], list[int], list[int]]:
    """Of the smallest automaton of all suffixes: each state's link, the length of its longest words,
    and the state of each prefix. State 0 is a stand-in for none, state 1 the start."""
    step, link, length, prefixes = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for word in words:
        state, at = len(step), last
        step.append({})
        length.append(length[last] + 1)
        while at and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if not at:
            link.append(1)
        else:
            next_ = step[at][word]
            if length[next_] == length[at] + 1:
                link.append(next_)
            else:
                copy = len(step)
                link.append(copy)
                step.append(step[next_].copy())
                length.append(length[at] + 1)
                link.append(link[next_])
                link[next_] = copy
                while at and step[at].get(word) == next_:
                    step[at][word] = copy
                    at = link[at]
        last = state
        prefixes.append(state)
    return link, length, prefixes


class ColouredPaths:
    """A link-cut tree over states whose paths to the start are coloured one after another.

    Each segment of one colour is a splay tree ordered by depth, and its root holds the colour. The
    parent of that root is the state above the segment.
    """

    def __init__(self, parents: list[int]):
        self.parent, states = parents, len(parents)
        self.up, self.down, self.colour = [0] * states, [0] * states, [-1] * states

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its segment's tree."""
        parent, up, down = self.parent, self.up, self.down
        top = x
        while (above := parent[top]) and (up[above] == top or down[above] == top):
            top = above
        if top == x:
            return
        self.colour[x] = self.colour[top]
        outside = parent[top]
        while (p := parent[x]) != outside:
            g = parent[p]
            if g != outside:
                # Turn the grandparent first if both steps go the same way, else the parent twice.
                turns = (p, x) if (up[g] == p) == (up[p] == x) else (x, x)
            else:
                turns = (x,)
            for y in turns:
                p = parent[y]
                g = parent[p]
                if up[p] == y:
                    child = up[p] = down[y]
                    down[y] = p
                else:
                    child = down[p] = up[y]
                    up[y] = p
                if child:
                    parent[child] = p
                parent[p], parent[y] = y, g
                if g != outside:
                    if up[g] == p:
                        up[g] = y
                    else:
                        down[g] = y

    def recolour(self, state: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``state`` to the start. Returns its former segments, deepest first:
        the lowest state on the path, and the colour."""
        parent, down, colours, segments = self.parent, self.down, self.colour, []
        below = 0
        while state:
            self._splay(state)
            segments.append((state, colours[state]))
            if down[state]:
                colours[down[state]] = colours[state]
            down[state] = below
            below, state = state, parent[state]
        colours[below] = colour
        return segments


def runs_within(words: list[str], min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of a list of words, by start and period."""
    link, length, prefixes = suffix_automaton(words)
    paths, ends = ColouredPaths(link), {}
    for end, state in enumerate(prefixes):
        for lowest, before in paths.recolour(state, end):
            period = end - before
            if before >= 0 and length[lowest] >= (repeats - 1) * period:
                ends[before - length[lowest] + 1, period] = end
    runs = [(start, end - start + 1, period) for (start, period), end in ends.items()]
    return sorted((r for r in runs if r[1] >= min_words), key=lambda r: (r[0], r[2]))


def repetitive_stretches(words: list[str], min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> list[tuple[int, int]]:
    """First and last place of each stretch that may hold runs.

    A run of ``n`` words repeats all its groups of up to ``n - 2 * period + 1`` consecutive words,
    and that is least where the two bounds on a run's length meet.
    """
    group = min_words * (repeats - 2) // repeats
    if len(words) < min_words:
        return []
    values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    hashes = np.zeros(len(words) - group + 1, np.uint64)
    for k in range(group):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values[k : k + len(hashes)]
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    repeated = np.zeros(len(hashes) + 2, np.int8)
    repeated[order[same] + 1] = repeated[order[same + 1] + 1] = 1
    edges = np.flatnonzero(np.diff(repeated))
    return [(a, b + group - 2) for a, b in edges.reshape(-1, 2).tolist() if b - a + group - 1 >= min_words]


def runs_of(words: list[str], min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a text's words, by start and period."""
    found = []
    for first, last in repetitive_stretches(words, min_words, repeats):
        found += [(first + start, length, period) for start, length, period in runs_within(words[first : last + 1], min_words, repeats)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without the repeats: of each run only the first period stays."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return " ".join([word for word, gone in zip(words, dropped.tolist()) if not gone])


def periodic_runs(text: Column, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> Column:
    """Struct of a text's ``runs`` (word number of the start, length and smallest period, in words)
    and the ``collapsed`` text, whose words have a single space between them."""
    if repeats < MIN_REPEATS or min_words < repeats:
        raise ValueError("a run repeats three times or more")

    @F.pandas_udf(RUNS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            runs, kept = [], []
            for text in texts:
                words = words_of(text)
                found = runs_of(words, min_words, repeats)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                kept.append(collapsed(words, found) if found else " ".join(words))
            yield pd.DataFrame({"runs": runs, "collapsed": kept})

    return find(F.coalesce(text, F.lit("")))


def document_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` by start and period, and the ``collapsed`` text.

    A run is a stretch of at least ``min_words`` words and ``repeats`` times its smallest period that
    no neighbouring word continues; runs may overlap. Words are what ASCII white space separates. Null
    texts, empty ones and those without runs have an empty list. Texts are read whole; an automaton
    takes about half a kilobyte a word, but only for a text's longest repetitive stretch. Repeated
    rows and null ids are rows like others. Only ``doc_id`` and ``text`` are read.
    """
    return docs.select("doc_id", periodic_runs(F.col("text"), min_words, repeats).alias("found")).select("doc_id", "found.runs", "found.collapsed")


def longest_repeating(runs: Column) -> Column:
    """The run with the most repeats; of equals the first, then the one of the smallest period."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run")))
    return F.array_max(ranked)["run"]
