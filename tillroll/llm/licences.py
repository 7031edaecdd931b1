"""Licence notices in texts, found with a suffix automaton of their words.

The automaton holds every run of words of every notice. A text streams
through it word by word; at each word the automaton knows the longest run
that ends there and occurs in some notice (the matching statistics). Long
runs that follow each other in the text and in a notice are chained, and the
chain covers a part of the notice. Short notices must stand in the text whole.
Licences borrow each other's words, so where several notices match a passage,
the one that explains most of it is kept.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import plain_words

#: Words that a run needs to count for a notice.
LONG_RUN = 4

#: Notices of fewer words must match whole.
SHORT_NOTICE = 12

#: Words of the text that may lie between two runs of a chain.
LARGEST_GAP = 25


@dataclass
class _State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)  # (notice, place after the run's last word)
    phrases: list[tuple[int, str, bool]] = field(default_factory=list)  # (words, label, notice?) of whole phrases and short notices that end here


class NoticeAutomaton:
    """Generalised suffix automaton of notices and phrases over word numbers from 1; 0 is any other word."""

    def __init__(self, notices: dict[str, str | list[str]], phrases: dict[str, str]):
        forms = [(label, plain_words(text)) for label, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        long = [(label, words) for label, words in forms if len(words) >= SHORT_NOTICE]
        whole = [(words, label, True) for label, words in forms if len(words) < SHORT_NOTICE]
        whole += [(plain_words(phrase), label, False) for phrase, label in phrases.items()]
        self.labels = [label for label, _ in long]
        self.sizes = [len(words) for _, words in long]
        self.shortest = min([LONG_RUN, *(len(words) for words, _, _ in whole)])
        self.words: dict[bytes, int] = {}
        self.states = [_State(0)]
        for notice, words in enumerate([*(words for _, words in long), *(words for words, _, _ in whole)]):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, self.words.setdefault(word, len(self.words) + 1))
                if notice < len(self.labels):
                    self.states[last].ends.add((notice, place + 1))
        for words, label, is_notice in whole:
            state = 0
            for word in words:
                state = self.states[state].next[self.words[word]]
            self.states[state].phrases.append((len(words), label, is_notice))
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(by_length):
            self.states[self.states[s].link].ends |= self.states[s].ends
        for s in by_length:
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _extend(self, last: int, word: int) -> int:
        """The state of the run at ``last`` with one more word."""
        states = self.states
        known = states[last].next.get(word)
        if known is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, known, word)
        new = len(states)
        states.append(_State(states[last].length + 1))
        while last != -1 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last == -1:
            states[new].link = 0
        else:
            known = states[last].next[word]
            states[new].link = known if states[known].length == states[last].length + 1 else self._split(last, known, word)
        return new

    def _split(self, last: int, known: int, word: int) -> int:
        states = self.states
        copy = len(states)
        states.append(_State(states[last].length + 1, states[known].link, dict(states[known].next)))
        states[known].link = copy
        while last != -1 and states[last].next.get(word) == known:
            states[last].next[word] = copy
            last = states[last].link
        return copy

    def runs(self, words: list[bytes]):
        """Yield (place after the word, length of the longest known run, its state) for words that may end a run."""
        numbers = np.fromiter(map(self.words.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(numbers != 0, prepend=False, append=False))
        starts, stops = edges[::2], edges[1::2]
        enough = stops - starts >= self.shortest
        states = self.states
        for start, stop in zip(starts[enough].tolist(), stops[enough].tolist()):
            state = length = 0
            for place, word in enumerate(numbers[start:stop].tolist(), start + 1):
                while state and word not in states[state].next:
                    state = states[state].link
                    length = states[state].length
                if word in states[state].next:
                    state = states[state].next[word]
                    length += 1
                yield place, length, state

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        """Phrases and chains of long runs in a text."""
        mentions, spans, chains = [], [], []
        open_chains: dict[int, dict] = {}
        ended = None

        def chain(place: int, length: int, state: int) -> None:
            """Let a run that no longer grows continue or open a chain of each notice that has it."""
            ends = defaultdict(list)
            for notice, end in self.states[state].ends:
                if length >= LONG_RUN:
                    ends[notice].append(end)
            for notice, places in ends.items():
                now = open_chains.get(notice)
                later = [e for e in places if now and e > now["notice_end"]]
                if later and place - length - now["end"] <= LARGEST_GAP:
                    end = min(later)
                    now["covered"] += min(length, end - now["notice_end"], place - now["end"])
                    now["end"], now["notice_end"] = place, end
                else:
                    open_chains[notice] = {"notice": notice, "start": place - length, "end": place, "notice_end": min(places), "covered": length}
                    chains.append(open_chains[notice])

        for place, length, state in self.runs(words):
            if ended and (place != ended[0] + 1 or length != ended[1] + 1):
                chain(*ended)
            ended = (place, length, state)
            for n, label, is_notice in self.states[state].phrases:
                if n <= length and is_notice:
                    spans.append({"label": label, "start": place - n, "end": place, "coverage": 1.0, "covered": n})
                elif n <= length:
                    mentions.append({"label": label, "start": place - n, "n_words": n})
        if ended:
            chain(*ended)
        spans += [{"label": self.labels[c["notice"]], "start": c["start"], "end": c["end"], "coverage": c["covered"] / self.sizes[c["notice"]], "covered": c["covered"]} for c in chains]
        return mentions, spans


def best_notices(spans: list[dict], least_coverage: float) -> list[dict]:
    """Of spans that overlap, the one that covers the most words, then the most of its notice; in order of the text."""
    kept: list[dict] = []  # apart from each other and so in one order by start and by end
    for span in sorted((s for s in spans if s["coverage"] >= least_coverage), key=lambda s: (-s["covered"], -s["coverage"], s["start"], s["label"])):
        at = bisect_left(kept, span["end"], key=lambda s: s["start"])
        if at == 0 or kept[at - 1]["end"] <= span["start"]:
            kept.insert(at, span)
    return [{name: s[name] for name in ("label", "start", "end", "coverage")} for s in kept]


def scan_licences(docs: DataFrame, notices: dict[str, str | list[str]], phrases: dict[str, str], least_coverage: float = 0.6) -> DataFrame:
    """Licence notices and phrases in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Both
    dictionaries are carried by the job, so they should hold notices, not a
    corpus. Returns one row per document: ``doc_id``, ``n_words``,
    ``mentions`` (each place of each phrase: label, first word, length) and
    ``notices`` (stretches of the text that cover at least ``least_coverage``
    of a notice: label, first word, word after the last, coverage; no two
    overlap). A notice may have several forms. Words count from 0. Null and empty texts have neither.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(NoticeAutomaton(notices, phrases))
    mention = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("n_words", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))

    def scan(batches):
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                words = plain_words(text)
                mentions, spans = automaton.value.scan(words)
                found.append((len(words), mentions, best_notices(spans, least_coverage)))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), mention, span))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "mentions", "notices"])

    schema = (
        "doc_id long, n_words long, mentions array<struct<label:string, start:long, n_words:long>>, "
        "notices array<struct<label:string, start:long, end:long, coverage:double>>"
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
