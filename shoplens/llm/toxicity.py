"""Toxicity from a learned lexicon, matched with misspellings and read in context.

The lexicon holds words, and beginnings of words, that labelled toxic documents
share and clean ones lack.  It is a trie; Levenshtein automata that allow one
edit in longer words run along it, and both together become one deterministic
automaton, made state by state as texts need it.  Most words leave it after a
few letters.  A matching word counts less if it only stands in quotations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import cut_lineage, map_rows, sample_per_class

WORD = re.compile(r"\w+")
#: Words shorter than this must be spelled exactly.
EDITED_FROM = 5
STEM_LENGTHS = range(4, 8)
#: What a match inside a quotation still counts.
QUOTED = 0.4
#: Quotation marks that open, and those that can close them.
CLOSED_BY = {'"': '"', "“": "”", "„": "“”", "«": "»", "‹": "›", "»": "«", "›": "‹", "”": "”"}
#: Marks that open some quotations and close others; they open only in front of a word.
EITHER = "\"»›”"
MARK = re.compile("[" + "".join(CLOSED_BY) + "]")


def quoted_places(text: str) -> bytearray:
    """For each character of ``text``, 1 if it stands between an opening mark and the one that closes it."""
    inside = bytearray(len(text))
    # Places of the marks that are still open, for each kind of mark.
    opened: dict[str, list[int]] = {mark: [] for mark in CLOSED_BY}
    for found in MARK.finditer(text):
        mark, at = found[0], found.start()
        before, after = text[at - 1 : at], text[at + 1 : at + 2]
        start = max((opened[o][-1] for o in CLOSED_BY if opened[o] and mark in CLOSED_BY[o]), default=None)
        if start is not None and not (mark == '"' and before.isspace() and after.isalnum()):
            inside[start:at] = b"\1" * (at - start)
            for places in opened.values():
                while places and places[-1] >= start:
                    places.pop()
        elif mark not in EITHER or (after and not after.isspace() and not before.isalnum()):
            # A straight mark that opens while another is open shows that the other was never closed.
            if mark == '"':
                opened[mark].clear()
            opened[mark].append(at)
    return inside


class FuzzyLexicon:
    """Terms and their weights.  A term ending in ``*`` stands for all words that begin with it."""

    def __init__(self, weights: dict[str, tuple[float, float]]) -> None:
        """``weights``: for each term, how surely it marks toxic text when spelled exactly and when misspelled."""
        self.weights = weights
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.longest_below = [0]
        for term in weights:
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                self.longest_below[node] = max(self.longest_below[node], len(letters) * (term[-1] != "*"))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.longest_below.append(0)
                node = self.children[node][letter]
            self.longest_below[node] = max(self.longest_below[node], len(letters) * (term[-1] != "*"))
            self.ends[node] = term
        start = self._with_skips({(0, 0)})
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[str, int]] = [{}]
        self.found = [self._accepted(start)]

    def _with_skips(self, places: set[tuple[int, int]]) -> frozenset:
        """Add the places reached by leaving out a letter of a term."""
        skipped = {(n, 1) for node, edits in places if not edits for n in self.children[node].values() if self.longest_below[n] >= EDITED_FROM}
        return frozenset(places | skipped)

    def _accepted(self, state: frozenset) -> tuple[str, int] | None:
        ends = [(edits, self.ends[node]) for node, edits in state if node in self.ends]
        ends = [(e, t) for e, t in ends if not e or (t[-1] != "*" and len(t) >= EDITED_FROM)]
        return min(ends, default=(0, None))[::-1] if ends else None

    def _move(self, number: int, letter: str) -> int:
        """The state after ``letter``; -1 if no term can follow, -2 - n if state n stands for all that follows."""
        places = set()
        for node, edits in self.states[number]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits and self.longest_below[node] >= EDITED_FROM:
                places.add((node, 1))
                places |= {(n, 1) for n in self.children[node].values() if self.longest_below[n] >= EDITED_FROM}
        state = self._with_skips(places)
        if not state:
            new = -1
        elif state in self.numbers:
            new = self.numbers[state]
        else:
            new = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.found.append(self._accepted(state))
        if new >= 0 and any(not edits and self.ends.get(node, " ")[-1] == "*" for node, edits in state):
            new = -2 - new
        self.moves[number][letter] = new
        return new

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` stands for and the number of edits, or None."""
        state = 0
        for letter in word:
            new = self.moves[state].get(letter)
            if new is None:
                new = self._move(state, letter)
            if new < 0:
                if new == -1:
                    return None
                return next((self.ends[n], 0) for n, e in self.states[-2 - new] if not e and self.ends.get(n, " ")[-1] == "*")
            state = new
        return self.found[state]

    def matches(self, text: str | None) -> dict[str, tuple[str, int]]:
        """The matching words of ``text``, in lower case."""
        found = ((word, self.match(word)) for word in set(WORD.findall((text or "").lower())))
        return {word: hit for word, hit in found if hit}

    def score(self, text: str | None) -> float:
        """How likely ``text`` is toxic, from 0 to 1; texts without a match get 0.01."""
        hits = self.matches(text)
        if not hits:
            return 0.01
        lowered = text.lower()
        inside = quoted_places(lowered)
        outside = {place[0] for place in WORD.finditer(lowered) if not inside[place.start()]}
        # A text that is nothing but a quotation reports on nobody and speaks for itself.
        plain = hits.keys() & outside if outside else hits.keys()
        innocent, quoted = 1.0, 0.0
        for word, (term, edits) in hits.items():
            weight = self.weights[term][edits]
            if word in plain:
                innocent *= 1 - weight
            else:
                quoted = max(quoted, QUOTED * weight)
        return max(0.01, 1 - innocent, quoted)


def _terms(text: str) -> Iterator[str]:
    words = set(re.findall(r"[^\W\d_]{3,}", text.lower()))
    yield from words
    yield from {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}


def fit_lexicon(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, least_share: float = 0.02) -> FuzzyLexicon:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    About ``rows_per_class`` rows of either label are drawn by a hash of
    ``doc_id``; so few labels go to where the texts are, which are not moved.  A term must occur in ``least_share`` of the toxic ones (four at
    least) and be fifty times rarer among the clean ones.  The beginning of a
    word is taken instead of the word if it finds clearly more toxic documents.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sample = sample_per_class(usable, "toxic", "doc_id", rows_per_class)
    drawn = cut_lineage(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id"))
    sizes = dict(drawn.groupBy("toxic").count().collect())
    toxic_rows, clean_rows = sizes.get(1, 0), max(1, sizes.get(0, 0))
    least = max(4, least_share * toxic_rows)
    terms = map_rows(drawn.select("text", "toxic"), lambda text, toxic: [(t, toxic) for t in _terms(text)], "term string, toxic int")
    counted = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    telling = counted.where((F.col("bad") >= least) & (F.col("good") / clean_rows * 50 <= F.col("bad") / max(1, toxic_rows)))
    counts = {r.term: (r.bad, r.good) for r in telling.collect()}
    chosen: dict[str, tuple[int, int]] = {}
    for term in sorted(counts, key=lambda t: (-counts[t][0], -len(t), t)):
        stem = term.rstrip("*")
        inside = [counts[t][0] for t in counts if t[-1] != "*" and t.startswith(stem)]
        is_needless = term[-1] == "*" and inside and counts[term][0] < 1.2 * max(inside)
        if not is_needless and not any(stem.startswith(t.rstrip("*")) or t.startswith(stem) for t in chosen if "*" in t + term):
            chosen[term] = counts[term]
    sure = {t: (bad + 2) / (bad + good + 3) for t, (bad, good) in chosen.items()}
    draft = FuzzyLexicon({t: (p, 0.0) for t, p in sure.items()})
    shared = drawn.sparkSession.sparkContext.broadcast(draft)
    edited = map_rows(
        drawn.where("toxic = 0").select("text"),
        lambda text: [(term,) for term in {term for term, edits in shared.value.matches(text).values() if edits}],
        "term string",
    )
    # A misspelling is trusted unless clean documents hold words that look like it.
    innocent = dict(edited.groupBy("term").count().collect())
    return FuzzyLexicon({t: (p, 0.8 / (1 + innocent.get(t, 0))) for t, p in sure.items()})


def score_toxicity(docs: DataFrame, lexicon: FuzzyLexicon) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``predicted`` is 1 from a score of 0.5.  Only the text counts.  Null and
    empty texts get the score of a text without a match; repeated rows get equal
    answers; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def judge(doc_id: int, text: str | None) -> list[tuple]:
        score = shared.value.score(text)
        return [(doc_id, score, int(score >= 0.5))]

    return map_rows(docs.select("doc_id", "text"), judge, "doc_id long, score double, predicted int")
