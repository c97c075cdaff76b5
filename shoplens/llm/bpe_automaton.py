"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton starts with one state that every base symbol leads back to.  The
merges are compiled into it one after the other, in order of priority.  The
gadget for the merge of ``u`` and ``v`` into ``w``

- gives ``w`` a state with the arcs that the state of ``v`` has at that moment,
- takes the arc ``v`` from the state of ``u``, since ``u v`` is now written ``w``,
- lets an arc ``w`` leave every state that an arc ``u`` leaves.

A path then spells a text in exactly the way that applying the merges in order
would cut it (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024).  Written out, the arcs would number the square of the
vocabulary.  The tables therefore hold what each gadget changed, and when:
whether a state has an arc follows from the state it was copied from and from
the token whose arc the new one went along with.

Words are encoded by transitions through these tables and kept in a bounded
cache; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata

import regex
from pyspark.sql import DataFrame

from shoplens.llm.rows import map_rows

CACHED_WORDS = 300_000
CACHED_ARCS = 300_000


def byte_symbols() -> list[str]:
    """One printable character for each byte: itself if printable, else the next one from 256 on."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(spare)) for b in range(256)]


class MergeAutomaton:
    """The automaton of a merge list, with labels for decoding."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str) -> None:
        self.label = {i: t for t, i in vocabulary.items()}
        self.ids, self.word_end = vocabulary, word_end
        self.length = {i: len(t.removesuffix(word_end)) for t, i in vocabulary.items()}
        # Tokens by their symbols; -1 marks what only begins a token.
        self.steps = {t[:n]: -1 for t, i in vocabulary.items() for n in range(1, self.length[i] + 1)}
        self.steps |= {t: i for t, i in vocabulary.items() if not t.endswith(word_end)}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.made = dict.fromkeys(vocabulary.values(), -1)
        self.copied_from: dict[int, int] = {}
        self.goes_with: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for moment, (left, right) in enumerate(merges):
            self._add_gadget(moment, vocabulary[left], vocabulary[right], vocabulary[left + right])

    def _add_gadget(self, moment: int, u: int, v: int, w: int) -> None:
        self.cut.setdefault((u, v), moment)
        if self.made[w] < 0:
            self.made[w], self.copied_from[w], self.goes_with[w] = moment, v, u

    def has_arc(self, state: int, token: int) -> bool:
        """Whether the state reached by the token ``state`` has an arc ``token``."""
        moment = len(self.cut) + 1
        while True:
            if self.cut.get((state, token), moment) < moment:
                return False
            if self.made[state] > self.made[token]:
                state, moment = self.copied_from[state], self.made[state]
            elif self.made[token] >= 0:
                token, moment = self.goes_with[token], self.made[token] + 1
            else:
                return True

    def encode(self, symbols: str) -> list[int]:
        """The tokens of one word, given as byte symbols without the word end.

        Each step takes the longest token that an arc allows.  A dead end is left
        for the next shorter token and not entered again: every prefix has one
        path only, so a place is always reached in the same state.
        """
        step, arcs, length, size = self.steps.get, self.arcs, self.length, len(symbols)
        path: list[int] = []
        choices: list[list[int]] = []
        start, dead = 0, set()
        while start < size:
            if len(choices) == len(path):
                found = []
                for end in range(start + 1, size):
                    token = step(symbols[start:end])
                    if token is None:
                        break
                    if token >= 0:
                        found.append(token)
                else:
                    token = self.ids.get(symbols[start:] + self.word_end)
                    if token is not None:
                        found.append(token)
                choices.append(found)
            left = choices[-1]
            while left:
                token = left.pop()
                end = start + length[token]
                if end in dead:
                    continue
                if path:
                    arc = (path[-1], token)
                    allowed = arcs.get(arc)
                    if allowed is None:
                        if len(arcs) >= CACHED_ARCS:
                            arcs.clear()
                        allowed = arcs[arc] = self.has_arc(*arc)
                    if not allowed:
                        continue
                path.append(token)
                start = end
                break
            else:
                dead.add(start)
                choices.pop()
                start -= length[path.pop()]
        return path


class WordTokenizer:
    """Encodes and decodes texts with a lower-casing BPE vocabulary that marks word ends.

    Texts are split at special tokens, brought to composed lower-case form and
    cut into words; white space is dropped.
    """

    def __init__(self, description: dict) -> None:
        model = description["model"]
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.automaton = MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.label = self.automaton.label | {i: t for t, i in self.special.items()}
        self.number = {i: str(i) for i in self.label}
        self.symbols = byte_symbols()
        split = next(p["pattern"]["Regex"] for p in description["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = split.replace(r"\s", r"\p{White_Space}")
        self.special_pattern = "(" + "|".join(map(regex.escape, self.special)) + ")"
        self.known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def _word(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        ids = tuple(self.automaton.encode("".join([self.symbols[b] for b in word.encode()])))
        self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of ``text``; none for null or white space."""
        ids: list[int] = []
        known = self.known.get
        for piece in regex.split(self.special_pattern, text or ""):
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            # Each letter is lowered by itself: a capital sigma gives the same letter everywhere.
            lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            for word in regex.findall(self.word_pattern, lowered):
                ids += known(word) or self._word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, joined by spaces; special tokens included."""
        return " ".join([self.label[i] for i in ids])


def encode_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """``doc_id, ids`` (array of int) of every row of ``docs`` (``doc_id, text``); null text: no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_rows(docs.select("doc_id", "text"), lambda i, text: [(i, shared.value.encode(text))], "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """``doc_id, text`` of every row of ``encoded`` (``doc_id, ids``); null ids: empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    return map_rows(encoded.select("doc_id", "ids"), lambda i, ids: [(i, shared.value.decode(ids or []))], "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Encode and decode every document and return digests of both results.

    ``docs`` holds ``doc_id, text``; other columns are ignored.  Returns one row
    per row of ``docs``: ``doc_id, n_tokens, ids_sha256`` (of the decimal ids,
    joined by spaces) and ``decoded_sha256`` (of the decoded text in UTF-8).  A
    null text counts as empty; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digest(doc_id: int, text: str | None) -> list[tuple]:
        coder = shared.value
        ids = coder.encode(text)
        written = " ".join([coder.number[i] for i in ids])
        return [(doc_id, len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest())]

    return map_rows(docs.select("doc_id", "text"), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
