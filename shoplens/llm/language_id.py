"""Language identification in two steps: first the family, then the language in it.

Closely related languages differ in details that a single classifier over all
languages weighs too little.  So one group of linear support vector machines
separates language families, and for each family another group separates its
languages, one machine for every pair.  Texts are described by hashed runs of
one to three letters.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import map_rows, sample_per_class

#: Languages that a corpus may name, by family; any other language is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
}
FEATURES = 4096
UNKNOWN = "und"


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members.split()), language)


def letter_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed letter runs, of unit length; case and other signs do not count."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = (points >= 0xC0) | ((points >= 0x61) & (points <= 0x7A))
    letters = np.where(is_letter, points, 0)
    letters = np.concatenate([[0], letters[is_letter | np.concatenate([[True], is_letter[:-1]])], [0]]).astype(np.uint32)
    code, counts = np.zeros(len(letters), np.uint32), np.zeros(FEATURES)
    for length in range(3):
        code = code[: len(letters) - length] * np.uint32(0x01000193) + letters[length:] + np.uint32(length)
        counts += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum())


@dataclass
class PairwiseMachines:
    """One linear support vector machine for each pair of classes, and a vote over them."""

    classes: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> PairwiseMachines:
        """Minimize the squared hinge loss by accelerated gradient steps."""
        classes = sorted(set(labels))
        weights, offsets = [], []
        for first, second in combinations(classes, 2):
            chosen = (labels == first) | (labels == second)
            x = np.concatenate([rows[chosen], np.ones((chosen.sum(), 1), np.float32)], axis=1)
            y = np.where(labels[chosen] == first, 1, -1).astype(np.float32)
            share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
            w = ahead = np.zeros(x.shape[1], np.float32)
            for k in range(steps):
                slack = np.maximum(0, 1 - y * (x @ ahead))
                new = ahead - 0.2 * (penalty * ahead - 2 * x.T @ (share * y * slack))
                ahead, w = new + np.float32(k / (k + 3)) * (new - w), new
            weights.append(w[:-1])
            offsets.append(w[-1])
        return cls(classes, np.array(weights).reshape(-1, rows.shape[1]), np.array(offsets))

    def choose(self, row: np.ndarray) -> tuple[str, float]:
        """The class with the most votes, ties by margin, and the certainty of its closest vote (0.5 to 1 if it won all)."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights @ row + self.offsets
        votes = dict.fromkeys(self.classes, (0, 0.0))
        certainty = dict.fromkeys(self.classes, 1.0)
        for (first, second), margin in zip(combinations(self.classes, 2), margins):
            for name, m in ((first, margin), (second, -margin)):
                votes[name] = (votes[name][0] + (m > 0), votes[name][1] + m)
                certainty[name] = min(certainty[name], 1 / (1 + np.exp(-4 * m)))
        best = max(self.classes, key=lambda name: votes[name])
        return best, float(certainty[best])


@dataclass
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    families: PairwiseMachines | None
    languages: dict[str, PairwiseMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is (0 to 1); ``und`` and 0 without a letter or a model."""
        if self.families is None or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        row = letter_features(text)
        family, sure = self.families.choose(row)
        language, sure_within = self.languages[family].choose(row)
        return language, sure * sure_within


def fit_languages(labelled: DataFrame, sample_rows: int = 2400) -> LanguageModel:
    """Learn from ``doc_id, text, lang``.

    The model sees about ``sample_rows`` rows, the same number of each language
    where there are enough, drawn by a hash of ``doc_id``.  Rows without a text
    or a language are left out.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    kinds = max(1, usable.select("lang").distinct().count())
    drawn = sample_per_class(usable, "lang", "doc_id", max(1, sample_rows // kinds))

    def describe(language: str, text: str) -> list[tuple]:
        return [(language, letter_features(text).astype(np.float32).tobytes())] if any(map(str.isalpha, text)) else []

    found = sorted(map_rows(drawn.select("lang", "text"), describe, "lang string, features binary").collect())
    if not found:
        return LanguageModel(None, {})
    rows = np.stack([np.frombuffer(r.features, np.float32) for r in found])
    languages = np.array([r.lang for r in found], object)
    families = np.array([family_of(x) for x in languages], object)
    within = {f: PairwiseMachines.fit(rows[families == f], languages[families == f]) for f in sorted(set(families))}
    return LanguageModel(PairwiseMachines.fit(rows, families), within)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    Only the text counts.  A text that is null or has no letter gets ``und`` and
    score 0; repeated rows get the same answer; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(
        docs.select("doc_id", "text"),
        lambda i, text: [(i, *shared.value.predict(text))],
        "doc_id long, lang_pred string, score double",
    )


def held_out(row_id: str, folds: int, fold: int):
    """Whether a row is kept from learning: by the CRC-32 of its id written out."""
    return F.coalesce(F.crc32(F.col(row_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
