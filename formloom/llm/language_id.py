"""Language identification in two steps: the language family, then the language within it.

Languages of one family share many letter sequences, so one flat classifier has to weigh what
separates families against the small differences inside them.  Here a first set of linear
support vector machines chooses the family, and one machine for each pair of languages of that
family votes on the language.  Features are hashed letter sequences of one to four bytes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.linear import byte_ngrams, fit_hinge, labelled_sample, sampled_features, squash, unpacked
from formloom.llm.tables import stored

UNDETERMINED = "und"

# ISO 639 codes by family; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

BITS = 16
SIZES = (1, 2, 3, 4)
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
SPACES = re.compile(rb" {2,}")


def _grams(text: str) -> np.ndarray:
    letters = SPACES.sub(b" ", b" " + text.lower().encode("utf-8", "replace").translate(NOT_LETTERS) + b" ")
    return byte_ngrams(letters, SIZES, BITS)


@dataclass
class LanguageModel:
    """One weight column for each pair of families and for each pair of languages in a family."""

    languages: list[str]
    family_of: dict[str, str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of one text; ``und`` and 0 without letters or languages to choose from."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        margins: dict[tuple[str, str], float] = {}
        if self.pairs:
            counts = np.bincount(_grams(text), minlength=1 << BITS)
            ids = np.flatnonzero(counts)
            values = np.sqrt(counts[ids])
            found = (values / np.sqrt(values @ values)) @ self.weights[ids]
            margins = dict(zip(self.pairs, found.tolist(), strict=True))
        family, first = self._vote(sorted(set(self.family_of.values())), margins, "family:")
        members = [x for x in self.languages if self.family_of[x] == family]
        language, second = self._vote(members, margins, "")
        return language, float(squash(min(first, second)))

    @staticmethod
    def _vote(names: list[str], margins: dict[tuple[str, str], float], prefix: str) -> tuple[str, float]:
        """The name with most won pairs (then the larger sum of margins), and its smallest margin."""
        if len(names) == 1:
            return names[0], 20.0
        own: dict[str, list[float]] = {n: [] for n in names}
        for a, b in combinations(names, 2):
            margin = margins[prefix + a, prefix + b]
            own[a].append(margin)
            own[b].append(-margin)
        best = max(names, key=lambda n: (sum(m > 0 for m in own[n]), sum(own[n])))
        return best, min(own[best])


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    per_language: int = 1500,
    family_of: Mapping[str, str] = FAMILY_OF,
) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language in ``labelled``.

    Rows without text, letters or language teach nothing.  Without any usable row, the model
    predicts ``und`` for every text.
    """
    letters = F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()
    texts = labelled.where(letters).select(F.col(text).alias("text"), F.col(lang).alias("label"), F.xxhash64(text).alias("text_hash"))

    def counted(body: str) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(_grams(body), minlength=1 << BITS)
        return np.flatnonzero(counts), counts[counts > 0]

    chosen = stored(labelled_sample(texts, "label", per_language), "language-sample")
    languages = sorted(r["label"] for r in chosen.select("label").distinct().collect())
    families = {x: family_of.get(x, x) for x in languages}
    pairs = [("family:" + a, "family:" + b) for a, b in combinations(sorted(set(families.values())), 2)]
    pairs += [(a, b) for a, b in combinations(languages, 2) if families[a] == families[b]]
    weights = np.zeros((1 << BITS, len(pairs)), np.float32)
    if not pairs:
        return LanguageModel(languages, families, pairs, weights)
    sides = [
        (k, sign, x)
        for k, pair in enumerate(pairs)
        for sign, side in zip((1, -1), pair, strict=True)
        for x in languages
        if side in (x, "family:" + families[x])
    ]

    def fit(examples: pa.Table) -> pa.Table:
        """Weights of one pair, from the texts of both sides in a fixed order."""
        examples = examples.sort_by([("sign", "descending"), ("label", "ascending"), ("text_hash", "ascending")])
        scaled = []
        for ids, counts in unpacked(examples.column("features")):
            values = np.sqrt(counts)
            scaled.append((ids, values / np.sqrt(values @ values)))
        found = fit_hinge(scaled, examples.column("sign").to_numpy(), 1 << BITS, cost=10)
        return pa.table({"pair": examples.column("pair")[:1], "weights": pa.array([found.astype("<f4").tobytes()], pa.binary())})

    sample = sampled_features(texts.drop("label"), chosen, "label", counted)
    members = labelled.sparkSession.createDataFrame(sides, "pair int, sign int, label string")
    fitted = sample.join(F.broadcast(members), "label").groupBy("pair").applyInArrow(fit, "pair int, weights binary")
    for row in fitted.toLocalIterator():
        weights[:, row["pair"]] = np.frombuffer(row["weights"], "<f4")
    return LanguageModel(languages, families, pairs, weights)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    NULL, empty and letterless texts get ``und`` and score 0.  Existing columns of these two
    names are replaced; all others are kept, and every row stays.
    """

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["lang_pred", "score"],
        )

    guess = docs.withColumn("__language", predict(F.col(text)))
    return guess.withColumns(
        {"lang_pred": F.col("__language.lang_pred"), "score": F.col("__language.score")}
    ).drop("__language")
