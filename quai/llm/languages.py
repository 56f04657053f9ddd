"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its
letters by multiplying their vectors, each shifted by its place. Adding up
trigram vectors gives the profile of a text or of all texts of a language, and
the language whose profile has the highest cosine with a text's is predicted.

The cosine needs no vector per text: a profile's product with a text's is the
sum of its products with the text's trigrams, which a small table holds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the vectors.
DIMENSIONS = 2048
#: Letters told apart: the space, a to z, and the other letters in as many classes as are left.
LETTERS = 64
#: Prediction for texts without a letter.
UNDETERMINED = "und"


def letter_vectors() -> np.ndarray:
    """Three vectors per letter: its own, and those shifted for the second and third place."""
    own = np.random.default_rng(2718).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(own, shift, axis=1) for shift in range(3)])


def letter_classes() -> np.ndarray:
    """Class of every code point: 0 for what is no letter."""
    text = [chr(i) for i in range(sys.maxunicode + 1)]
    low = np.array([ord(c.lower()[0]) for c in text], dtype=np.uint32)
    other = 27 + (low.astype(np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(LETTERS - 27)
    classes = np.where((low >= 97) & (low <= 122), low - 96, other)
    classes[[not c.isalpha() for c in text]] = 0
    return classes.astype(np.int64)


_classes: list[np.ndarray] = []


def trigrams(text: str | None) -> np.ndarray:
    """Trigram numbers of a text; runs of other characters count as one space."""
    if not _classes:
        _classes.append(letter_classes())
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4")
    letters = _classes[0][points]
    letters = np.concatenate(([0], letters, [0]))
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def bundled(counts: np.ndarray) -> np.ndarray:
    """Profiles of rows of trigram counts: each row's sum of trigram vectors."""
    first, second, third = letter_vectors().astype(np.float32)
    grid = counts.reshape(-1, LETTERS, LETTERS, LETTERS).astype(np.float32)
    out = np.zeros((len(counts), DIMENSIONS), dtype=np.float64)
    for a in range(LETTERS):
        for b in np.flatnonzero(grid[:, a].any(axis=(0, 2))):
            out += (grid[:, a, b] @ third) * (first[a] * second[b])
    return out


def profiles(docs: DataFrame, lang: str = "lang") -> dict[str, np.ndarray]:
    """One vector per language, learned from all given texts with a language.

    Each text weighs the same, whatever its length. A task adds up its texts, so
    only vectors of fixed length are shuffled, one per task and language.
    """
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                grams = trigrams(text)
                if len(grams):
                    total = sums.setdefault(language, np.zeros(LETTERS**3))
                    np.add.at(total, grams, 1 / len(grams))
        if sums:
            vectors = bundled(np.stack(list(sums.values())))
            yield pd.DataFrame({"lang": list(sums), "vector": list(vectors)})

    learned = (docs.where(F.col(lang).isNotNull()).select("text", F.col(lang).alias("lang"))
               .mapInPandas(learn, "lang string, vector array<double>"))
    sums = (learned.select("lang", F.posexplode("vector").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("vector")))
    return {r["lang"]: np.array([x["value"] for x in r["vector"]]) for r in sums.collect()}


def with_language(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's profile, from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0; so does every text
    if no language is known. Ties go to the language first in order. All other
    columns stay. Only the text is looked at.
    """
    names = sorted(known)
    if not names:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    vectors = np.stack([known[n] / max(np.linalg.norm(known[n]), 1e-12) for n in names])

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = products(vectors)
        for texts in batches:
            rows = []
            for text in texts:
                grams, n = np.unique(trigrams(text), return_counts=True)
                if not len(grams) or not grams.any():
                    rows.append((UNDETERMINED, 0.0))
                    continue
                # Trigram vectors are nearly orthogonal, which gives the profile's length.
                cosines = n @ table[grams] / np.sqrt(DIMENSIONS * float(n @ n))
                best = int(np.argmax(cosines))
                rows.append((names[best], float(min(max(cosines[best], 0.0), 1.0))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.withColumn("_guess", predict("text")).select(
        *(F.col(c) for c in docs.columns if c not in ("lang_pred", "score")), "_guess.lang_pred", "_guess.score")


def products(vectors: np.ndarray) -> np.ndarray:
    """Product of every trigram's vector with each given vector."""
    first, second, third = letter_vectors().astype(np.float32)
    out = np.empty((LETTERS, LETTERS, LETTERS, len(vectors)), dtype=np.float32)
    for a in range(LETTERS):
        for i, vector in enumerate(vectors.astype(np.float32)):
            out[a, :, :, i] = (second * (first[a] * vector)) @ third.T
    return out.reshape(-1, len(vectors))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of the ids, by their CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
