"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector is the
product of its letters' vectors, each permuted by its place; a text is the sum
of its n-gram vectors.  A language's prototype is the sum of its training
texts, and a text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 512
# At most about this many labelled texts are used for the prototypes, chosen by hashed id.
TRAINING_ROWS = 20_000
UNDETERMINED = "und"

# Characters handled at once, and distinct n-grams of the texts that share a product.
_SLICE = 1 << 16
_GROUP = 1 << 15
_CODE_BITS = 21
_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """Random signs for each code point, the same in every process."""
    words = codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            words = (words + np.uint64(0x632BE59BD9B4E019)) * np.uint64(multiplier)
            words ^= words >> np.uint64(31)
    bits = np.unpackbits(words.view(np.uint8).reshape(len(codes), -1), axis=1)
    return (bits.astype(np.int8) << 1) - 1


def ngram_counts(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Coded three-letter sequences of a text and their counts, slice by slice.

    Anything between two words counts as one blank, also before and after the text.
    """
    for start in range(0, len(text), _SLICE):
        raw = text[start:start + _SLICE].lower().encode("utf-32-le", "replace")
        codes = np.frombuffer(raw, dtype=np.uint32).astype(np.int64)
        codes = np.concatenate([[0], np.where(_is_letter()[codes], codes, 0), [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        if len(codes) > 2:
            yield np.unique(codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:], return_counts=True)


def bundle(texts: list[str | None]) -> np.ndarray:
    """One vector per text: the sum of its n-gram vectors; zeros without letters."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    waiting, size = [], 0
    for row, text in enumerate(texts):
        for grams, counts in ngram_counts(text or ""):
            waiting.append((row, grams, counts))
            size += len(grams)
            if size >= _GROUP:
                _add_products(out, waiting)
                waiting, size = [], 0
    _add_products(out, waiting)
    return out


def _add_products(out: np.ndarray, parts: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    if not parts:
        return
    grams, place = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
    mask = (1 << _CODE_BITS) - 1
    letters, spots = np.unique(np.stack([grams >> 2 * _CODE_BITS, grams >> _CODE_BITS & mask, grams & mask]),
                               return_inverse=True)
    spots = spots.reshape(3, -1)
    signs = letter_vectors(letters)
    vectors = np.roll(signs, 2, axis=1)[spots[0]] * np.roll(signs, 1, axis=1)[spots[1]] * signs[spots[2]]
    counts = np.zeros((len(parts), len(grams)), dtype=np.float32)
    counts[np.repeat(np.arange(len(parts)), [len(p[1]) for p in parts]), place] = np.concatenate([p[2] for p in parts])
    np.add.at(out, [p[0] for p in parts], counts @ vectors.astype(np.float32))


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def train_prototypes(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Prototype vector per language from ``doc_id``, ``text`` and ``lang``.

    Rows with a null ``lang`` or ``text`` are left out.  About ``max_rows``
    texts are used.  Each text counts alike, however long it is.  The driver
    receives one vector per language.
    """
    known = labelled.filter("lang is not null and text is not null")
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            units = _unit(bundle(batch["text"].tolist()))
            for lang, rows in batch.groupby("lang").indices.items():
                totals[lang] = totals.get(lang, 0) + units[rows].sum(axis=0, dtype=np.float64)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "total": list(totals.values())})

    parts = known.select("lang", "text").mapInPandas(sums, "lang string, total array<double>")
    totals = (
        parts.select("lang", F.posexplode("total").alias("place", "value"))
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))),
                                         lambda x: x["value"]).alias("total"))
    )
    return {row["lang"]: np.array(row["total"]) for row in totals.orderBy("lang").collect()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (cosine, 0 to 1), replacing columns of these names.

    A null text, a text without letters and an empty set of prototypes give
    ``und`` and 0.  Ties go to the first language in code point order.  Texts
    are read in pieces of 65,536 characters, each as if blanks stood around it.
    """
    names = sorted(prototypes)
    matrix = _unit(np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS))
    kept = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])

    def predict(texts: pd.Series) -> pd.DataFrame:
        vectors = _unit(bundle(texts.tolist()))
        known = vectors.any(axis=1) & bool(names)
        cosines = vectors @ matrix.T if names else np.zeros((len(vectors), 1))
        best = cosines.argmax(axis=1)
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array([*names, UNDETERMINED], dtype=object)[best], UNDETERMINED),
            "lang_score": np.where(known, cosines.max(axis=1), 0).clip(0, 1).astype(float),
        })

    predicted = F.pandas_udf(predict, T.StructType(schema.fields[-2:]))
    return kept.withColumn("_found", predicted("text")).select(
        *[kept[c] for c in kept.columns], "_found.lang_pred", "_found.lang_score")
