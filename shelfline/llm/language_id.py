"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams (one to three characters: a blended
spectrum) that occur in both, each counted once, divided by the geometric mean of the two texts'
own numbers. A few training texts serve as Nystroem landmarks; a kernel ridge regression on them
gives one score per language (that language against the rest). Texts are scored in batches: a
presence matrix times the landmarks' presence matrix gives the kernels, and the kernels times the
regression weights give the scores.

Only the fit is done on a sample, bounded by ``sample_rows`` training texts. Prediction reads
whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents, held_out, stored, values

UNKNOWN = "und"
_GRAM_BITS = 20
_LONGEST_GRAM = 3
_SPACE = 0x20


@dataclass(frozen=True)
class LanguageModel:
    """languages in order; letters: see ``_letters``; column: feature of each hashed n-gram (0: none); landmarks: features
    by landmarks, scaled by the landmarks' norms; weights: landmarks by languages."""

    languages: tuple[str, ...]
    letters: tuple[np.ndarray, np.ndarray]
    column: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter (combining marks stay, all else is a space),
    and whether it is a letter."""
    import unicodedata

    folded, letter = np.full(0x110000, _SPACE, np.uint32), np.zeros(0x110000, bool)
    for code in [*range(0xD800), *range(0xE000, 0x40000)]:
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            folded[code], letter[code] = ord(low) if len(low) == 1 else code, True
        elif code > 0x2FF and unicodedata.category(char)[0] == "M":
            folded[code] = code
    return folded, letter


def _grams(texts: list[str], letters: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hashed id of every n-gram of the texts, and which texts have a letter."""
    folded, letter = letters
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    has_letter = np.zeros(len(texts), bool)
    has_letter[row[letter[codes]]] = True
    chars, rows, ids = folded[codes].astype(np.uint64), [], []
    value = np.zeros(len(chars), np.uint64)
    for n in range(1, _LONGEST_GRAM + 1):
        value = value[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(n)
        hashed = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _GRAM_BITS)
        inside = row[: len(value)] == row[n - 1:]
        rows.append(row[: len(value)][inside])
        ids.append(hashed[inside].astype(np.int64))
    return np.concatenate(rows), np.concatenate(ids), has_letter


def _pieces(texts: Iterable[str | None], chars: int = 100_000, rows: int = 64) -> Iterator[list[str]]:
    """The texts in slices of bounded size; one long text may be a slice of its own. Each text is
    framed by a space, so that beginnings and ends of words count."""
    part, size = [], 0
    for text in texts:
        text = f" {text or ''} "
        if part and (size + len(text) > chars or len(part) == rows):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _cuts(part: list[str], chars: int = 200_000) -> Iterator[list[str]]:
    """A slice of texts as it is, or its one long text in cuts that overlap, so that together they
    have all n-grams of the text."""
    if len(part) > 1 or len(part[0]) <= chars:
        yield part
    else:
        overlap = _LONGEST_GRAM - 1
        for start in range(0, len(part[0]) - overlap, chars):
            yield [part[0][start:start + chars + overlap]]


def fit(labelled: DataFrame, sample_rows: int = 1000, landmarks: int = 96, ridge: float = 0.1) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang) rows.

    At most ``sample_rows`` texts are used, shared evenly among the languages and chosen by a hash
    of doc_id, so that a rerun picks the same. Null or empty texts and null languages are left
    out. Without any labelled row the model has no language and answers ``und``."""
    spark = labelled.sparkSession
    rows = labelled.filter("lang IS NOT NULL AND text != ''").withColumn("pick", F.xxhash64("doc_id"))
    count = rows.select("lang").distinct().count()
    if not count:
        return LanguageModel((), _letters(), np.zeros(1 << _GRAM_BITS, np.int32), np.zeros((0, 0)), np.zeros((0, 0)))
    each = max(1, sample_rows // count)
    rows.select("lang", "pick").createOrReplaceTempView("_language_rows")
    limits = stored(spark.sql(
        "SELECT lang AS l, max(pick) AS top FROM (SELECT lang, pick, row_number() OVER (PARTITION BY lang ORDER BY pick) AS n "
        f"FROM _language_rows) WHERE n <= {each} GROUP BY lang"))
    spark.catalog.dropTempView("_language_rows")
    chosen = rows.join(F.broadcast(limits), (rows.lang == limits.l) & (rows.pick <= limits.top))
    # Rows that share a doc_id share a hash; one of them is enough.
    chosen = chosen.groupBy("lang", "pick").agg(F.min("text").alias("text"))

    letters = _letters()
    shared = spark.sparkContext.broadcast(letters)

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for part in _pieces(values(batch.column("text")), rows=1):
                found = [np.unique(_grams(cut, shared.value)[1]) for cut in _cuts(part)]
                sets.append(np.unique(np.concatenate(found)).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("pick"), pa.array(sets, pa.binary())], ["lang", "pick", "grams"])

    sample = sorted(chosen.select("lang", "pick", "text").mapInArrow(gram_sets, "lang string, pick long, grams binary")
                    .collect(), key=lambda r: (r.lang, r.pick))
    return _solve([r.lang for r in sample], [np.frombuffer(r.grams, np.int32) for r in sample], letters, landmarks, ridge)


def _solve(langs: list[str], grams: list[np.ndarray], letters: tuple[np.ndarray, np.ndarray],
           landmarks: int, ridge: float) -> LanguageModel:
    languages = tuple(sorted(set(langs)))
    # Landmarks are taken from the languages in turn.
    turn, seen = [], dict.fromkeys(languages, 0)
    for i, lang in enumerate(langs):
        turn.append((seen[lang], lang, i))
        seen[lang] += 1
    marks = [i for _, _, i in sorted(turn)[:max(landmarks, len(languages))]]
    known = np.unique(np.concatenate([grams[i] for i in marks]))
    column = np.zeros(1 << _GRAM_BITS, np.int32)
    column[known] = np.arange(1, len(known) + 1)

    def presence(rows: list[int]) -> np.ndarray:
        out = np.zeros((len(rows), len(known) + 1), np.float32)
        for k, i in enumerate(rows):
            out[k, column[grams[i]]] = 1
        return out[:, 1:]

    at = presence(marks)
    at /= np.sqrt(at.sum(axis=1, keepdims=True))
    kernel = []
    for start in range(0, len(grams), 128):
        x = presence(list(range(start, min(start + 128, len(grams)))))
        kernel.append(x @ at.T / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1)))
    # Nystroem: features whose inner products are the kernel seen through the landmarks.
    values, vectors = np.linalg.eigh((at @ at.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = np.concatenate(kernel).astype(np.float64) @ root
    wanted = np.array([[lang == other for other in languages] for lang in langs], float)
    # Every language weighs the same, however many texts it has.
    weight = 1 / (len(languages) * wanted.sum(axis=0))[wanted.argmax(axis=1)][:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + ridge / len(langs) * np.eye(features.shape[1]),
                             features.T @ (wanted * weight))
    # N-grams that no landmark has are feature 0, which counts for nothing.
    return LanguageModel(languages, letters, column, np.pad(at.T, ((1, 0), (0, 0))), (root @ solved).astype(np.float32))


def scores(model: LanguageModel, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
    """Language and score (0 to 1) of each text; ``und`` and 0 for null and texts without a letter."""
    langs: list[str] = []
    best: list[float] = []
    for part in _pieces(texts):
        has_letter = np.zeros(len(part), bool)
        if not model.languages:
            value = np.zeros((len(part), 1))
        else:
            width = model.landmarks.shape[0]
            x = np.zeros((len(part), width), np.float32)
            for cut in _cuts(part):
                rows, ids, found = _grams(cut, model.letters)
                x.ravel()[rows * width + model.column[ids]] = 1
                has_letter |= found
            x[:, 0] = 0
            kernel = x @ model.landmarks / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
            value = kernel @ model.weights
        top = value.argmax(axis=1)
        langs += [model.languages[k] if ok else UNKNOWN for k, ok in zip(top, has_letter)]
        best += np.where(has_letter, np.clip(value.max(axis=1), 0, 1), 0).astype(float).tolist()
    return langs, best


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (lang_pred, score) for a column of texts."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, best = scores(LanguageModel(**shared.value), values(batch))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(best, pa.float64())],
                                             ["lang_pred", "score"])

    return apply(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    split = held_out(F.col("doc_id"), 4, 2)
    model = fit(docs.filter(~split))
    return docs.select("doc_id", split.alias("held_out"), predict(spark, model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def identified(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told, with the predicted one where they have none; texts that are null or
    have no letter go.

    The model is fitted on the documents' own labels, without the held-out quarter."""
    model = fit(docs.select("doc_id", "text", "lang").filter(~held_out(F.col("doc_id"), 4, 2)))
    if not model.languages:  # nothing to learn from, so nothing to reject by but the letters
        return docs.filter(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    # A text without an answer explodes into no row, so that each text is scored once and not again to filter by.
    answer = F.filter(F.array(predict(docs.sparkSession, model, F.col("text"))), lambda a: a["lang_pred"] != UNKNOWN)
    answered = docs.withColumn("_answer", F.explode(answer))
    return answered.withColumn("lang", F.coalesce("lang", "_answer.lang_pred")).drop("_answer")
