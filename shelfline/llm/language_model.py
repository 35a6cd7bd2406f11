"""Scoring texts with a bigram language model kept in Elias-Fano tries.

The model is counted from all training texts and is as large as they are, so it is never in one
place: contexts (words, by hash) are dealt out over many tries. A trie has two levels. The first holds
the contexts, with ascending pointers to where their successors begin in the second; there,
successors are numbered relative to their context, and each has a discounted probability,
quantised to 16 bits. A few frequent contexts that make up a large part of all words are dealt out by
successor too. Every bundle knows their counts and numbers of successors, so that scores don't depend on
how contexts are dealt out.

Documents are scored in bundles. A bundle asks each trie once for each distinct pair of words it has,
and gets the quantised probability, and the context's count and number of successors back. The
probability of a word w after v is

    (N * P(v, w) + (DISCOUNT * successors(v) + PRIOR) * P(w)) / (count(v) + PRIOR)

which adds up to one over all words, unseen ones included. P(w) is the unigram estimate
(count(w) + 0.5) / (N + 0.5 * (V + 1)).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import documents, held_out, stored
from shelfline.llm.elias_fano import Ascending

DISCOUNT = 0.75
PRIOR = 20.0
BUNDLE_BYTES = 8_000_000
_START, _END = np.uint64(1), np.uint64(2)  # stand for the beginning and the end of a text


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case, and of the end."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    out = np.empty(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    out[-1] = _END
    return out


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` for every distinct token of the column ``text``: how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.append(token_hashes(text))
                size += len(held[-1])
                if size > 3_000_000:
                    yield merged()
                    held, size = [], 0
        if size:
            yield merged()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD1342543DE82EF95)
    return x ^ (x >> np.uint64(29))


def _in_context(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of tokens of each text, all tokens, and the one before each."""
    tokens = [token_hashes(t) for t in texts]
    sizes, token = np.array([len(t) for t in tokens]), np.concatenate(tokens)
    context = np.empty_like(token)
    context[1:] = token[:-1]
    context[np.cumsum(sizes) - sizes] = _START
    return sizes, token, context


class _Bundle:
    """The distinct pairs of words of some texts, in the order in which the tries are asked."""

    def __init__(self, texts: list[str | None], train: list[bool], bits: int, frequent: np.ndarray):
        self.sizes, self.token, context = _in_context(texts)
        after = self.token & np.uint64(0xFFFFFFFF)
        spread = np.where(np.isin(context, frequent), context + after * np.uint64(0x9E3779B97F4A7C15), context)
        part = _mix(spread) >> np.uint64(64 - bits)
        order = np.lexsort((after, context, part))
        context, after, part = context[order], after[order], part[order]
        fresh = np.append(True, (context[1:] != context[:-1]) | (part[1:] != part[:-1]))
        new = fresh | np.append(True, after[1:] != after[:-1])
        self.pair = np.empty(len(order), np.int64)  # of each token
        self.pair[order] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        self.after = after[starts].astype(np.uint32)
        self.count = np.add.reduceat(np.repeat(np.array(train, np.int64), self.sizes)[order], starts)
        first = np.flatnonzero(fresh[starts])  # the first pair of each context
        self.context, self.fan = context[starts][first], np.diff(np.append(first, len(starts)))
        self.of_pair = np.repeat(np.arange(len(first)), self.fan)
        part = part[starts][first].astype(np.int64)
        self.cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        self.parts = part[self.cuts]

    def questions(self) -> dict[str, pa.Array]:
        ends, pairs = np.append(self.cuts[1:], len(self.fan)), np.append(0, np.cumsum(self.fan))
        by_context = lambda a: pa.array([a[i:j].tobytes() for i, j in zip(self.cuts, ends)], pa.binary())
        by_pair = lambda a: pa.array([a[pairs[i]:pairs[j]].tobytes() for i, j in zip(self.cuts, ends)], pa.binary())
        return {"part": pa.array(self.parts), "contexts": by_context(self.context), "fans": by_context(self.fan.astype(np.uint32)),
                "afters": by_pair(self.after), "counts": by_pair(self.count.astype(np.uint32))}


class Trie:
    """Counts of word pairs as two levels of Elias-Fano sequences with quantised probabilities."""

    def __init__(self, context: np.ndarray, after: np.ndarray, count: np.ndarray, total: int):
        """Pairs may repeat; their counts are added up. total: tokens of the training texts."""
        context, after, count = context[count > 0], after[count > 0], count[count > 0]
        known, rank = np.unique(context, return_inverse=True)
        pairs, inverse = np.unique((rank.astype(np.uint64) << np.uint64(32)) | after, return_inverse=True)
        count = np.bincount(inverse, weights=count, minlength=len(pairs))
        ranks = (pairs >> np.uint64(32)).astype(np.int64)
        self.contexts = Ascending(known)
        self.pointers = Ascending(np.searchsorted(ranks, np.arange(len(known) + 1)))
        self.sums = Ascending(np.append(0, np.cumsum(np.bincount(ranks, weights=count, minlength=len(known)))))
        self.successors = Ascending(pairs)
        self.step = np.log10((total + 1) / (1 - DISCOUNT)) / 65534
        self.codes = (1 + np.rint(-np.log10((count - DISCOUNT) / max(1, total)) / self.step)).astype(np.uint16)

    def look_up(self, context: np.ndarray, fan: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count and number of successors of each context, and the code of each pair; 0: unseen."""
        at = self.contexts.find(context)
        seen = np.flatnonzero(at >= 0)
        sums, kinds = np.zeros(len(context), np.uint32), np.zeros(len(context), np.uint32)
        sums[seen] = self.sums[at[seen] + 1] - self.sums[at[seen]]
        kinds[seen] = self.pointers[at[seen] + 1] - self.pointers[at[seen]]
        parent = np.repeat(at, fan)
        open_ = np.flatnonzero(parent >= 0)
        pair = self.successors.find((parent[open_].astype(np.uint64) << np.uint64(32)) | after[open_])
        codes = np.zeros(len(after), np.uint16)
        codes[open_[pair >= 0]] = self.codes[pair[pair >= 0]]
        return sums, kinds, codes


def successors(texts: DataFrame, contexts: np.ndarray, bits: int) -> np.ndarray:
    """How many distinct words follow each of a few sorted contexts in the column ``text``. Pairs are
    compared in ``1 << bits`` parts."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def distinct() -> pa.RecordBatch:
            pair = np.unique(np.concatenate(held))
            after = pair.astype(np.uint32)
            part = (after >> np.uint32(32 - bits)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            at, after, part = (pair >> np.uint64(32)).astype(np.uint32)[order], after[order], part[order]
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            ends = np.append(cuts[1:], len(part))
            cut = lambda a: pa.array([a[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(part[cuts]), cut(at), cut(after)], ["part", "ats", "afters"])

        for batch in batches:
            if not len(batch):
                continue
            _, token, context = _in_context(batch.column("text").to_pylist())
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[at] == context
            held.append((at[known].astype(np.uint64) << np.uint64(32)) | (token[known] & np.uint64(0xFFFFFFFF)))
            size += len(held[-1])
            if size > 3_000_000:
                yield distinct()
                held, size = [], 0
        if size:
            yield distinct()

    def count(key: tuple, table: pa.Table) -> pa.Table:
        at, after = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32).astype(np.uint64) for c in ("ats", "afters"))
        at, n = np.unique(np.unique((at << np.uint64(32)) | after) >> np.uint64(32), return_counts=True)
        return pa.table({"at": at.astype(np.int64), "n": n})

    counts = (texts.select("text").mapInArrow(pairs, "part long, ats binary, afters binary")
              .groupBy("part").applyInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")))
    out = np.zeros(len(contexts), np.int64)
    for r in counts.collect():
        out[r.at] = r.n
    return out


def scored(docs: DataFrame) -> DataFrame:
    """Every row's doc_id and held_out with n_tokens, n_known, train_tokens, base_score (unigrams) and score.

    ``docs`` has doc_id, text and held_out; the model is counted from the rows that are not held out.
    Null text is empty and has one token, its end."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", "held_out")
    words = stored(word_counts(texts.filter("NOT held_out")))
    total, kinds, ends = words.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == int(_END), F.col("n")))).first()
    total, ends = total or 0, ends or 0
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundles = max(2 * partitions, size // BUNDLE_BYTES)
    bits = bundles.bit_length()
    # Words above a share of the training tokens: at most 8 << bits of them, a few for each trie.
    share = total / (8 << bits)
    often = np.array([(r.word, r.n) for r in words.filter(F.col("n") > share).collect()] + [(int(_START), ends)], np.int64)
    often = often[np.argsort(often[:, 0].view(np.uint64))]
    frequent = often[:, 0].copy().view(np.uint64)
    shared = spark.sparkContext.broadcast((frequent, often[:, 1].copy(), successors(texts.filter("NOT held_out"), frequent, bits)))
    scale = total + 0.5 * (kinds + 1)

    bundled = texts.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)))

    def read(table: pa.Table) -> _Bundle:
        train = [not h for h in table.column("held_out").to_pylist()]
        return _Bundle(table.column("text").to_pylist(), train, bits, shared.value[0])

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        out = read(table).questions()
        return pa.table({"bundle": pa.array([key[0].as_py()] * len(out["part"]), pa.int64()), **out})

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.frombuffer(b, kind) for b in table.column(name).to_pylist()]
        contexts, fans, afters = column("contexts", np.uint64), column("fans", np.uint32), column("afters", np.uint32)
        trie = Trie(np.repeat(np.concatenate(contexts), np.concatenate(fans)), np.concatenate(afters),
                    np.concatenate(column("counts", np.uint32)), total)
        found = [[a.tobytes() for a in trie.look_up(*row)] for row in zip(contexts, fans, afters)]
        return pa.table({"bundle": table.column("bundle"), "part": table.column("part"),
                         **{name: pa.array(c, pa.binary()) for name, c in zip(("sums", "kinds", "codes"), zip(*found))}})

    step = np.log10((total + 1) / (1 - DISCOUNT)) / 65534

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        bundle, answers = read(table), answers.sort_by("part")
        column = lambda name, kind: np.frombuffer(b"".join(answers.column(name).to_pylist()), kind)
        known, at = np.unique(bundle.context, return_inverse=True)
        sums, kinds = np.zeros(len(known)), np.zeros(len(known))
        sums[at], kinds[at] = column("sums", np.uint32), column("kinds", np.uint32)
        # Tries hold only parts of the frequent contexts.
        frequent, counts, fans = shared.value
        place = np.minimum(np.searchsorted(frequent, known), len(frequent) - 1)
        often = frequent[place] == known
        sums[often], kinds[often] = counts[place[often]], fans[place[often]]
        spare = DISCOUNT * kinds + PRIOR
        code = column("codes", np.uint16)
        joint = np.where(code > 0, 10.0 ** (-(code.astype(float) - 1) * step), 0) * total
        is_end = bundle.token == _END
        count = np.where(is_end, ends, sums[np.minimum(np.searchsorted(known, bundle.token), len(known) - 1)])
        unigram = (count + 0.5) / scale
        before = at[bundle.of_pair[bundle.pair]]
        chance = (joint[bundle.pair] + spare[before] * unigram) / (sums + PRIOR)[before]
        starts = np.cumsum(bundle.sizes) - bundle.sizes
        return pa.table({
            "doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": bundle.sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts), "train_tokens": np.full(len(starts), total),
            "base_score": np.add.reduceat(np.log10(unigram), starts), "score": np.add.reduceat(np.log10(chance), starts)})

    questions = bundled.groupBy("bundle").applyInArrow(
        ask, "bundle long, part long, contexts binary, fans binary, afters binary, counts binary")
    answers = questions.groupBy("part").applyInArrow(answer, "bundle long, part long, sums binary, kinds binary, codes binary")
    return bundled.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them."""
    docs = documents(spark, tables_dir)
    return scored(docs.select("doc_id", "text", held_out(F.col("doc_id"), 5, 1).alias("held_out")))
