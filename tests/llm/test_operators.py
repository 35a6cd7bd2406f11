"""Each operator against a plain-Python version, on small made-up texts with odd rows: nulls, empty
and wordless texts, repeated texts and one long text."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfline.llm import (
    exact_dedup,
    language_id,
    language_model,
    licenses,
    mixing,
    near_dedup,
    order_minhash,
    packing,
    repeated_passages,
    sharding,
)
from shelfline.llm.elias_fano import Ascending

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    """Invented texts: random words of a small vocabulary, with copies and odd rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(150)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 80))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    texts += [f"{t} {passage} {u}" for t, u in zip(texts[:8], texts[8:16])]
    texts += [texts[0].upper(), texts[1], texts[1], None, "", " \t\n", "É", "é", "x", "x x x", texts[3] + " tail"]
    texts += [" ".join(draw.choices(vocabulary, k=5000)), "a text under the MIT\nLicense, or the Apache License"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 4}", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[folded(t)].append(i)
    for r in exact_dedup.duplicate_groups(docs).collect():
        same = groups[folded(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(folded(texts[r.doc_id]).encode()).hexdigest()


@pytest.mark.parametrize("lead", [0, 3])
def test_quotient_filter_keeps_every_fingerprint_and_count(lead):
    draw = np.random.default_rng(1)
    prints = np.unique(draw.integers(0, 1 << (64 - lead), 500, dtype=np.uint64))
    counts = draw.integers(1, 4, len(prints))
    back = exact_dedup._unpack(exact_dedup._pack(prints, counts, lead), lead, 0)
    assert np.array_equal(back[0], prints) and np.array_equal(back[1], counts)


def test_near_duplicates(docs, texts):
    from xxhash import xxh64_intdigest

    def simhash(text):
        w = words(folded(text))
        parts = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxh64_intdigest(p.encode(), seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: simhash(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:  # labels spread over links until nothing changes
        for a, b in combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in texts}


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_fingerprint_index_links_all_close_pairs(spark, distance):
    draw = random.Random(distance)
    codes = [draw.getrandbits(64) for _ in range(30)]
    for _ in range(300):  # a dense group: few bits away from one another
        codes.append(codes[draw.randrange(len(codes))] ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 6))) & (1 << 64) - 1)
    codes = sorted(set(codes))
    links = near_dedup.linked_fingerprints(spark.createDataFrame([(c - (1 << 64) * (c >> 63),) for c in codes], "fp long"), distance)

    def groups(pairs):
        root = {c: c for c in codes}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return [find(c) for c in codes]

    got = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links.collect()]
    assert groups(got) == groups([p for p in combinations(codes, 2) if (p[0] ^ p[1]).bit_count() <= distance])


def words_that_stay(texts, length):
    """For each document its words without those in a window that an earlier one has."""
    first, stay = {}, {}
    for i, t in texts.items():
        w = words(t)
        starts = range(len(w) - length + 1)
        for k in starts:
            first.setdefault(tuple(w[k:k + length]), i)
        covered = {k + j for k in starts if first[tuple(w[k:k + length])] < i for j in range(length)}
        stay[i] = [x for k, x in enumerate(w) if k not in covered]
    return stay


def test_repeated_passages(docs, texts):
    stay, gone = words_that_stay(texts, 13), 0
    for r in repeated_passages.passage_digests(docs).collect():
        count, kept = len(words(texts[r.doc_id])), stay[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (count, count - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
        gone += r.n_removed
    assert gone > 200


@pytest.mark.parametrize("length", [1, 2, 8, 50, 101])
def test_repeated_passages_of_any_length(spark, length, monkeypatch):
    # Made-up texts of few words, so that many short windows repeat; some share passages around the length asked for.
    monkeypatch.setattr(repeated_passages, "_ASK_AT", 500)
    draw = random.Random(length)
    text = lambda n: " ".join(draw.choices("abcdefgh" if length > 2 else [str(k) for k in range(400)], k=n))
    passages = [text(max(1, length + d)) for d in (-1, 0, 1, 40)]
    texts = {i: " ".join([text(draw.randint(1, 60)), passages[i % 4], text(draw.randint(1, 60))]) for i in range(40)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: words(r.text) for r in repeated_passages.without_repeats(rows, length).collect()}
    assert got == words_that_stay(texts, length)
    assert sum(map(len, got.values())) < sum(len(words(t)) for t in texts.values())


def test_repeated_passages_without_ids_stay_once(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    rows = [(None, f"{k} {passage}") for k in range(5)] + [(None, f"0 {passage}"), ((1 << 63) - 1, "a largest id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = [r.text for r in repeated_passages.without_repeats(docs).collect() if r.n_removed == 0 and r.doc_id is None]
    assert len(set(whole)) == 1
    early = spark.createDataFrame([((1 << 63) - 1, passage)], "doc_id long, text string")
    got = repeated_passages.without_repeats(docs.union(early)).collect()
    assert sorted(r.n_removed for r in got) == [0, 0] + [13] * 6


def test_repeated_passages_leave_the_other_text_as_it_is(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    rows = [(1, f"one\n{passage}\nend", "a"), (2, f"\tÉ  two\n\n{passage}\n  three\n", "b"), (3, None, "c"), (4, passage, "d")]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(tuple, got.select("doc_id", "text", "source", "n_words", "n_removed").collect())) == [
        (1, rows[0][1], "a", 15, 0), (2, "\tÉ  two\n\nthree\n", "b", 16, 13), (3, None, "c", 0, 0), (4, "", "d", 13, 13)]


def test_licenses(docs, texts):
    found = {r.doc_id: {(f.label, s) for f in r.findings if f.phrase for s in f.starts} for r in licenses.license_findings(docs).collect()}
    assert found.pop(max(texts)) == {("mit", 4), ("apache", 8)}
    assert not any(found.values())


def test_license_notice_is_found_at_its_containment_only(spark):
    # Made-up texts around a real license sentence, with some of its words left out.
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software".split()
    rows = [(k, " ".join(["word"] * 70 + notice[k:] + ["word"] * 70)) for k in (0, 3, 4)]
    got = {r.doc_id: [f.label for f in r.findings] for r in licenses.license_findings(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: set(v) for k, v in got.items()} == {0: {"mit"}, 3: {"mit"}, 4: set()}


def test_license_notices_are_found_wherever_they_stand(spark):
    # Made-up texts: a license sentence with other words in between, at any place, and a long template.
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software".split()
    long = [f"clause{k}" for k in range(90)]
    wanted = licenses.templates(notices={" ".join(notice): "mit", " ".join(long): "long"})
    step, spread = 90, [w for word in notice for w in (word, *["between"] * 8)]
    texts = {k: ["word"] * k + spread + ["word"] * 50 for k in range(0, 200, 13)}
    texts |= {500 + k: ["word"] * k + long[:75 - k % 2 * 5] + ["word"] * 30 for k in range(0, 100, 9)}
    texts |= {900: [w for word in notice for w in (word, *["between"] * 24)]}  # too far apart
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    for r in licenses.license_findings(docs, wanted).collect():
        want = set()
        for t in wanted:
            most = max(len(set(texts[r.doc_id][i:i + 2 * step]) & set(t.words)) for i in range(len(texts[r.doc_id])))
            want |= {t.label} if most >= t.needed and not t.phrase else set()
        assert {f.label for f in r.findings} == want
        assert (want == {"mit"}) == (r.doc_id < 500)


def test_language_model_counts_and_sums(docs, texts):
    from pyspark.sql import functions as F

    tokens = {i: [*words(folded(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    rows = language_model.scored(docs.select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))).collect()
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(rows) == len(texts)


@pytest.mark.parametrize("partitions", [1, 300])
def test_language_model_smooths_all_contexts_alike(spark, docs, texts, partitions):
    from pyspark.sql import functions as F

    tokens = {i: ["<s>", *words(folded(t)), "</s>"] for i, t in texts.items()}
    train = [t for i, t in tokens.items() if i % 5]
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    unigrams, contexts = Counter(w for t in train for w in t[1:]), Counter(w for t in train for w in t[:-1])
    successors, total = Counter(v for v, _ in pairs), sum(unigrams.values())

    def chance(v, w):
        unigram = (unigrams[w] + 0.5) / (total + 0.5 * (len(unigrams) + 1))
        seen = pairs[v, w] - 0.75 if pairs[v, w] else 0
        return (seen + (0.75 * successors[v] + 20) * unigram) / (contexts[v] + 20)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = language_model.scored(docs.select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for r in rows:
        own = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(v, w)) for v, w in zip(own, own[1:])), rel=1e-3)


def test_elias_fano_finds_every_number():
    draw = np.random.default_rng(2)
    for size, top in [(1, 1), (7, (1 << 64) - 1), (2000, 3000), (5000, 1 << 40)]:
        numbers = np.sort(draw.integers(0, top, size, dtype=np.uint64, endpoint=True))
        coded, asked = Ascending(numbers), np.append(numbers, draw.integers(0, top, 500, dtype=np.uint64, endpoint=True))
        assert np.array_equal(coded[np.arange(size)], numbers)
        at = coded.find(asked)
        assert np.array_equal(at >= 0, np.isin(asked, numbers)) and np.array_equal(numbers[at[at >= 0]], asked[at >= 0])


def test_order_minhash(docs, texts):
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    rows = {r.doc_id: r for r in order_minhash.edited_fingerprints(docs).collect()}
    for i, r in rows.items():
        own, new = texts[i] or "", texts[after[i]] or ""
        edited = own[:len(own) - len(own) // 2] + new[:len(own) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == rows[after[i]].fingerprint) == (r.near_next == 1)
    assert len(rows) == len(texts)


def test_order_minhash_equals_selection_from_all_kmers():
    # Made-up texts of 1 to 900 characters: selected k-mers by sorting all of them anew for every bin.
    mix = lambda x: int(order_minhash._mix(np.array([x % 2**64], np.uint64))[0])

    def tuples(text):
        k, seen, drawn = min(order_minhash.K, len(text)), Counter(), []
        for i in range(len(text) - k + 1):
            kmer, value = text[i:i + k], 0
            for c in kmer:
                value = value * 0x100000001B3 + ord(c)
            drawn.append((mix(mix(value) + seen[kmer] * 0xD1342543DE82EF95), i, kmer))
            seen[kmer] += 1
        out = []
        for b in range(order_minhash.BINS):
            own = sorted(d for d in drawn if d[0] >> 58 == b)
            if len(own) < order_minhash.PER_BIN:
                own += sorted((d for d in drawn if d[0] >> 58 != b), key=lambda d: mix(d[0] + b * 0x9FB21C651E98DF25) % 2**63)
            out.append([kmer for _, _, kmer in sorted(own[:order_minhash.PER_BIN], key=lambda d: d[1])])
        return out

    draw = random.Random(3)
    for size in (1, 5, 6, 7, 30, 90, 300, 900):
        text = "".join(draw.choices("abcdé ", k=size))
        for other in (text, text[size // 2:] + text[:size // 2], text[:-1] + "z", text + text[:9]):
            share = np.mean([a == b for a, b in zip(tuples(text), tuples(other))])
            assert order_minhash.likeness(order_minhash.signature(text), order_minhash.signature(other)) == share


def test_order_minhash_notices_moved_text_in_short_texts():
    draw = random.Random(4)
    near = []
    for _ in range(50):
        text = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=80))
        near.append(order_minhash.likeness(order_minhash.signature(text), order_minhash.signature(text[40:] + text[:40])))
    assert np.mean(near) < 0.6


def test_order_minhash_notices_moved_text():
    draw = random.Random(3)
    parts = ["".join(draw.choices("abcdefghij ", k=400)) for _ in range(12)]
    own = order_minhash.signature("".join(parts))
    assert order_minhash.likeness(own, order_minhash.signature("".join(parts[::-1]))) < 0.75
    assert order_minhash.likeness(own, order_minhash.signature("".join(parts))) == 1


def test_mixing(docs, texts):
    rows = mixing.mixed_sizes(docs).collect()
    again = mixing.mixed_sizes(docs.repartition(5)).collect()
    assert sorted(r.taken for r in rows) == sorted(r.taken for r in again)
    sizes = Counter()
    for i, t in texts.items():
        sizes[None if i % 7 == 0 else f"s{i % 4}"] += len(words(t))
    names = ["s0", "s1", "s2", "s3", None]
    weight = dict(zip(names, [5, 2, 1, 5, 2]))
    full = set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        if not (more := {s for s in names if s not in full and weight[s] * level > 2 * sizes[s]}):
            break
        full |= more
    for r in rows:
        source = None if r.doc_id % 7 == 0 else f"s{r.doc_id % 4}"
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(2 * sizes[source] if source in full else weight[source] * level)
        assert r.taken % r.size == 0 and r.taken <= 2 * r.size if r.size else r.taken == 0


def test_packing_boundaries_are_optimal():
    draw = random.Random(4)
    for _ in range(20):
        histogram = {draw.randint(0, 40): draw.randint(1, 9) for _ in range(8)}
        padding = lambda edges: sum(n * (min(e for e in edges if e >= size) - size) for size, n in histogram.items())
        best = min(padding([*some, max(histogram)]) for some in combinations(histogram, min(2, len(histogram))))
        assert padding(packing.boundaries(histogram, 3)) == best


def test_packing_places_every_text_once(docs, texts):
    rows = packing.training_batches(docs).collect()
    joined = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.seq_no)):
        joined[r.doc_id].append(r.text)
        assert r.seq_words == len(words(r.text)) <= r.bucket_words
    assert {i: None if p == [None] else "".join(p) for i, p in joined.items()} == texts
    places = Counter((r.bucket_words, r.batch_no, r.slot) for r in rows)
    assert max(places.values()) == 1
    for (bucket, batch), n in Counter((r.bucket_words, r.batch_no) for r in rows).items():
        assert n * bucket <= max(packing.BUDGET, bucket)


def test_sharding_splits_only_large_shards(spark):
    from pyspark.sql import functions as F

    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 1).alias("n_bytes"), F.xxhash64("id").alias("hash"))
    got = sharding.shard_of(rows.checkpoint(), 2000).collect()
    held = Counter()
    for r in got:
        held[r.shard] += r.n_bytes
    assert len(got) == 3000 and all(r.shard_bytes == held[r.shard] <= 2000 for r in got)
    for shard in held:  # its parent was too large to stay whole
        assert sum(n for s, n in held.items() if s.startswith(shard[:-1])) > 2000


@pytest.mark.parametrize("spare", [1, 5])
def test_written_shards_equal_splits_one_by_one(spark, tmp_path, monkeypatch, spare):
    from pyspark.sql import functions as F

    monkeypatch.setattr(sharding, "_SPARE_BITS", spare)  # with one spare bit, large cells need more rounds
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") * F.col("id") % 97).cast("int")).alias("text"))
    sharding.write_shards(docs, str(tmp_path / "shards"), 300)
    # Read as text: a prefix may start with zeros.
    got = spark.read.schema("doc_id long, text string, shard_prefix string").parquet(str(tmp_path / "shards")).collect()
    bits = {r.doc_id: f"{r.h % (1 << 64):064b}" for r in docs.select("doc_id", F.xxhash64("doc_id", "text").alias("h")).collect()}
    size = {r.doc_id: len(r.text.encode()) for r in got}
    for r in got:
        prefix = ""
        while sum(size[i] for i, b in bits.items() if b.startswith(prefix)) > 300:
            prefix += bits[r.doc_id][len(prefix)]
        assert r.shard_prefix == prefix
    assert sorted((r.doc_id, r.text) for r in got) == sorted(map(tuple, docs.collect()))


def test_languages_on_held_out_texts(spark):
    # Invented words from different letters stand for three languages.
    draw = random.Random(6)
    letters = {"aa": "aeiolmn", "bb": "aeiokrt", "cc": "жшдоеа"}
    rows = [(i, " ".join("".join(draw.choices(letters[k], k=5)) for _ in range(12)), k) for i, k in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 %", "aa"), (902, "", "aa")], "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id % 4 != 0"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", language_id.predict(spark, model, docs.text).alias("p")).collect()}
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert sum(got[i].lang_pred == lang for i, _, lang in rows if i % 4 == 0) >= 44
    assert all(0 <= p.score <= 1 for p in got.values())
