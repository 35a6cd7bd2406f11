"""All stages of the corpus pipeline over made-up documents with repeated rows, shared and missing ids."""

import random

import corpus_pipeline
from shelfline.llm import exact_dedup, language_id, near_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark):
    # Invented words from different letters stand for two languages.
    draw = random.Random(7)
    rows = [(i, " ".join("".join(draw.choices("aeiolmn" if i % 2 else "жшдоеа", k=5)) for _ in range(60)), "aa" if i % 2 else "bb", f"s{i % 3}", 0)
            for i in range(60)]
    rows[8] = (*rows[8][:2], None, *rows[8][3:])  # no language given
    copies = [rows[0], rows[0], (None, *rows[1][1:]), (None, *rows[1][1:]), (5, rows[3][1].upper(), "aa", None, 1), (None, "alone without id", "aa", "s1", 0)]
    gone = [(90, None, "aa", "s0", 0), (91, "12 %", "aa", "s0", 0)]
    return spark.createDataFrame([*rows, *copies, *gone], SCHEMA).repartition(4), rows


def test_stages_leave_one_row_for_each_text(spark, tmp_path):
    docs, rows = _documents(spark)
    told = language_id.identified(docs).checkpoint()
    assert told.count() == docs.count() - 2
    assert {r.lang for r in told.filter("doc_id = 8").collect()} == {"bb"}
    single = exact_dedup.without_copies(told).checkpoint()
    texts = [r.text.lower() for r in single.collect()]
    assert len(texts) == len(set(texts)) == 61 and single.columns == docs.columns
    assert near_dedup.one_of_each_group(single).count() == 61

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.text for r in packed.select("text").distinct().collect()}
    assert kept <= {r.text for r in single.collect()} and len(kept) > 40


def test_one_near_copy_stays_whatever_the_ids(spark):
    words = [f"w{k}" for k in range(3000)]
    near = [" ".join([*words, end]) for end in ("one", "two", "three")]
    other = " ".join(words[::-1])
    for ids in ((1, 2, 3), (1, 1, 1), (None, None, None), (None, 7, 7)):
        docs = spark.createDataFrame([(i, t) for i, t in zip((*ids, ids[0]), (*near, other))], "doc_id long, text string")
        kept = [r.text for r in near_dedup.one_of_each_group(docs).collect()]
        assert len(kept) == 2 and other in kept
