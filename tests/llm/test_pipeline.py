"""All five stages on made-up documents with nulls, repeated rows, odd texts and clashing columns."""

import os

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, key string, row int"


def test_stages_keep_clean_documents_and_take_odd_ones(spark, scratch):
    draw = np.random.default_rng(6)
    english, german = ("the of and to in that was with this from", "der die und das nicht mit auf ein ist von")
    rows = []
    for k in range(60):
        common = (english, german)[k % 2].split()
        text = " ".join(w for _ in range(80) for w in (draw.choice(common), f"{draw.choice(common)}{'abcdefghij'[draw.integers(10)]}"))
        rows.append((k, text, ("en", "de")[k % 2], "s", None, None, "x", k))
    clean = [*rows]
    rows += [rows[0], (None, rows[1][1], None, None, None, None, None, None), (None, None, "en", None, None, None, None, None)]
    rows += [(70, "", "en", "s", 0, True, "x", 1), (71, "123 456", "de", "s", 0, True, "x", 1), (72, "# $ " * 50, "en", "s", 0, True, "x", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(os.path.join(scratch, str(number)))
        docs = spark.read.parquet(os.path.join(scratch, str(number)))
        if number < 4:
            assert docs.columns == [part.split()[0] for part in SCHEMA.split(", ")]
            texts = sorted(row["text"] for row in docs.collect())
            assert set(texts) >= {row[1] for row in clean}
    assert len(texts) == len(clean)  # each repeated text stays once
    assert docs.select("doc_id").distinct().count() == len(clean)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_long_texts_are_not_rejected_for_their_length(spark):
    from cityline.llm import quality

    words = np.random.default_rng(1).choice([f"word{k}" for k in "abcdefghijklmnopqrstuvwxyz"], 20000)
    kept = quality.judge(spark.createDataFrame([(" ".join(words),), ("one two three " * 100,)], "text string")).select("base_failed", "kept").collect()
    assert not kept[0]["base_failed"] and kept[0]["kept"] and not kept[1]["kept"]
