"""The corpus pipeline on a small table. All texts are made up for the test."""

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in ("ba", "lo", "ri") for b in ("men", "sta", "ku") for c in ("", "s", "ing", "ed")]
    prose = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    junk = [" ".join(w + "***" for w in rng.choices(words, k=120)) for _ in range(20)]
    texts = prose + junk + [prose[1], "short", None, ""]
    rows = [(i, t, "en", "s", len(t or ""), "extra") for i, t in enumerate(texts)] + [(None, prose[2], None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(80)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), name)
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(60))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(60))


COLUMNS = "doc_id long, text string, n_chars long, component_id string"


def test_texts_that_share_an_id_are_kept_apart(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(rng.choices("stone river lamp wind grey blue house tall".split(), k=60)) for _ in range(3))
    rows = [(3, a), (7, a), (7, c), (7, c), (None, b), (None, a)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(3, a), (7, c), (0, b)])


def test_no_half_characters_stay_at_cuts(spark):
    """The passage that repeats begins and ends inside characters."""
    passage = "the same words in both of the texts, over fifty bytes of them"
    texts = ["é" + passage + "ü", "ĩ" + passage + "ü", "ĩ" + passage + "ý and \ufffd more"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], COLUMNS)
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left[0] == texts[0] and left[1] == ""
    assert "and \ufffd more" in left[2]


def test_pipeline_of_nothing(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
