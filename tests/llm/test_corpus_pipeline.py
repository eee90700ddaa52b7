"""The five stages in a row, on documents made up for this test."""

import random

import corpus_pipeline

WORDS = "river stone light cloud paper green window table morning quiet letter garden silver market engine".split()


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    r = random.Random(31)

    def prose(n):
        return ". ".join(" ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(9)) for _ in range(n))

    item = prose(4)
    texts = [prose(8) for _ in range(60)] + [" ".join(w + "%%$$" for w in prose(3).upper().split()) for _ in range(30)]
    copy, tainted, secret = len(texts), len(texts) + 1, len(texts) + 2
    texts += [texts[0], prose(3) + " " + item, prose(8) + " password=made-up-0123456789 " + prose(2)]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, kept = set(range(60)), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        kept[name] = {x.doc_id: x.text for x in docs.collect()}
        if name != "mixture":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and clean <= kept[name].keys()
    assert kept["quality"].keys() == clean | {copy, tainted, secret}
    assert kept["near_duplicates"].keys() == clean | {tainted, secret}
    assert kept["benchmark"].keys() == clean | {secret}
    assert "made-up" not in kept["secrets"][secret] and kept["secrets"][1] == texts[1]
    assert kept["mixture"].keys() <= clean | {secret}
