"""The stages on a small made-up corpus: what has to go goes, the rest stays."""

import random

from corpus_pipeline import STAGES, run


def test_stages_take_effect(spark, scratch_dir):
    """All texts, labels and the credential are invented for this test."""
    rng = random.Random(8)
    good = ["river", "stone", "walks", "under", "bright", "morning", "letters", "quiet", "garden", "window"]
    text = lambda words, n=80: " ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(n))
    rows = [(i, text(good), "en", f"s{i % 3}") for i in range(300)]
    rows += [(i, text(["$$$", "buy", "click", "||", "win9"]), "en", f"s{i % 3}") for i in range(300, 380)]
    secret = "api_key = 'Zk3Jx9Qw7Lp2Vn8Rt5'"
    rows += [(400, rows[5][1], "en", "s1"), (401, rows[6][1] + " more", "en", "s2"), (402, text(good) + " " + secret, "en", "s0"),
             (403, None, "en", "s1"), (404, "", None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 300, 2)] + [(i, 0, 0) for i in range(300, 340)] + [(i, 1, 1) for i in range(340, 360)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    kept = [{r.doc_id: r.text for r in docs.collect()}]
    for i, (_, stage) in enumerate(STAGES[:3]):
        result = stage(spark, docs, scratch_dir)
        assert result.schema == docs.schema
        result.write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert not set(range(300, 380)) & set(kept[1]) and len(set(range(300)) & set(kept[1])) >= 297
    assert kept[1].keys() - kept[2].keys() == {400, 401} & kept[1].keys()
    assert "Zk3Jx9" not in kept[3][402] and all(kept[3][k] == kept[2][k] for k in kept[3] if k != 402)

    final = run(spark, scratch_dir).collect()
    assert {r.doc_id for r in final} <= set(kept[3]) and all(r.exact for r in final)
    assert all(r.text == kept[3][r.doc_id] for r in final)
