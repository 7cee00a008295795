"""URL parts and rules by their definition; the models tell made-up unwanted URLs from others."""

import random

from pyspark.sql import functions as F

from feedhouse.llm.urls import fit, host_and_path, judged, matching_rule

RULES = {"net/": "block", "example.net/en/": "allow"}


def test_parts_and_rules(spark):
    want = {None: ("", "", None), "": ("", "", None), "no scheme/x": ("", "", None), "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"),
            "x://b.net": ("b.net", "", None), "x://b.net/?a": ("b.net", "/", "net/"), "x://notexample.net/en/": ("notexample.net", "/en/", "net/"),
            "x://É.org#/a://b": ("É.org", "", None), "x://?a/b": ("", "", None)}
    host, path = host_and_path(F.col("url"))
    rows = (spark.createDataFrame([(u,) for u in want], "url string").select("url", host.alias("host"), path.alias("path"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(RULES))).collect())
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == want


def test_models_judge_unseen_urls(spark):
    rng = random.Random(1)
    make = lambda parts: ".".join(rng.choice(parts) + rng.choice(parts) for _ in range(2)) + ".org/" + rng.choice(parts)
    good, bad = ["river", "garden", "school", "paper"], ["xxwin", "casin0", "qqbet", "zzpill"]
    rows = [(make(good), False) for _ in range(300)] + [(make(bad), True) for _ in range(300)]
    model = fit(spark.createDataFrame(rows, "text string, rejected boolean"))
    urls = [(f"http://{make(good)}", "allow") for _ in range(50)] + [(f"http://{make(bad)}", "block") for _ in range(50)]
    got = judged(spark.createDataFrame([*urls, (None, "allow")], "url string, want string"), "url", model, RULES).collect()
    assert sum(r.verdict == r.want for r in got) >= 97
    nothing = fit(spark.createDataFrame([], "text string, rejected boolean"))
    assert {r.verdict for r in judged(spark.createDataFrame(urls, "url string, want string"), "url", nothing, RULES).collect()} == {"allow"}
    own = judged(spark.createDataFrame(urls, "url string, Host string"), "url", nothing, RULES)
    assert own.columns == ["url", "Host", "host_", "path", "rule", "score", "verdict"]
    assert [r.Host for r in own.collect()] == [want for _, want in urls]
