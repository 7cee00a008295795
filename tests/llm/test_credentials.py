"""Secret spans and what counts as live. All credentials here are made up for the test."""

from feedhouse.llm.credentials import KINDS, judged_spans, without_secrets

LIVE, COPIED = "Zk3Jx9Qw7Lp2Vn8Rt5", "sampleKey1234567"


def test_live_and_copied_secrets(spark):
    rows = [(i, f"é token: {COPIED}", f"o{i}") for i in range(5)]
    rows += [(10, f'日 API_KEY = "{LIVE}" end', "o1"), (11, "secret=short", "o1"), (12, None, None), (12, None, None),
             (13, "AKIA" + "A1B2C3D4E5F6G7H8 0123456789abcdef", "o2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end, s.live) for s in r.spans] for r in judged_spans(docs, ["doc_id"]).collect()}
    assert got[0] == [("assign", 2, 9 + len(COPIED), False)]
    assert got[10] == [("assign", 2, 13 + len(LIVE), True)]
    assert got[11] == got[12] == []
    assert [s[0] for s in got[13]] == ["access", "hex"]
    clean = {r.doc_id: r.text for r in without_secrets(docs).collect()}
    assert LIVE not in clean[10] and clean[10].startswith("日 API_KEY") and clean[10].endswith('" end')
    assert all(clean[i] == rows[i][1] for i in range(5)) and clean[12] is None
    assert without_secrets(docs).count() == len(rows) and without_secrets(docs.limit(0)).count() == 0
