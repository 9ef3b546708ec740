"""Every stage of the corpus pipeline on made-up documents with clashing columns."""

from __future__ import annotations

import corpus_pipeline

KEY = "9fK2xQ7vLm4Zt8Rb1Yc6Wd3PqT"  # made up
LETTERS = "qWzTbXkRpVmYcHdNfLsGjBvKxQ"  # made up
ITEM = " ".join(f"item{i}" for i in range(40))


def own(n: int, count: int = 60) -> str:
    return " ".join(f"w{n}x{i}" for i in range(count))


def test_stages(spark, tmp_path):
    # Made-up labels: texts with one invented word are toxic.
    rows = [(n, f"{own(n)} {'grumblor' if n % 4 == 0 else 'grateful'} today") for n in range(160)]
    rows += [(200, own(200)), (201, own(200) + " more"), (202, f"{own(202)} {ITEM}"), (203, f"{own(203)} AKIA{'Q7' * 8}/{KEY} and {LETTERS}"), (204, None), (205, ""), (206, own(206)), (206, own(206))]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(160)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    named = docs.selectExpr("*", "'own' as toxicity", "'own' as secret_spans", "'own' as Redacted_text", "'own' as component_id")
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name in ("toxicity", "near_duplicates", "decontamination", "secrets"):
        named = corpus_pipeline.reliable_checkpoint(stages[name](spark, named, str(tmp_path)))
        assert named.columns[5:] == ["toxicity", "secret_spans", "Redacted_text", "component_id"]
        assert {r.toxicity + r.secret_spans for r in named.select("toxicity", "secret_spans").collect()} == {"ownown"}
        left[name] = [r.doc_id for r in named.select("doc_id").orderBy("doc_id").collect()]
    clean = [n for n in range(160) if n % 4]
    assert left["toxicity"] == [*clean, 200, 201, 202, 203, 204, 205, 206, 206]
    assert left["near_duplicates"] == [*clean, 200, 202, 203, 204, 205, 206, 206]
    assert left["decontamination"] == left["secrets"] == [*clean, 200, 203, 204, 205, 206, 206]
    texts = {r.doc_id: r for r in named.collect()}
    assert KEY not in texts[203].text and LETTERS not in texts[203].text and texts[203].n_chars == len(texts[203].text)
    assert texts[204].text is None and texts[200].text == own(200)
    encoded = {r.doc_id: r for r in stages["pieces"](spark, named, str(tmp_path)).collect()}
    assert encoded[204].ids == [] and encoded[200].piece_ends[-1] == len(own(200))
