"""The whole pipeline on made-up documents: what each stage must drop, and that all that is kept gets packed."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_pass_all_stages(spark, tmp_path):
    draw = random.Random(5)
    text = lambda n, syllables: " ".join("".join(draw.choices(syllables, k=2)) for _ in range(n))
    english, german = ["the", "ing", "ou", "th", "er"], ["sch", "ung", "ei", "ich", "ä"]
    texts = {k: (text(200, english), "en") if k % 2 else (text(200, german), "de") for k in range(40)}
    item = text(30, english)
    texts |= {
        50: (texts[1][0].upper(), "en"),  # an exact copy but for its capitals; the larger id stays
        51: (texts[2][0] + " noch mehr", "de"),  # a near copy
        52: (f"{text(100, english)} {item} {text(100, english)}", "en"),  # holds a test item
        53: ("12 34 ...", None), 54: (None, None), 55: ("", "en"),  # without letters
    }
    spark.createDataFrame([(k, x, lang, "web", len(x or "")) for k, (x, lang) in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == set(texts) - {1, 51, 52, 53, 54, 55}
    by_document = packed.groupby("doc_id")
    assert (by_document.length.sum() == by_document.doc_tokens.first()).all()
