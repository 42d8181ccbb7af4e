"""The corpus pipeline from documents to the mixture, and the report about its stages."""

from collections import Counter

import corpus_pipeline
from orderlake.llm.tables import read_table


def test_pipeline_and_its_report(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = {r["doc_id"]: r for r in read_table(spark, tables, "documents").collect()}
    kept = corpus_pipeline.run(spark, tables).collect()
    assert len({r["doc_id"] for r in kept}) == len({r["mix_position"] for r in kept}) == len(kept) > len(docs) / 2
    texts = Counter(r["text"] for r in kept if r["text"])
    assert max(texts.values()) == 1  # one of each group of copies
    assert all(r["source"] == docs[r["doc_id"]]["source"] and r["n_chars"] == len(r["text"] or "") for r in kept)

    report = corpus_pipeline.quality_report(spark, tables).collect()
    for source, documents in Counter(r["source"] for r in docs.values()).items():
        rows = sorted((r for r in report if r["source"] == source), key=lambda r: r["step"])
        assert rows[0]["documents"] == documents
        for before, after in zip(rows, rows[1:]):
            assert after["documents"] == before["documents"] - before["dropped"]
        assert rows[-1]["documents"] - rows[-1]["dropped"] == sum(r["source"] == source for r in kept)
    assert {r["stage"] for r in report if r["changed"]} <= {"line_dedup"}
