"""The pipeline's stages on odd rows: each keeps the columns and takes effect. The toxic words and personal data are made up."""

from __future__ import annotations

import pytest

from permitflow.llm import stages

ITEM = " ".join(f"item{i}" for i in range(20))
TEXT = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(100, 160)] + [(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages(spark, documents, folder):
    rows = [(i, f"plain{i} text" + " snorvish" * (i % 2)) for i in range(100, 160)]
    rows += [(1, TEXT), (2, TEXT + " more"), (3, ITEM + " end"), (4, "mail a@b.cd"), (5, None), (6, ""), (None, "no id"), (4, "mail a@b.cd"), (7, "snorvish snorvish")]
    docs = documents(rows)
    calm = stages.drop_toxic(spark, docs, folder)
    assert {r.doc_id for r in calm.collect()} == {i for i, _ in rows} - {7, *range(101, 160, 2)}
    single = stages.keep_one_of_near_copies(spark, calm.filter("doc_id < 100 or doc_id is null"), folder)
    assert sorted((r.doc_id for r in single.collect()), key=repr) == [1, 3, 4, 5, 6, None]
    clean = stages.drop_contaminated(spark, single, folder)
    assert sorted((r.doc_id for r in clean.collect()), key=repr) == [1, 4, 5, 6, None]
    safe = stages.redact_personal_data(spark, clean, folder)
    assert {r.doc_id: (r.text, r.n_chars) for r in safe.collect()}[4] == ("mail [email]", 12)
    assert calm.columns == single.columns == clean.columns == safe.columns == docs.columns
    last = stages.sample_segmentations(spark, safe, folder)
    assert last.columns == [*docs.columns, "segmentations"] and last.count() == 5
    empty = docs.limit(0)
    for stage in (stages.drop_toxic, stages.keep_one_of_near_copies, stages.drop_contaminated, stages.redact_personal_data, stages.sample_segmentations):
        assert stage(spark, empty, folder).collect() == []
