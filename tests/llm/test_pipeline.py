"""The whole corpus pipeline on a small table made up for the test."""

import corpus_pipeline
from rockledger.session import new_work_dir


def test_pipeline_keeps_one_of_each_group_and_packs_it(spark, documents):
    own = [" ".join(f"word{i}x{k}" for k in range(40)) for i in range(30)]
    near = own[1].replace("word1x39", "word1x39 .")
    rows = [(i, text, f"s{i % 3}") for i, text in enumerate(own)]
    rows += [(100, own[0], "s1"), (101, own[0].replace(" ", "  "), "s2"), (102, "too short", "s1"), (103, None, None), (104, "again " * 50, "s1")]
    rows.append((105, near, "s0"))
    folder = new_work_dir(spark, "pipeline-test")
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(packed["doc_id"])
    assert set(range(30)) <= kept <= set(range(30)) | {105}
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]] and pieces["length"].sum() <= 2048
    documents([]).write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
