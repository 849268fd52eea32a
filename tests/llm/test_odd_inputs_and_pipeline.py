"""Sources without words, columns with the operators' own names, other scripts, and the pipeline as a whole."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saltmarsh.llm import mixing, quality, simhash, surrogates


@pytest.fixture(scope="module")
def clashing(spark):
    """Made-up documents with columns that the operators use themselves; one source has no words at all."""
    rows = [(i, f"word{i} and some more of it {i % 7}", "full", i, "a", 1.5, [i]) for i in range(40)]
    rows += [(100, None, "empty", 1, "b", 2.5, [1]), (101, "", "empty", 2, "c", 3.5, None), (None, " \n", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, _order string, target double, takes array<int>")


def test_mix_with_sources_without_words(spark, clashing):
    plan = {r["doc_id"]: r for r in mixing.mixing_plan(clashing).collect()}
    assert len(plan) == 43 and {plan[i]["taken"] for i in (100, 101, None)} == {0}
    assert plan[100]["target"] == 0 and plan[100]["source_size"] == 0
    assert sum(r["taken"] for r in plan.values()) == int(1.5 * sum(r["size"] for r in plan.values()))
    only = mixing.mixing_plan(clashing.where("source = 'empty'")).collect()
    assert [r["taken"] for r in only] == [0, 0]


def test_mix_keeps_all_columns(clashing):
    before = {r["doc_id"]: r for r in clashing.collect()}
    mixed = mixing.mixed_documents(clashing)
    assert mixed.columns == clashing.columns
    rows = mixed.collect()
    assert len(rows) > 40 and all(tuple(r)[2:] == tuple(before[r["doc_id"]])[2:] for r in rows)
    assert all(before[r["doc_id"]]["text"].startswith(r["text"]) for r in rows)


def test_other_operators_keep_clashing_columns(clashing):
    odd = clashing.withColumnsRenamed({"size": "_row", "_order": "_Replaced", "target": "_fingerprint", "takes": "_quality"})
    before = Counter(map(str, odd.drop("text").collect()))
    changed = surrogates.pseudonymize(odd, "key", found_col="found").drop("text", "found")
    assert Counter(map(str, changed.select(*odd.drop("text").columns).collect())) == before
    kept = simhash.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns and not Counter(map(str, kept.drop("text").collect())) - before


# Made-up secrets and names.
@pytest.mark.parametrize("text, hidden", [
    ("password = " + "abcdefghijklm" * 4 + "7 is set", "abcdefghijklm" * 4 + "7"),
    ("my API_KEY: " + "Qx" * 300 + "1\nnext", "Qx" * 300 + "1"),
    ("Ask Mr 王小明 today", "王小明"), ("Dr. 김철수 is here", "김철수"), ("Dr השם came", "השם"),
])
def test_secrets_and_names_of_any_length_and_script(text, hidden):
    new, found = surrogates.replace_entities(b"key of the tests", text)
    assert len(found) == 1 and text[found[0][1]:found[0][2]].endswith(hidden) and hidden not in new
    assert len(new) == len(text)
    assert surrogates.replace_entities(b"key of the tests", text) == (new, found)


def test_phrases_alone_tell_good_from_bad(spark):
    """Both kinds use the same words equally often; only their order differs."""
    rows = [(i, " ".join((["red green", "blue grey"] if i % 2 else ["red grey", "blue green"]) * (3 + i % 5)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality.train(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "label"))
    scored = quality.score(table.where("doc_id >= 300"), weights)
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("label")).count() == 100


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up personal data and a copy, to see both stages at work.
    extra = documents.orderBy(F.desc("n_chars")).limit(1).withColumn("text", F.concat("text", F.lit(" Write to zoe.quill@example.com.")))
    copies = extra.unionByName(extra.withColumn("doc_id", F.col("doc_id") + 1_000_000)).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    documents.unionByName(copies).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    docs, sizes = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{n}"))
        before, docs = docs, spark.read.parquet(str(tmp_path / f"stage{n}"))
        sizes.append(docs.count())
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
        if n in (0, 1):  # whole rows are kept or dropped
            assert docs.exceptAll(before).count() == 0 and 0 < sizes[-1] < before.count()
        if n == 1:
            assert simhash.near_duplicate_groups(docs).where("doc_id <> component_id").count() == 0
        if n == 2:
            assert docs.where("contains(text, 'zoe.quill')").count() == 0 and sizes[2] == sizes[1]
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.sum("length")).first() == docs.agg(F.sum("length")).first()
