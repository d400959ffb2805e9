import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from lanewise.llm import queries
from lanewise.sources.tables import create_small_dataframe, table_path
from tests.llm.support import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support import rows_of


def test_applies_every_stage_and_resumes_on_rerun(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    sample_df = queries.load(spark, sample_dir, "documents")
    english_words = " ".join(
        row.text for row in sample_df.filter("lang = 'en'").take(20)
    ).split()
    rng = random.Random(0)
    # Generate synthetic documents from the sample's vocabulary.
    a, b, c, d, e = (" ".join(rng.choices(english_words, k=150)) for _ in range(5))
    passage = f"{a}\n{b}\n{c}"
    synthetic_texts = {
        -6: "12 34",
        -5: passage,
        -4: passage,
        -3: f"{passage}\n{d}",
        -2: e,
        -1: f"{e} the",
    }
    synthetic_texts[-7] = "Это совсем другой язык, которого модель никогда не видела."
    rows = [
        (i, text, None, "planted", len(text)) for i, text in synthetic_texts.items()
    ]
    skewed_df = sample_df.withColumn(
        "source", F.expr("if(doc_id % 3 = 0, 'hot', source)")
    )
    docs = skewed_df.unionByName(create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(table_path(str(tmp_path), "documents"))

    tokens_df = pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    labeled_df, line_deduped_df, doc_deduped_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in pipeline.STAGES[:-1]
    )
    assert all(
        df.dtypes == sample_df.dtypes
        for df in (labeled_df, line_deduped_df, doc_deduped_df, mixed_df)
    )
    assert rows_of(labeled_df.filter("doc_id < 0"), "lang") == [("en",)] * 5
    assert labeled_df.filter("doc_id >= 0").count() == sample_df.count()
    assert rows_of(
        line_deduped_df.filter("doc_id < -2"), "doc_id", "text", "n_chars"
    ) == [
        (-5, passage, len(passage)),
        (-3, d, len(d)),
    ]
    assert rows_of(doc_deduped_df.filter("doc_id < 0"), "doc_id") == [
        (-5,),
        (-3,),
        (-2,),
    ]
    before, after = (
        dict(df.groupBy("source").count().collect())
        for df in (doc_deduped_df, mixed_df)
    )
    assert after.pop("hot") < before.pop("hot") / 2
    assert sum(after.values()) > 0.97 * sum(before.values())
    assert rows_of(tokens_df.filter("lossless and n_tokens > 0"), "doc_id") == rows_of(
        mixed_df, "doc_id"
    )

    monkeypatch.setattr(
        pipeline, "STAGES", [(name, None) for name, _ in pipeline.STAGES]
    )
    assert (
        pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
        == tokens_df.count()
    )
    pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert (
        f"jaccard_join: {doc_deduped_df.count()} documents" in capsys.readouterr().out
    )


@pytest.mark.parametrize(("name", "stage"), pipeline.STAGES)
def test_stage_handles_edge_cases_and_duplicate_rows(spark, odd_corpus, name, stage):
    docs = queries.load(spark, odd_corpus, "documents")
    null_row_df = create_small_dataframe(spark, [(None,) * 5], DOCUMENTS_SCHEMA)
    result_df = stage(
        spark,
        with_conflicting_columns(docs.union(docs.limit(9)).union(null_row_df)),
        odd_corpus,
    )
    ids = {doc_id for (doc_id,) in result_df.select("doc_id").collect()}
    assert ids and (0 in ids) == (name != "language_id")
    if name != "bpe_encoding":
        assert result_df.dtypes == docs.dtypes


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert pipeline.run(spark, empty_corpus).collect() == []
