"""Turn raw documents into a balanced, tokenized corpus in five restartable stages.

Each stage consumes the output of the previous one. All but the last return the ``documents``
schema. Stages that run Python code on the executors configure small Arrow batches on the session.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import bpe, jaccard, language, line_dedup, mixing
from lanewise.llm.queries import load
from lanewise.llm.tasks import use_small_batches
from lanewise.session import get_session
from lanewise.sources.filesystem import Folder
from lanewise.sources.workspace import scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Guessing both the family and the language scores 0.25. Short and bilingual texts score above this.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents below the score threshold.

    A document is dropped if its text is null, contains no letters or matches none of the languages
    in the ``lang`` column of ``docs``. Unlabelled documents are scored like labelled ones.
    """
    use_small_batches(spark)
    predictions = language.identify_languages(docs, language.fit_language_model(docs))
    return (
        predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", F.col("lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left blank.

    Documents with no removed lines pass through unchanged, even if their text is null or empty.
    """
    return (
        line_dedup.remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast("bigint"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates. Texts without words are always kept."""
    use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the largest mixture that matches the tempered source weights, in schedule order.

    Overrepresented sources are downsampled to their target share. Null counts as its own source.
    """
    mixed = mixing.mix_sources(
        docs.select(*DOCUMENT_COLUMNS), mixing.compute_tempered_weights(docs)
    )
    return mixed.filter("in_mix").orderBy("position").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document and flag whether decoding is lossless. Null text yields no tokens."""
    use_small_batches(spark)
    return bpe.round_trip(docs, bpe.load_vocabulary()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) as n_tokens",
        "decoded = nvl(text, '') as lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on a data folder's ``documents`` table, writing each result as Parquet.

    Pass the ``output`` folder of an interrupted run to resume after its last completed stage.
    """
    folder = Folder(spark, output or scratch_dir(spark, "corpus"))
    folder.claim(job="corpus", documents=sf_dir)
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.table(name, lambda: stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets a table per stage"
    )
    args = parser.parse_args(arguments)
    spark = get_session()
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} documents"
        )


if __name__ == "__main__":
    main()
