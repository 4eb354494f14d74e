"""Five-stage pipeline that builds a training mix from raw documents, persisting each stage.

Each stage takes the SparkSession, the previous stage's documents and the input table directory.
Stages preserve all columns regardless of name, accept nulls in any column, and return an empty
DataFrame for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, jaccard, language, mixing, secret_scan
from vitrine.llm.corpus import prepare_corpus
from vitrine.llm.queries import STANDARD_MIX, read
from vitrine.session import get_session
from vitrine.storage import exists, materialize, move, create_small_dataframe


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A null ``lang`` does not cause a row to be dropped. If ``lang`` is null in all rows, every text
    containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    return language.drop_unidentified(
        prepare_corpus(docs), language.learn_languages(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps one row per cluster, the one with the smallest ID. Identical rows are treated like any
    other duplicates. Texts with no words are not clustered and are always kept.
    """
    similarity = jaccard.Similarity(words=5, threshold=0.8)
    return jaccard.drop_near_duplicates(prepare_corpus(docs), similarity)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(prepare_corpus(docs), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and update ``n_chars``. Rows without secrets are unchanged."""
    return secret_scan.redact_secrets(prepare_corpus(docs), secret_scan.SecretScanner())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, emitting up to three copies numbered by ``repetition``.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    return mixing.mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to a subdirectory of ``output`` named after it.

    A checkpoint directory appears only once fully written, and stages that already have one are
    skipped. An interrupted run can therefore be resumed, but changed input requires a new
    ``output``. Returns row and character counts for the input and after each stage.
    """

    def compute_metrics(stage_name: str, docs: DataFrame) -> tuple:
        return (
            stage_name,
            *docs.agg(F.count("*"), F.zeroifnull(F.sum(F.length("text")))).first(),
        )

    docs = read(spark, sf_dir, "documents")
    metrics = [compute_metrics("input", docs)]
    for stage_name, stage in STAGES:
        checkpoint_dir = f"{output}/{stage_name}"
        if not exists(spark, checkpoint_dir):
            staging_dir = f"{checkpoint_dir}.{uuid.uuid4().hex}.draft"
            stage(spark, docs, sf_dir).write.parquet(staging_dir)
            move(spark, staging_dir, checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir)
        metrics.append(compute_metrics(stage_name, docs))
    return create_small_dataframe(
        spark, metrics, "stage string, n_rows long, n_chars long"
    )


def main() -> None:
    """Run or resume the pipeline from the command line and print per-stage metrics."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; finished ones are reused"
    )
    args = parser.parse_args()
    run_with_checkpoints(get_session(), args.tables, args.output).show()


if __name__ == "__main__":
    main()
