"""Corpus queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). Supervised queries exclude one fold from training and
flag it as ``held_out``, so that accuracy can be evaluated from their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    chunking,
    decontamination,
    jaccard,
    language,
    masked_lm,
    mixing,
    quality,
    toxicity,
)
from vitrine.llm.corpus import prepare_corpus
from vitrine.llm.learning import in_fold
from vitrine.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, SecretScanner
from vitrine.sources.tables import table_path

# The mix is the same size as the corpus, with at most three epochs per source.
STANDARD_MIX = mixing.MixConfig(
    mixing.round_robin_weights([1, 2, 3]), budget=1.0, max_epochs=3.0
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring its schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed."""
    return chunking.remove_repeated_passages(_read_documents(spark, data_dir))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return _select_with_doc_id(
        docs, masked_lm.train_masked_model(docs).score(F.col("text"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    lexicon = toxicity.learn_lexicon(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scored = _select_with_doc_id(docs, lexicon.score(F.col("text")))
    return scored.select(
        *_prediction_columns(held_out, threshold=0.5), "n_words", "n_matches"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of regex spans."""
    spans = SecretScanner().spans(F.col("text"), with_names=True).alias("found")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    scanned = _read_documents(spark, data_dir).select("doc_id", spans)
    return scanned.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by Jaccard similarity of at least 0.85 over four-word shingles."""
    similarity = jaccard.Similarity(words=4, threshold=0.85)
    return jaccard.similarity_components(_read_documents(spark, data_dir), similarity)


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 3, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
       count(*) AS component_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains verbatim or paraphrased."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = language.learn_languages(docs.filter(~held_out))
    predictions = _select_with_doc_id(docs, model.identify(F.col("text")))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fraction of good text, training on three quarters of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = quality.train_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    bad_lines = F.filter("line_scores", lambda score: score < 0.5)
    return _select_with_doc_id(docs, model.score(F.col("text"))).select(
        *_prediction_columns(held_out, threshold=0.7),
        F.array_size("line_scores").alias("n_lines"),
        F.array_size(bad_lines).alias("n_bad_lines"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return mixing.plan_mix(read(spark, data_dir, "documents"), STANDARD_MIX)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_corpus(read(spark, data_dir, "documents"))


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_with_doc_id(docs: DataFrame, result: Column) -> DataFrame:
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
