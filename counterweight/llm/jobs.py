"""Jobs that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Rows that a job marks as ``held_out`` are
excluded from training, so they can be used to evaluate the model's accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.llm.bpe import BytePairCodec
from counterweight.llm.decontamination import flag_leaks
from counterweight.llm.extraction import main_text
from counterweight.llm.jaccard import JaccardJoin
from counterweight.llm.language import fit_language_identifier
from counterweight.llm.quality import QualityModel, fit_quality_model
from counterweight.llm.repeats import remove_duplicate_substrings
from counterweight.llm.search import quantize, top_k
from counterweight.llm.token_counts import token_count
from counterweight.llm.toxicity import fit_toxicity_model
from counterweight.llm.vocabulary import Vocabulary
from counterweight.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and predict 1 if the score is at least ``QUALITY_THRESHOLD``."""
    docs = _read_documents(spark, data_dir)
    return _predict(
        docs, trained_quality_model(spark, data_dir).score("text"), QUALITY_THRESHOLD
    )


def trained_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality_model(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and predict 1 if the score is at least ``TOXICITY_THRESHOLD``."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _predict(docs, model.score("text"), TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a 75% split and predict every document's language. Rejected texts still report the closest match."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    identifier = fit_language_identifier(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), identifier.identify("text").alias("found")
    )
    return predictions.selectExpr(
        *(
            "doc_id",
            "held_out",
            "found.language AS lang_pred",
            "found.confidence AS score",
        ),
        *("found.cross_entropy", "found.rejected"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run a top-k search over all embeddings, quantised to 1/256, for each id divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantize("embedding").alias("vector")
    )
    return top_k(
        vectors.where(F.col("id") % query_every == 0), vectors, k
    ).withColumnRenamed("id", "vec_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 hashes of the ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    codec = BytePairCodec(Vocabulary.load(tokenizer))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        "octet_length(coded.packed) DIV 4 AS n_tokens",
        "sha2(coded.packed, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens."""
    counts = _read_documents(spark, data_dir).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        token_count("text", Vocabulary.load(tokenizer)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    articles = pages.select("page_id", "url", main_text("html").alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin().groups(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, returning removal counts and a hash of each remaining text."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        (_byte_count() - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with altered numbers, names or units."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return flag_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scores = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _byte_count() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
