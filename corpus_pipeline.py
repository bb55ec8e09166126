"""Turn raw documents into tokenized training data: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages except the last preserve the input columns, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.llm.bpe import BytePairCodec
from counterweight.llm.decontamination import drop_leaks
from counterweight.llm.jaccard import JaccardJoin
from counterweight.llm.jobs import QUALITY_THRESHOLD, trained_quality_model
from counterweight.llm.repeats import remove_duplicate_substrings
from counterweight.llm.tasks import with_join_hint
from counterweight.llm.vocabulary import Vocabulary
from counterweight.sources.scratch import materialize, materialized
from counterweight.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose quality score meets the threshold. Null or empty text scores the positive class prior."""
    return docs.where(
        trained_quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate rows that share an id.

    Documents with no words and rows with a null id never match as near-duplicates and are retained.
    """
    id_counts_df = (
        JaccardJoin()
        .groups(docs)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates_df = materialize(
        id_counts_df.where("doc_id != component_id OR count > 1")
    )
    packed_df = docs.select("doc_id", F.struct("*").alias("row"))
    unique_df = packed_df.join(
        with_join_hint(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_df = packed_df.join(
        with_join_hint(duplicates_df.where("doc_id = component_id").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduped_df = repeated_df.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return unique_df.unionByName(deduped_df).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes, on character boundaries, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Rows with no removals, including null or empty text, are unchanged.
    """
    # Pack the other columns into a struct to avoid name collisions with the columns the operator adds.
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduped_df = remove_duplicate_substrings(packed_df, whole_characters=True)
    remaining_df = deduped_df.where(
        "NOT exists(removed, span -> span.end - span.start = octet_length(text))"
    )
    columns = {name: F.col("others")[name] for name in docs.columns}
    has_removals = F.size("removed") > 0
    deduped_text = F.col("kept").cast("string")
    columns["text"] = F.when(has_removals, deduped_text).otherwise(F.col("text"))
    if "n_chars" in columns:
        n_chars = F.length(deduped_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(has_removals, n_chars).otherwise(columns["n_chars"])
    return remaining_df.select([column.alias(name) for name, column in columns.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are retained."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null or empty text produces no tokens."""
    encoded_df = docs.select(
        "doc_id", BytePairCodec(Vocabulary.load()).encode("text").alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    *cleaning_stages, (_, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(last_stage(spark, docs, sf_dir))
