"""Sample a bounded set of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterweight.functions.draws import random_unit
from counterweight.llm.tasks import Materializer, sanitize_text
from counterweight.operators.lookups import broadcast_if_fits


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the ``text`` and ``label`` of up to ``limit`` documents, sampled by id hash, and the sample size.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored. Both tables are
    deduplicated by id, using the mean label and the first text in binary sort order.
    """
    doc_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = store(
        doc_labels.withColumn("draw", F.expr(random_unit(0, "examples", "doc_id")))
    )
    num_rows = sample.count()
    if num_rows > limit:
        # Downsample first to keep the number of sorted rows close to the limit.
        sample = (
            sample.where(F.col("draw") < (2 * limit + 100) / num_rows)
            .orderBy("draw", "doc_id")
            .limit(limit)
        )
        num_rows = limit
    texts = docs.select("doc_id", "text").join(
        broadcast_if_fits(sample, 64 * num_rows), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
        .drop("doc_id"),
        num_rows,
    )
