"""Tests for the size budget shared by the per-language character n-gram models."""

import pytest

from counterweight.llm import kneser_ney, tasks
from counterweight.llm.language import fit_language_identifier
from tests.llm.corpus import generate_text


def sizes(identifier) -> list[list[int]]:
    return [list(map(len, model.shares)) for model in identifier.models]


def test_ngrams_are_pruned_only_when_total_model_size_exceeds_budget(
    spark, monkeypatch
):
    rows = [
        (generate_text(1, 50), "aa"),
        (generate_text(2, 6000, [chr(0x4E00 + n) for n in range(40)]), "bb"),
    ]
    docs_df = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    unpruned_sizes = sizes(fit_language_identifier(docs_df))
    assert (
        sizes(fit_language_identifier(docs_df, max_grams=sum(map(sum, unpruned_sizes))))
        == unpruned_sizes
    )

    for module in (kneser_ney, tasks):
        monkeypatch.setattr(module, "MAX_MODEL_BYTES", 500_000)
    with pytest.warns(UserWarning, match="do not fit"):
        pruned = fit_language_identifier(docs_df)
    small_sizes, large_sizes = sizes(tasks.share(pruned).value)
    assert (
        small_sizes == unpruned_sizes[0]
        and large_sizes[:2] == unpruned_sizes[1][:2]
        and 0 < large_sizes[3] < unpruned_sizes[1][3]
    )
