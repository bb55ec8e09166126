"""Fit a generative model to a mixed-type table once, then sample any number of synthetic rows."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from counterweight.layout import DEFAULT_SEED
from counterweight.sources import files
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import materialize
from counterweight.synthesis.adversarial import (
    AdversarialModel,
    Choices,
    train_adversarial,
)
from counterweight.synthesis.codec import ColumnCodec, TableCodec
from counterweight.synthesis.copula import Copula, Mixture, fit_copulas
from counterweight.synthesis.marginals import Marginal, fit_marginals
from counterweight.synthesis.perceptron import Perceptron
from counterweight.synthesis.sampling import draw_rows

METHODS = ("copula", "adversarial")
DEFAULT_TRAINING_PASSES = 300
DEFAULT_SAMPLE_COUNT = 10_000
MIN_TRAINING_ROWS = 2

_MODEL_FILE = "model.json"
_DICTIONARY = "dictionary"
_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        TableCodec,
        ColumnCodec,
        Marginal,
        Copula,
        Mixture,
        AdversarialModel,
        Choices,
        Perceptron,
    )
}


@dataclass(frozen=True)
class SynthesisSettings:
    """Training settings for a synthesizer.

    ``effort`` is the number of training passes: maximum iterations for the copula, epochs for the adversarial network.
    ``components`` is the number of Gaussians in the copula; it defaults to as many as the data supports, up to eight.
    ``overrides`` maps column names to semantic types that replace the inferred ones.
    """

    method: str = "copula"
    effort: int = DEFAULT_TRAINING_PASSES
    seed: int = DEFAULT_SEED
    components: int | None = None
    overrides: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(
                f"Unknown synthesis method '{self.method}'; choose one of: {', '.join(METHODS)}"
            )
        if self.effort < 1:
            raise ValueError(
                f"The training effort must be at least 1, not {self.effort}."
            )
        if self.components is not None and self.components < 1:
            raise ValueError(
                f"A copula needs at least 1 component, not {self.components}."
            )


DEFAULT_SYNTHESIS = SynthesisSettings()


@dataclass(frozen=True)
class Synthesizer:
    """A fitted tabular model. With fewer than ``MIN_TRAINING_ROWS`` rows, ``model`` is None and samples are empty."""

    codec: TableCodec
    model: Copula | AdversarialModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_column: str,
        settings: SynthesisSettings = DEFAULT_SYNTHESIS,
    ) -> Self:
        """Infer the type of every column except the unique ``id_column``, and fit their joint distribution.

        NaN and infinite values are treated as missing.
        """
        return cls.fit_at_efforts(df, id_column, [settings.effort], settings)[
            settings.effort
        ]

    @classmethod
    def fit_at_efforts(
        cls,
        df: DataFrame,
        id_column: str,
        pass_counts: Collection[int],
        settings: SynthesisSettings = DEFAULT_SYNTHESIS,
    ) -> dict[int, Self]:
        """Fit one synthesizer per training pass count. Adversarial models are snapshots of a single training run."""
        df = materialize(df)
        codec = TableCodec.fit(df, id_column, settings.overrides)
        if codec.size < MIN_TRAINING_ROWS:
            return {num_passes: cls(codec, None) for num_passes in pass_counts}
        if not codec.modelled:
            raise ValueError("Every column is an id, so there is nothing to learn.")
        training_df = codec.encode(df, id_column, settings.seed)
        marginals = fit_marginals(training_df, {0: len(codec.modelled)})
        if settings.method == "adversarial":
            discrete_indices = [
                index
                for index, column in enumerate(codec.modelled)
                if column.is_discrete
            ]
            models = train_adversarial(
                training_df,
                marginals[0],
                codec.size,
                pass_counts,
                discrete_indices,
                settings.seed,
            )
        else:
            models = {
                num_passes: fit_copulas(
                    training_df,
                    marginals,
                    {0: codec.size},
                    num_passes,
                    settings.seed,
                    settings.components,
                )[0]
                for num_passes in pass_counts
            }
        return {num_passes: cls(codec, model) for num_passes, model in models.items()}

    def sample(
        self, spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Generate rows with a 1-based ``sample_no`` and the fitted columns, preserving types, ranges and precision."""
        samples_df = draw_rows(
            spark, {0: self.model} if self.model else {}, {0: num_rows}, seed
        )
        return self.codec.decode(samples_df.drop("model_id"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as plain JSON, which unlike a pickle is safe to load from a shared directory."""
        if self.codec.dictionary is not None:
            OutputFolder(spark, model_dir).write_table(
                _DICTIONARY, self.codec.dictionary
            )
        payload = [replace(self.codec, dictionary=None), self.model]
        files.write_json(
            spark, files.join_path(model_dir, _MODEL_FILE), _serialize(payload)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        payload = files.read_json(spark, files.join_path(model_dir, _MODEL_FILE))
        if payload is None:
            raise FileNotFoundError(f"No saved synthesizer in {model_dir}")
        codec, model = _deserialize(payload)
        if any(column.is_discrete for column in codec.columns):
            codec = replace(
                codec, dictionary=OutputFolder(spark, model_dir).read_table(_DICTIONARY)
            )
        return cls(codec, model)


def _serialize(value: Any) -> Any:
    if is_dataclass(value):
        serialized_fields = {
            field_def.name: _serialize(getattr(value, field_def.name))
            for field_def in fields(value)
        }
        return {"class": type(value).__name__, "fields": serialized_fields}
    if isinstance(value, np.ndarray):
        return {"array": value.tolist(), "dtype": value.dtype.name}
    return (
        [_serialize(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _deserialize(value: Any) -> Any:
    match value:
        case {"class": class_name, "fields": serialized_fields}:
            return _SERIALIZABLE_CLASSES[class_name](
                **{
                    key: _deserialize(field_value)
                    for key, field_value in serialized_fields.items()
                }
            )
        case {"array": items, "dtype": dtype}:
            return np.array(items, dtype=dtype)
        case list():
            return [_deserialize(item) for item in value]
        case _:
            return value
