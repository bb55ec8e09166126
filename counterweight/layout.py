"""Column roles in a labelled table."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from typing import Self

MAJORITY_LABEL = 0
MINORITY_LABEL = 1
DEFAULT_SEED = 42


@dataclass(frozen=True)
class TableLayout:
    """Column names for a table's unique integer row id, numeric features and label.

    Operators treat label 1 as the minority class and label 0 as the majority class.
    """

    id: str
    features: tuple[str, ...]
    label: str

    @classmethod
    def of(cls, columns: Iterable[str], id_col: str, label_col: str) -> Self:
        """Create a layout that treats every column except the id and label as a feature."""
        return cls(
            id_col,
            tuple(name for name in columns if name not in (id_col, label_col)),
            label_col,
        )

    def within(self, columns: Collection[str]) -> Self:
        """Return a copy with only the features present in ``columns``."""
        return replace(
            self, features=tuple(name for name in self.features if name in columns)
        )

    @property
    def data_columns(self) -> tuple[str, ...]:
        """The feature and label columns, which form the deduplication key."""
        return (*self.features, self.label)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id, *self.data_columns)
