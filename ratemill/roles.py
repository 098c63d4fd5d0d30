"""Column roles that identify a table's features, label and row key."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Roles:
    """Column roles. Operators pass through columns without a role unchanged.

    ``id`` names an integer column that is unique among the training rows. When several tables are
    unioned and their IDs may collide, ``scope`` names the columns that identify the source table.
    """

    features: tuple[str, ...]
    label: str = "label"
    id: str = "id"
    scope: tuple[str, ...] = ()

    def with_features(self, features: Iterable[str]) -> "Roles":
        return replace(self, features=tuple(features))

    def row_key(self, df: DataFrame) -> list[str]:
        """Return the columns that uniquely identify a row of ``df``."""
        return [name for name in self.scope if name in df.columns] + [self.id]
