"""A single exact neighbour search shared by all cross-validation copies of a table.

A row's neighbours in a copy are its nearest neighbours in the full table, excluding the copy's held-out fold.
Over-fetching nearly always leaves enough after that filter, and rows left with too few are searched again.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ratemill.cluster import materialize
from ratemill.operators.neighbors.join import nearest
from ratemill.operators.points import POINT_KEY, PerVariant, per_variant
from ratemill.operators.relational import with_group_lookup, shuffle_join

EXTRA_NEIGHBORS = 3


@dataclass(frozen=True)
class FoldCopies:
    """Cross-validation copies of ``points``. ``origins`` maps each to its source variant and held-out ``fold_no``."""

    points: DataFrame
    origins: Mapping[int, tuple[int, int]]

    def renumbered(self, parents: Mapping[int, int]) -> "FoldCopies":
        """Return the same copies with new ids. ``parents`` maps each new id to the current one."""
        return FoldCopies(
            self.points,
            {child: self.origins[parent] for child, parent in parents.items()},
        )

    def _with_origins(self, df: DataFrame) -> DataFrame:
        origins = [(copy, *origin) for copy, origin in self.origins.items()]
        return with_group_lookup(
            df, ["copy"], origins, {"variant": "int", "fold_no": "int"}
        )

    def nearest(
        self,
        keys: DataFrame,
        k: PerVariant,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """For each (copy, id) in ``keys``, return the label and the k nearest other rows in that copy."""
        # Each neighbour list includes the query row itself until the final step.
        min_k = (k if isinstance(k, int) else max(k.values())) + 1
        fetch_k = 2 * min_k + EXTRA_NEIGHBORS
        columns = ["copy", "label", "id", "neighbors"]
        search = partial(
            nearest, candidates=self.points, by=by, carry=[*carry, "fold_no"]
        )
        requested = self._with_origins(
            keys.selectExpr("variant AS copy", "id")
        ).groupBy(*POINT_KEY)
        # The search uses a query's columns as its key, so serialize the copy ids into a single scalar.
        requested = requested.agg(
            expr("to_json(sort_array(collect_set(copy))) AS copies")
        )
        queries = materialize(
            shuffle_join(
                self.points.select(*POINT_KEY, "label", "vector"), requested, POINT_KEY
            )
        )
        matches = materialize(search(queries, k=fetch_k))
        matches = matches.selectExpr(
            "explode(from_json(copies, 'array<int>')) AS copy",
            "label",
            "id",
            "neighbors",
        )
        result = self._with_origins(matches).selectExpr(
            "* EXCEPT (neighbors)",
            f"size(neighbors) < {fetch_k} AS exhausted",
            "filter(neighbors, one -> one.fold_no != fold_no) AS neighbors",
        )
        complete = expr(f"exhausted OR size(neighbors) >= {min_k}")
        result, retry_keys = result.filter(complete).select(columns), result.filter(
            ~complete
        ).select(*POINT_KEY, "copy", "fold_no")
        if not retry_keys.isEmpty():
            retry_queries = materialize(
                shuffle_join(queries.drop("copies"), retry_keys.distinct(), POINT_KEY)
            )
            result = result.union(
                search(retry_queries, k=min_k, outside="fold_no").select(columns)
            )
        non_self = F.filter(
            F.slice("neighbors", 1, per_variant(k) + 1), lambda x: x["id"] != col("id")
        )
        return result.withColumnRenamed("copy", "variant").withColumn(
            "neighbors", F.slice(non_self, 1, per_variant(k))
        )
