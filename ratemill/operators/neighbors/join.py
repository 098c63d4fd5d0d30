"""Entry points for neighbour search."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, transform, when

from ratemill.functions.sql import quote
from ratemill.operators.neighbors.metrics import get_metric
from ratemill.operators.neighbors.routing import search_cells
from ratemill.operators.neighbors.shells import search_shells
from ratemill.operators.neighbors.tiles import (
    BLOCK_ROWS,
    SearchRequest,
    group_sizes,
    search_tiles,
)
from ratemill.operators.points import to_points
from ratemill.roles import Roles

log = logging.getLogger("ratemill")

# Tiling replicates each row once per block of the other side. Above this many blocks per side, clustering is cheaper.
TILED_BLOCKS = 4
SLOW_BLOCKS = 32


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    request: SearchRequest,
    metric: str | Column,
    recall: float | None,
) -> DataFrame:
    """Run the cheapest search strategy that suits the request and the group sizes."""
    active_queries = queries.filter("_k IS NOT NULL")
    sizes = group_sizes(active_queries, candidates, request.by)
    if sizes and all(size.candidates for size in sizes.values()):
        num_blocks = (
            max(min(size.queries, size.candidates) for size in sizes.values())
            / request.block_rows
        )
        if (
            request.farthest
            and num_blocks > 1
            and isinstance(metric, str)
            and metric == "euclidean"
        ):
            return search_shells(active_queries, candidates, request, sizes)
        if num_blocks > SLOW_BLOCKS and not recall:
            log.warning(
                "an exact neighbour search on this many rows is slow; give a recall to approximate it"
            )
        if recall or (num_blocks > TILED_BLOCKS and not request.farthest):
            return search_cells(
                queries if request.self_join else active_queries,
                candidates,
                request,
                sizes,
                recall,
            )
    return search_tiles(active_queries, candidates, request, sizes)


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int | Column,
    metric: str | Column = "euclidean",
    *,
    only: str | None = None,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    exclude_self: bool = False,
    farthest: bool = False,
    outside: str | None = None,
    having: str | None = None,
    recall: float | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replace each query's ``vector`` with ``neighbors``, its k nearest candidates of the same variant.

    Both inputs are point tables. ``neighbors`` holds ``(distance, id, *carry)`` structs sorted by distance, with
    ties broken by the smaller id; it has fewer than k entries only if there are too few candidates. The other
    query columns are preserved and must uniquely identify the query. Both inputs are scanned more than once,
    most often in a self-join, so checkpoint any input that is expensive to compute.

    ``k`` and ``metric`` may be columns, to vary per query. A candidate must match the query on the ``by``
    columns and differ from it on the integer column ``outside``. With ``having``, a query produces one row per
    missing feature, with the feature index in a column of that name. Candidates for that row must have the
    feature, which is returned as ``value``. The predicate ``only`` restricts the search to matching queries.
    Unlike filtering beforehand, it lets an exact self-join store the table only once.

    The search is exact unless ``recall`` sets the target fraction of true neighbours. A large exact search
    prunes regions that can't contain a neighbour, but in high dimensions few are pruned and the compute cost
    stays nearly quadratic, so set a recall for tables with many millions of rows.
    """
    if isinstance(k, int) and k < 1:
        raise ValueError("k must be at least 1")
    if isinstance(metric, str):
        get_metric(metric)
    if outside and having:
        raise ValueError("outside and having can't be combined")
    if recall is not None and (farthest or not 0 < recall <= 1):
        raise ValueError(
            "recall must lie in (0, 1], and applies to nearest neighbours only"
        )
    self_join = queries is candidates and not (only and recall)
    request = SearchRequest(
        ("variant", *by),
        tuple(carry),
        exclude_self,
        farthest,
        outside,
        having,
        block_rows,
        self_join,
    )
    k_col = when(expr(only), k) if only else lit(k)
    queries = queries.withColumns({"_k": k_col.cast("int"), "_metric": lit(metric)})
    required_cols = dict.fromkeys(
        [*request.by, "id", "vector", *carry, *filter(None, [outside])]
    )
    candidates = candidates.select(*map(quote, required_cols))
    result = _search(queries, candidates, request, metric, recall)
    if farthest:
        with_abs_distances = transform(
            "neighbors", lambda x: x.withField("distance", F.abs(x["distance"]))
        )
        result = result.withColumn("neighbors", with_abs_distances)
    return result.drop("_k", "_metric")


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    roles: Roles,
    k: int,
    metrics: Sequence[str] = ("euclidean",),
    **options,
) -> DataFrame:
    """Return one row per metric, query and neighbour, with 1-based ``neighbor_rank``, ``neighbor_id`` and ``distance``.

    All metrics share one shuffle. ``options`` are passed to :func:`nearest`.
    """
    by = options.get("by", ())
    scope_cols = roles.row_key(queries)[:-1]
    query_points = to_points(queries, roles, *scope_cols, *by).withColumn(
        "metric", explode(lit(list(metrics)))
    )
    matches = nearest(
        query_points, to_points(candidates, roles, *by), k, col("metric"), **options
    )
    edges = matches.selectExpr("*", "posexplode(neighbors) AS (place, neighbor)")
    return edges.selectExpr(
        "metric",
        *map(quote, scope_cols),
        f"id AS {quote(roles.id)}",
        "place + 1 AS neighbor_rank",
        "neighbor.id AS neighbor_id",
        "neighbor.distance",
    )
