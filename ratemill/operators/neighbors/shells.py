"""Exact Euclidean farthest-neighbour search that prunes candidates near the centroid.

By the triangle inequality, the distance between two points is at most the sum of their distances from the
centroid. An initial search over the outermost candidates gives a lower bound on each query's k-th farthest
distance, and hence a minimum candidate radius. The query is then compared only with candidates beyond that radius.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ratemill.cluster import materialize
from ratemill.operators.neighbors.tiles import SearchRequest, Sizes, search_tiles
from ratemill.operators.ordering import top_rows
from ratemill.operators.relational import with_group_lookup
from ratemill.operators.statistics import collect_aggregates, explode_vector

OUTERMOST = 512
SHELLS = 32


def search_shells(
    queries: DataFrame, candidates: DataFrame, request: SearchRequest, sizes: Sizes
) -> DataFrame:
    """Find farthest neighbours like ``search_tiles``, pruning by radius. Every group must have candidates."""
    by, centroids = list(request.by), {}
    for key, (mean,) in sorted(
        collect_aggregates(
            explode_vector(candidates, *by), [*by, "feature"], "avg(value)"
        ).items()
    ):
        centroids.setdefault(key[:-1], []).append(mean)

    def with_radius(df: DataFrame) -> DataFrame:
        joined_df = with_group_lookup(
            df,
            by,
            [(*group, centroid) for group, centroid in centroids.items()],
            {"_centre": "array<double>"},
        )
        squared_distance_expr = "aggregate(zip_with(vector, _centre, (x, c) -> x - c), 0D, (so_far, gap) -> so_far + gap * gap)"
        return joined_df.selectExpr(
            "* EXCEPT (_centre)", f"sqrt({squared_distance_expr}) AS _radius"
        )

    candidates = materialize(with_radius(candidates))
    num_outermost = max(OUTERMOST, *(size.k + 1 for size in sizes.values()))
    outermost = top_rows(
        candidates, by, [desc("_radius"), "id"], num_outermost, "_rank"
    )
    initial_results = materialize(
        search_tiles(
            with_radius(queries).selectExpr("*", "vector AS _point"), outermost, request
        )
    )

    # Replicate each candidate to every shell that starts at or below its radius, so each query needs only one shell.
    max_radii = collect_aggregates(candidates, by, "max(_radius)")
    thicknesses = [
        (*group, (radius or 1.0) / SHELLS) for group, (radius,) in max_radii.items()
    ]
    initial_results, candidates = (
        with_group_lookup(df, by, thicknesses, {"_thickness": "double"})
        for df in (initial_results, candidates)
    )
    min_radius_expr = (
        "greatest(0D, abs(get(neighbors, _k - 1).distance) * (1 - 1e-9) - _radius)"
    )
    shell_queries = initial_results.selectExpr(
        "* EXCEPT (neighbors, _point, _radius, _thickness)",
        "_point AS vector",
        f"int({min_radius_expr} / _thickness) AS _shell",
    )
    shell_candidates = candidates.selectExpr(
        "*", "explode(sequence(0, int(_radius / _thickness))) AS _shell"
    )
    return search_tiles(
        shell_queries, shell_candidates, replace(request, by=(*by, "_shell"))
    ).drop("_shell")
