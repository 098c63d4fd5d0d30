"""DuckDB SQL fragments shared by the jobs' reference implementations. They favour clarity over speed."""

from collections.abc import Sequence

from ratemill.plans.records import DOMINANT_CODE, FEATURES, LEVELS


def render_per_column(
    template: str, cols: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Render the template once per column, replacing every ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in cols)


def without_nan(expr: str) -> str:
    """Replace NaN with NULL. Compares as text because DuckDB may optimise ``isnan`` away using Parquet statistics."""
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def long(source: str, cols: Sequence[str] = FEATURES) -> str:
    return f"(FROM {source} UNPIVOT INCLUDE NULLS (v FOR feature IN ({render_per_column('@', cols)})))"


def pivot_wide(source: str, key: str, cols: Sequence[str] = FEATURES) -> str:
    return f"""(SELECT {key}, {render_per_column("max(v) FILTER (feature = '@') AS @", cols)} FROM {source} GROUP BY ALL)"""


CODES = {
    name: f"list_position({list(levels)}, {name}) - 1"
    for name, levels in LEVELS.items()
}
CODES["x30"] = f"x30 = '{DOMINANT_CODE}'"

RAW = "(SELECT 'train' AS dataset, * FROM train_raw UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_raw)"
_NUMBERS = ", ".join(
    without_nan(f"({CODES.get(name, name)})::DOUBLE") + f" AS {name}"
    for name in FEATURES
)
ENCODED = f"(SELECT dataset, id, rate, {_NUMBERS} FROM {RAW})"
ENCODED_TRAIN = f"(FROM {ENCODED} WHERE dataset = 'train')"
PREPARED = f"(SELECT dataset, id, rate, {render_per_column('@::DOUBLE AS @')} FROM {RAW.replace('_raw', '_prepared')})"
IS_COMPLETE = render_per_column("@ IS NOT NULL", separator=" AND ")

# Distance expressions between two rows aliased as a and b.
DISTANCES = {
    "euclidean": f"sqrt({render_per_column('(a.@ - b.@) * (a.@ - b.@)', separator=' + ')})",
    "manhattan": render_per_column("abs(a.@ - b.@)", separator=" + "),
    "chebyshev": f"greatest({render_per_column('abs(a.@ - b.@)')})",
}
NAN_EUCLIDEAN_DISTANCE = f"sqrt({len(FEATURES)} * list_avg([{render_per_column('(a.@ - b.@) * (a.@ - b.@)')}]))"


def with_folds(source: str, n_folds: int) -> str:
    rank = "row_number() OVER (PARTITION BY rate ORDER BY id) - 1"
    return f"(SELECT *, ({n_folds} * ({rank}) // count(*) OVER (PARTITION BY rate))::INT AS fold_no FROM {source})"


def neighbors(
    queries: str,
    candidates: str,
    k: int,
    metric: str = "euclidean",
    where: str = "true",
) -> str:
    return f"""(
        SELECT '{metric}' AS metric, a.id, b.id AS neighbor_id, b.rate AS neighbor_rate,
               {DISTANCES[metric]} AS distance,
               (row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id))::INT AS neighbor_rank
        FROM {queries} a, {candidates} b WHERE {where} QUALIFY neighbor_rank <= {k})"""


def outlier_factors(source: str) -> str:
    return f"""(
        WITH edges AS MATERIALIZED {neighbors(source, source, 20, where="a.id != b.id")},
        radii AS (SELECT id AS neighbor_id, max(distance) AS radius FROM edges GROUP BY id),
        densities AS (
            SELECT id, 1 / (avg(greatest(distance, radius)) + 1e-10) AS density
            FROM edges JOIN radii USING (neighbor_id) GROUP BY id)
        SELECT edges.id, avg(other.density) / max(own.density) AS lof
        FROM edges JOIN densities own USING (id) JOIN densities other ON other.id = neighbor_id GROUP BY ALL)"""


def posteriors(log_scores: str) -> str:
    """Convert ``(model, id, class_label, score)`` log scores to class probabilities with a softmax."""
    return f"""(
        SELECT model, id, class_label, odds / sum(odds) OVER (PARTITION BY model, id) AS probability,
               row_number() OVER (PARTITION BY model, id ORDER BY score DESC, class_label) = 1 AS is_predicted
        FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY model, id)) AS odds FROM {log_scores}))"""


def gaussian_posteriors(cells: str) -> str:
    """Compute Gaussian naive Bayes posteriors from long-format ``(model, fits, id, rate, feature, v)`` rows.

    Each model is fitted on the rows where ``fits`` is true and scores the remaining rows.
    """
    return posteriors(f"""(
        WITH cells AS MATERIALIZED (FROM {cells}),
        smoothing AS (
            SELECT model, 1e-9 * max(variance) AS extra
            FROM (SELECT model, feature, var_pop(v) AS variance FROM cells WHERE fits GROUP BY ALL) GROUP BY ALL),
        fitted AS (
            SELECT model, feature, rate AS class_label, count(*) AS n, avg(v) AS mean,
                   var_pop(v) + max(extra) AS variance
            FROM cells JOIN smoothing USING (model) WHERE fits GROUP BY ALL)
        SELECT model, id, class_label, ln(max(n)) - sum(ln(variance) + (v - mean) ** 2 / variance) / 2 AS score
        FROM cells JOIN fitted USING (model, feature) WHERE NOT fits GROUP BY ALL)""")


def median_imputed_and_standardised(cells: str) -> str:
    return f"""(
        WITH given AS MATERIALIZED (FROM {cells}),
        medians AS (SELECT model, feature, median(v) AS middle FROM given WHERE fits GROUP BY ALL),
        filled AS (SELECT * REPLACE (coalesce(v, middle) AS v) FROM given JOIN medians USING (model, feature)),
        scales AS (SELECT model, feature, avg(v) AS centre, stddev_pop(v) AS spread FROM filled WHERE fits GROUP BY ALL)
        SELECT model, fits, id, rate, feature, (v - centre) / if(spread = 0, 1, spread) AS v
        FROM filled JOIN scales USING (model, feature))"""
