"""Apply many preprocessing recipes to a table at once, computing shared prefixes only once."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratemill.cluster import SELF_SPLITTING_ROWS, run_concurrently, materialize, spread
from ratemill.functions.draws import DEFAULT_SEED
from ratemill.operators.neighbors.folds import FoldCopies
from ratemill.operators.points import POINT_ROLES, filter_variants
from ratemill.operators.relational import union_all
from ratemill.operators.split import stratified_folds
from ratemill.operators.statistics import collect_aggregates
from ratemill.tuning.steps import StepContext, Impute, Scale, Step

# The fold_no assigned to a variant's validation rows in ``PreparedVariants.for_validation``.
VALIDATION_FOLD = 1
# Once fitted, these steps are projections, which are cheaper to recompute than to checkpoint.
PROJECTING_STEPS = {Scale, Impute}
ROWS_PER_TASK = 8_192

type Recipes[Key] = Mapping[Key, Sequence[Step | None]]


@dataclass(frozen=True)
class PreparedVariants[Key]:
    """The preprocessed table, the output variant of each successful recipe, and the error of each failed one."""

    table: DataFrame
    variants: dict[Key, int]
    failures: dict[Key, str]

    @property
    def fitting(self) -> DataFrame:
        """The rows used to train models."""
        return self.table.filter("fits").drop("split", "fits")

    @property
    def real(self) -> DataFrame:
        """The non-synthetic rows, used for scoring."""
        return self.table.filter("split != 'synthetic'").drop("fits")

    @property
    def for_validation(self) -> DataFrame:
        """The training rows as fold 0 and the validation rows as :data:`VALIDATION_FOLD`."""
        train_val_df = self.table.filter("fits OR split = 'validation'")
        return train_val_df.selectExpr(
            "variant",
            "id",
            "label",
            "vector",
            f"IF(fits, 0, {VALIDATION_FOLD}) AS fold_no",
        )


class _Stage(NamedTuple):
    """An intermediate table and the output variant of each recipe prefix, ``(start, *steps so far)``."""

    table: DataFrame
    variants: dict[tuple, int]
    failures: dict[tuple, str]
    dealt: bool = False


class Preparer:
    """Runs recipes, fitting each step on the rows of ``points_df`` whose ``split`` is ``train``.

    At each position, all steps of the same type run as one Spark job. Stages cached by the previous
    call are reused as long as they contain the prefixes of all requested recipes.
    """

    def __init__(
        self,
        points_df: DataFrame,
        seed: int = DEFAULT_SEED,
        recall: float | None = None,
        folds: FoldCopies | None = None,
    ):
        self._table = points_df.selectExpr("*", "split = 'train' AS fits")
        self._seed = seed
        self._recall = recall
        self._folds = folds
        self._stages: dict[int, _Stage] = {}
        self._graphs: dict[int, tuple[int, DataFrame]] = {}

    @cached_property
    def _rows_per_variant(self) -> int:
        return max(
            collect_aggregates(self._table, ["variant"], "count(*)").values(),
            default=(0,),
        )[0]

    def prepare[Key](
        self, recipes: Recipes[Key], start_variants: Mapping[Key, int] | None = None
    ) -> PreparedVariants[Key]:
        """Run each recipe from its variant in ``start_variants`` (default 0). A ``None`` step is a no-op."""
        prefixes, failures = {
            key: (start_variants[key] if start_variants else 0,) for key in recipes
        }, {}
        stage = _Stage(
            self._table, {prefix: prefix[0] for prefix in prefixes.values()}, {}
        )
        for position, steps in enumerate(zip_longest(*recipes.values())):
            prefixes = {
                key: (*prefixes[key], step)
                for key, step in zip(recipes, steps)
                if key in prefixes
            }
            if position not in self._stages or not self._stages[
                position
            ].variants.keys() >= set(prefixes.values()):
                self._stages[position] = self._advance(
                    stage, dict.fromkeys(prefixes.values())
                )
            stage = self._stages[position]
            failures |= {
                key: stage.failures[prefix]
                for key, prefix in prefixes.items()
                if prefix in stage.failures
            }
            prefixes = {
                key: prefix for key, prefix in prefixes.items() if key not in failures
            }
        variants = {key: stage.variants[prefix] for key, prefix in prefixes.items()}
        return PreparedVariants(
            filter_variants(stage.table, set(variants.values())), variants, failures
        )

    def _advance(self, stage: _Stage, prefixes: Iterable[tuple]) -> _Stage:
        """Build the next stage by applying the last step of each prefix to its parent variant."""
        variant_ids = count(max(stage.variants.values(), default=0) + 1)
        unchanged = {
            prefix: stage.variants[prefix[:-1]]
            for prefix in prefixes
            if prefix[-1] is None
        }
        children = {
            prefix: next(variant_ids) for prefix in prefixes if prefix[-1] is not None
        }
        branches_by_type: dict[type, dict] = {}
        for prefix, child in children.items():
            branches_by_type.setdefault(type(prefix[-1]), {})[child] = (
                stage.variants[prefix[:-1]],
                prefix[-1],
            )

        context = StepContext(self._seed, self._recall)
        if stage.table is self._table and not self._recall:
            context.folds, context.graphs = self._folds, self._graphs
        jobs = (
            partial(step_type.apply, stage.table, branches, context)
            for step_type, branches in branches_by_type.items()
        )
        result_dfs = run_concurrently(stage.table.sparkSession, *jobs)
        if unchanged or not result_dfs:
            result_dfs.append(filter_variants(stage.table, unchanged.values()))
        df = union_all(result_dfs)
        num_variants = len(children) + len(unchanged)
        if (
            needs_checkpoint := len(result_dfs) > 1
            or not branches_by_type.keys() <= PROJECTING_STEPS
        ):
            num_rows = self._rows_per_variant * num_variants
            num_cores = df.sparkSession.sparkContext.defaultParallelism
            parents = sorted(stage.variants[prefix[:-1]] for prefix in prefixes)
            # A large, already repartitioned table keeps its partitioning unless variants were replicated or dropped.
            skip_shuffle = (
                stage.dealt
                and num_rows >= num_cores * SELF_SPLITTING_ROWS
                and parents == sorted(stage.variants.values())
            )
            df = materialize(
                df
                if skip_shuffle
                else spread(df, num_rows, ROWS_PER_TASK, "variant", num_variants)
            )
        failures = {
            prefix: context.failures[child]
            for prefix, child in children.items()
            if child in context.failures
        }
        succeeded = {
            prefix: child
            for prefix, child in children.items()
            if prefix not in failures
        }
        return _Stage(df, unchanged | succeeded, failures, needs_checkpoint)


def prepare_folds(
    points_df: DataFrame,
    folds: int,
    steps: Sequence[Step],
    variants: Sequence[int] = (0,),
    whole: bool = False,
    seed: int = DEFAULT_SEED,
    recall: float | None = None,
) -> PreparedVariants[tuple[int, int | None]]:
    """Fit the steps once per variant and unshuffled stratified fold, using only the other folds' rows.

    The recipe ``(variant, f)`` holds out fold f for validation. If ``whole`` is set, the recipe
    ``(variant, None)`` is fitted on all rows.
    """
    holdouts = [*range(folds), None] if whole else range(folds)
    folds_df = stratified_folds(
        filter_variants(points_df, variants), POINT_ROLES, folds, by=["variant"]
    )
    folds_df = materialize(
        spread(folds_df, points_df.count(), ROWS_PER_TASK // len(holdouts))
    )
    replicated_df = folds_df.selectExpr(
        "*", f"explode(sequence(0, {len(holdouts) - 1})) AS copy"
    ).selectExpr(
        f"variant * {len(holdouts)} + copy AS variant",
        "id",
        "label",
        "vector",
        "IF(copy = fold_no, 'validation', 'train') AS split",
    )
    start_variants = {
        (variant, fold): variant * len(holdouts) + i
        for variant in variants
        for i, fold in enumerate(holdouts)
    }
    origins = {start: divmod(start, len(holdouts)) for start in start_variants.values()}
    return Preparer(replicated_df, seed, recall, FoldCopies(folds_df, origins)).prepare(
        dict.fromkeys(start_variants, steps), start_variants
    )
