"""Approximate nearest neighbours by cosine similarity: cross-polytope LSH generates candidates for exact reranking.

Every row is indexed in each hash table. Adjacent buckets are grouped into cells, a query is shuffled only to the
cells it probes, and each task returns only its top candidates. Skewed cells are salted into tiles that together cover
all of their query-candidate pairs. The probe count is the smallest that reaches the target recall on a bounded sample
of the queries, whose true neighbours are computed by brute force over all rows.

Ids are integers. A row is dropped if its id is NULL, or its vector is NULL or zero or has a NULL or non-finite
component. Shorter vectors are padded with zeros. A query never matches its own id, ties go to the smaller id, and
matches are deduplicated by id, keeping the highest score. Empty input produces an empty result. Other columns
are ignored.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, shiftright, size

from ratemill.cluster import materialize
from ratemill.functions.arrays import matrix_to_list_array, to_matrix
from ratemill.functions.draws import DEFAULT_SEED, random_sort_key
from ratemill.llm.batches import apply_arrow_udf, concat_ranges, find_run_starts
from ratemill.llm.columns import column
from ratemill.llm.cosine import Vectors, top_k_indices
from ratemill.llm.cross_polytope import CrossPolytopes
from ratemill.operators.ordering import top_rows
from ratemill.operators.relational import anti_join

ROWS_PER_BUCKET = 4
# Target number of vector components per cell. Each side of a tile holds at most twice as many.
CELL_VALUES = 1 << 20
PROBES_PER_STEP = 1 << 17
MAX_BROADCAST_CELLS = 1_000_000
MATCH_SCHEMA = "query_id bigint, id bigint, score double"

log = logging.getLogger(__name__)


def nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.97,
    num_tables: int = 8,
    calibration_queries: int = 256,
    seed: int = DEFAULT_SEED,
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, the candidate id and ``score``.

    Queries with fewer than ``k`` matches are retried with more probes until every bucket has been searched.
    """
    if k < 1 or num_tables < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and the number of tables must be positive, and the recall above 0 and at most 1"
        )
    queries = materialize(_filter_valid_vectors(queries, id_col, vector_col))
    # Only the first k duplicates of a vector can be neighbours. Keep one more in case the query itself is among them.
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    corpus = (
        _filter_valid_vectors(candidates, id_col, vector_col)
        .withColumn("copy_no", duplicate_rank)
        .filter(f"copy_no <= {k + 1}")
    )
    corpus = materialize(corpus.select("id", "vector").distinct())
    dimension = corpus.union(queries).agg(F.max(size("vector"))).first()[0] or 1
    hash_family = CrossPolytopes.draw(
        dimension, (corpus.count() // ROWS_PER_BUCKET).bit_length(), num_tables, seed
    )
    search = _CosineSearch(
        hash_family, dimension, k, max(cell_values // dimension, ROWS_PER_BUCKET)
    )
    index = materialize(
        corpus.withColumn(
            "buckets",
            apply_arrow_udf(corpus, search.buckets, "array<bigint>", "vector"),
        )
    )

    sample = (
        queries.orderBy(random_sort_key(seed, "recall", "id"))
        .limit(calibration_queries)
        .toArrow()
    )
    num_probes = search.calibrate(index, sample, recall)
    matches = materialize(search.best(search.run(index, queries, num_probes)))
    while num_probes < 1 << hash_family.bits:
        queries = materialize(
            anti_join(
                queries,
                matches.filter(f"rank = {k}").selectExpr("query_id AS id"),
                ["id"],
            )
        )
        if not queries.count():
            break
        num_probes *= 8
        matches = materialize(
            search.best(
                matches.drop("rank").union(search.run(index, queries, num_probes))
            )
        )
    return matches.select("query_id", "rank", col("id").alias(id_col), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("bigint").alias("id"), column(vector_col).alias("vector")
    )
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


@dataclass(frozen=True)
class _CosineSearch:
    """The stages of one LSH search. Holds no DataFrames, so its methods can be serialized and run on executors."""

    family: CrossPolytopes
    dimension: int
    k: int
    cell_rows: int

    @property
    def cell_bits(self) -> int:
        return min(
            self.family.bits, (self.cell_rows // ROWS_PER_BUCKET).bit_length() - 1
        )

    def buckets(self, vectors: pa.ListArray) -> pa.ListArray:
        return matrix_to_list_array(
            self.family.buckets(Vectors.of(vectors, self.dimension).units)
        )

    def probes(
        self, unit_vectors: np.ndarray, num_probes: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(table, row offset, buckets to probe)`` for each hash table and bounded chunk of queries."""
        chunk_size = max(PROBES_PER_STEP // num_probes, 1)
        for table in range(self.family.tables):
            for offset in range(0, len(unit_vectors), chunk_size):
                yield table, offset, self.family.probes(
                    unit_vectors[offset : offset + chunk_size], table, num_probes
                )

    def calibrate(self, index: DataFrame, sample: pa.Table, recall: float) -> int:
        """Return the minimum number of probes per table that reaches the target recall on the sample."""
        ids = sample["id"].to_numpy()
        unit_vectors = Vectors.of(
            sample["vector"].combine_chunks(), self.dimension
        ).units
        exact_search = partial(self._brute_force, ids, unit_vectors)
        ground_truth = index.mapInArrow(
            exact_search, "query bigint, id bigint, score double, buckets array<bigint>"
        )
        ground_truth = top_rows(
            ground_truth, ["query"], [desc("score"), "id"], self.k
        ).toArrow()
        if not len(ground_truth):
            return 1
        unit_vectors = unit_vectors[ground_truth["query"].to_numpy()]
        true_buckets = to_matrix(ground_truth["buckets"])
        max_probes = 16
        while True:
            probes_needed = np.full(len(true_buckets), max_probes + 1)
            for table, offset, probed in self.probes(unit_vectors, max_probes):
                rows, ranks = np.nonzero(
                    probed == true_buckets[offset : offset + len(probed), [table]]
                )
                np.minimum.at(probes_needed, offset + rows, ranks + 1)
            if (
                num_probes := int(
                    np.quantile(probes_needed, recall, method="inverted_cdf")
                )
            ) <= max_probes:
                log.info(
                    "probing %d of %d buckets in each table",
                    num_probes,
                    1 << self.family.bits,
                )
                return num_probes
            max_probes *= 4

    def _brute_force(
        self,
        query_ids: np.ndarray,
        unit_vectors: np.ndarray,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(unit_vectors) else ():
            ids, scores = (
                batch["id"].to_numpy(),
                unit_vectors @ Vectors.of(batch["vector"], self.dimension).units.T,
            )
            scores[query_ids[:, None] == ids] = -np.inf
            rows = np.array(
                [top_k_indices(query_scores, ids, self.k) for query_scores in scores]
            )
            query_indices = np.arange(len(rows)).repeat(rows.shape[1])
            rows = rows.ravel()
            matches = {
                "query": query_indices,
                "id": ids[rows],
                "score": scores[query_indices, rows],
            }
            yield pa.record_batch(
                matches | {"buckets": batch["buckets"].take(rows)}
            ).filter(np.isfinite(matches["score"]))

    def run(self, index: DataFrame, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return each query's top candidates from every tile it probes."""
        candidates = index.selectExpr("id", "vector", "explode(buckets) AS bucket")
        candidates = candidates.withColumn("cell", shiftright("bucket", self.cell_bits))
        schema = f"id bigint, vector {dict(queries.dtypes)['vector']}, buckets array<bigint>, cell bigint"
        routed_queries = queries.mapInArrow(partial(self._route, num_probes), schema)
        tiled_sides = _tile_cells(routed_queries, candidates, 2 * self.cell_rows)
        routed_queries, candidates = (
            side.groupBy("cell", "visit_part", "member_part") for side in tiled_sides
        )
        return routed_queries.cogroup(candidates).applyInArrow(
            lambda left, right: self._rerank(left, right), MATCH_SCHEMA
        )

    def _route(
        self, num_probes: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offset, probed in self.probes(
                Vectors.of(batch["vector"], self.dimension).units, num_probes
            ):
                buckets = np.sort(probed).ravel()
                rows = np.arange(offset, offset + len(probed)).repeat(probed.shape[1])
                starts = find_run_starts(rows, buckets >> self.cell_bits)
                bucket_lists = pa.ListArray.from_arrays(
                    np.append(starts, len(buckets)).astype(np.int32), buckets
                )
                routed_queries = batch.take(rows[starts]).append_column(
                    "buckets", bucket_lists
                )
                yield routed_queries.append_column(
                    "cell", pa.array(buckets[starts] >> self.cell_bits)
                )

    def _rerank(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("bucket")
        query_vectors, vectors = (
            Vectors.of(side["vector"].combine_chunks(), self.dimension)
            for side in (queries, candidates)
        )
        ids = candidates["id"].to_numpy()
        candidate_buckets = candidates["bucket"].to_numpy()
        matches = {
            "query_id": [np.empty(0, np.int64)],
            "id": [np.empty(0, np.int64)],
            "score": [np.empty(0)],
        }
        for query_idx, (query_id, buckets) in enumerate(
            zip(queries["id"].to_pylist(), queries["buckets"].to_numpy())
        ):
            starts = candidate_buckets.searchsorted(buckets)
            rows = concat_ranges(
                starts, candidate_buckets.searchsorted(buckets, "right") - starts
            )
            rows = rows[ids[rows] != query_id]
            scores = query_vectors.cosines(query_idx, vectors, rows)
            top_k = top_k_indices(scores, ids[rows], self.k)
            for chunks, chunk in zip(
                matches.values(),
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]),
            ):
                chunks.append(chunk)
        return pa.table(
            {name: np.concatenate(chunks) for name, chunks in matches.items()}
        )

    def best(self, matches: DataFrame) -> DataFrame:
        """Deduplicate the matches and return the top ``k`` per query, ranked by score."""
        deduplicated = matches.groupBy("query_id", "id").agg(
            F.max("score").alias("score")
        )
        return top_rows(deduplicated, ["query_id"], [desc("score"), "id"], self.k)


def _tile_cells(
    queries: DataFrame, candidates: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each side of a cell into parts of up to about ``tile_rows``, replicated across the other side's parts."""
    sides = queries.selectExpr("cell", "true AS visit").union(
        candidates.selectExpr("cell", "false")
    )
    predicates = {"visit_parts": "visit", "member_parts": "NOT visit"}
    part_counts = (
        expr(f"count_if({predicate}) div {tile_rows} + 1 AS {name}")
        for name, predicate in predicates.items()
    )
    skewed_cells = materialize(
        sides.groupBy("cell").agg(*part_counts).filter("visit_parts * member_parts > 1")
    )
    skewed_cells = skewed_cells.hint(
        "broadcast" if skewed_cells.count() <= MAX_BROADCAST_CELLS else "merge"
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        joined = df.join(skewed_cells, "cell", "left").fillna(1, list(predicates))
        salt_expr = f"pmod(xxhash64(id, vector), {side}_parts) AS {side}_part"
        return joined.selectExpr(
            *df.columns,
            salt_expr,
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )

    return salt_and_replicate(queries, "visit", "member"), salt_and_replicate(
        candidates, "member", "visit"
    )
