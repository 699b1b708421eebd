"""Find near-duplicate embeddings at or above a cosine similarity threshold by dual-tree traversal.

Spark builds and traverses the top levels of each label's tree. Each node there, called a cell, is a
ball centred on one of its vectors. Cell pairs are pruned or accepted in full based on their covering
radii, and oversized cells are split until each undecided pair fits in one task. That task finishes
the traversal on the two cells' cover trees. Matches are counted per node, so a cluster of
near-duplicates is never expanded into individual pairs.

The result is exact, but the cost depends on the data. Pruning is ineffective when vectors are spread
evenly over many dimensions, and the work then grows quadratically with the rows per label.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
)

from touchline.functions.expressions import prevent_inlining, named_exprs
from touchline.llm.components import add_component_min_rank, union_sets
from touchline.llm.cover_tree import TOLERANCE, CoverTree, find_linked_node_pairs
from touchline.llm.rows import left_join_columns, column
from touchline.llm.workers import prepare_workers
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize

MIN_COSINE = 0.93

_MAX_CHILDREN = 32
_DEFAULT_CELL_ROWS = 4096
_MAX_CELL_VALUES = 1 << 22


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    cell_rows: int | None = None,
) -> DataFrame:
    """Add ``n_links`` (the number of other rows matched directly), ``component_id`` and ``kept``.

    Rows match if their labels are equal and their double-precision cosine similarity is at least
    ``min_cosine``; without a ``label_column``, all rows are compared. ``component_id`` is the minimum
    id in the row's connected component, and ``kept`` is true if that is the row's own id.

    A row matches nothing if its label or vector is null, or the vector is empty, zero or has a null
    or non-finite element. Vectors of different lengths never match. Duplicate rows match each other.
    ``component_id`` is null only if every id in the component is null. Existing columns with the
    same names are replaced. ``cell_rows`` overrides the cell size and does not affect the result.
    """
    if not -1 < min_cosine < 1 or cell_rows is not None and cell_rows < 1:
        raise ValueError(
            "min_cosine must lie between -1 and 1, and cell_rows be positive"
        )
    prepare_workers(vectors.sparkSession)
    row_id = column(id_column)
    label = column(label_column) if label_column else lit(0)
    key = struct(label.alias("label"), column(vector_column).alias("vector"))
    # Use a digest as the join key for results, so joins after the search avoid shuffling vectors.
    digest = unhex(md5(to_json(key)))
    points = materialize(
        vectors.select(key.alias("key"), digest.alias("digest"), row_id.alias("id"))
        .groupBy("key", "digest")
        .agg(*named_exprs(weight="count(*)", rank="min(id)"))
        .withColumn(
            "norm", prevent_inlining(expr(f"sqrt({_dot_product_sql('key', 'key')})"))
        )
        .where("key.label IS NOT NULL AND norm > 0 AND norm < double('inf')")
        .withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(
        union_all(_traverse_cell_pairs(points, min_cosine, cell_rows))
    )
    link_counts = matches.groupBy("node").agg(*named_exprs(n_links="sum(reached) - 1"))
    components = add_component_min_rank(
        points, matches.selectExpr("node AS a", "root AS b")
    )
    results = lookup_join(components, link_counts, "node").select(
        *named_exprs(key="digest", n_links="n_links", component_id="least")
    )
    component_id = coalesce("component_id", row_id)
    return left_join_columns(vectors, digest, results).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": row_id.eqNullSafe(component_id),
        }
    )


def _traverse_cell_pairs(
    points: DataFrame, min_cosine: float, cell_rows: int | None
) -> Iterator[DataFrame]:
    """Yield matches (node, reached, root): a point, its partial match count and a connected node."""
    max_angle = acos(min_cosine)
    keyed_points = points.select(
        "node",
        "weight",
        *named_exprs(space="struct(key.label, size(key.vector) AS dimensions)"),
        *named_exprs(point="struct(key.vector, norm)"),
    )
    roots = materialize(
        keyed_points.groupBy("space").agg(
            *named_exprs(cell="min(node)", size="count(*)", radius="pi()")
        )
    )
    cell_rows = cell_rows or _choose_cell_size(roots)
    members = lookup_join(
        keyed_points, roots.select("space", "cell"), "space", "inner"
    ).drop("space")
    cells = roots
    pairs = roots.selectExpr("cell AS a", "cell AS b")
    while not cells.where(f"size > {cell_rows}").isEmpty():
        members = materialize(_split(members, cells, cell_rows))
        cells = materialize(
            members.groupBy("parent", "cell").agg(
                *named_exprs(
                    size="count(*)", weight="sum(weight)", radius="max(angle)"
                ),
                *named_exprs(centre="first(if(node = cell, point, NULL), true)"),
            )
        )
        candidates = materialize(
            _expand_child_pairs(pairs, cells).where(f"apart - spread <= {max_angle!r}D")
        )
        is_full_match = expr(f"apart + spread <= {max_angle!r}D")
        yield _link_whole_cells(members, candidates.where(is_full_match))
        pairs = candidates.where(~is_full_match).select("a", "b")
        cells = lookup_join(
            cells, pairs.selectExpr("explode(array(a, b)) AS cell"), "cell", "semi"
        )
        members = members.select("node", "weight", "point", "cell")

    def match_cell_pair(pair: pa.Table) -> pa.Table:
        return _link_points(pair, min_cosine)

    pair_cells = pairs.selectExpr("*", "explode(array_distinct(array(a, b))) AS cell")
    pair_members = pair_cells.join(
        members.select("cell", "node", "weight", "point.vector"), "cell"
    )
    yield pair_members.groupBy("a", "b").applyInArrow(
        match_cell_pair, "node bigint, reached bigint, root bigint"
    )


def _choose_cell_size(roots: DataFrame) -> int:
    """Scale cell size with the square root of the largest label's row count, capped by task memory.

    A vector is shuffled once per cell paired with its own, so fewer cells mean less shuffle.
    """
    max_rows, dimensions = (
        roots.selectExpr("max(size)", "max(space.dimensions)").fillna(1).first()
    )
    target_rows = isqrt(_DEFAULT_CELL_ROWS * max(max_rows, _DEFAULT_CELL_ROWS))
    return max(min(target_rows, _MAX_CELL_VALUES // dimensions), 1)


def _split(members: DataFrame, cells: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each point to a child cell, identified by the nearest centre sampled from its cell.

    A cell within the size limit becomes its own only child.
    """
    child_count_sql = f"if(size > {cell_rows}, least(ceil(2 * size / {cell_rows}), {_MAX_CHILDREN}), 1)"
    rank_sql = (
        "row_number() OVER (PARTITION BY cell ORDER BY node <> cell, xxhash64(node))"
    )
    sampled = members.select("*", *named_exprs(place=rank_sql)).where(
        f"place <= {_MAX_CHILDREN}"
    )
    centres = (
        lookup_join(
            sampled,
            cells.select("cell", *named_exprs(wanted=child_count_sql)),
            "cell",
            "inner",
        )
        .where("place <= wanted")
        .groupBy("cell")
        .agg(*named_exprs(centres="collect_list(struct(node, point))"))
    )
    # Break ties between equidistant centres by hash, so every split produces smaller cells.
    nearest_sql = f"""array_min(transform(centres, centre -> struct(
        floor({_angle_sql("point", "centre.point")} * {10 / TOLERANCE}D) / {10 / TOLERANCE}D AS angle,
        centre.node <> node AS is_other,
        xxhash64(node, centre.node) AS lot,
        centre.node AS cell)))"""
    return (
        lookup_join(members, centres, "cell", "inner")
        .withColumn("nearest", prevent_inlining(expr(nearest_sql)))
        .selectExpr(
            "node", "weight", "point", "cell AS parent", "nearest.cell", "nearest.angle"
        )
    )


def _expand_child_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand undecided pairs into child pairs, with the angle between centres and summed radii."""
    child_sql = "struct(cell, weight, radius, centre)"
    return (
        pairs.join(cells.selectExpr("parent AS a", f"{child_sql} AS one"), "a")
        .join(cells.selectExpr("parent AS b", f"{child_sql} AS other"), "b")
        .where("a <> b OR one.cell <= other.cell")
        .select(
            *named_exprs(
                a="one.cell",
                b="other.cell",
                a_weight="one.weight",
                b_weight="other.weight",
            ),
            *named_exprs(apart=_angle_sql("one.centre", "other.centre")),
            *named_exprs(spread=f"one.radius + other.radius + {TOLERANCE}D"),
        )
    )


def _link_whole_cells(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return matches for fully matching cell pairs: one row per point and per pair of centres."""
    pair_cells = pairs.selectExpr(
        "stack(2, a, b_weight, b, if(a = b, 0, a_weight)) AS (cell, reached)"
    )
    totals = pair_cells.groupBy("cell").agg(*named_exprs(reached="sum(reached)"))
    points = lookup_join(members, totals, "cell", "inner").selectExpr(
        "node", "reached", "cell AS root"
    )
    return points.union(pairs.selectExpr("a", "0L", "b"))


def _link_points(pair: pa.Table, min_cosine: float) -> pa.Table:
    """Return matches for one undecided cell pair, which may be a cell paired with itself."""
    pair = pair.sort_by([("cell", "ascending"), ("node", "ascending")])
    nodes, weights, cells = (
        pair[name].to_numpy() for name in ("node", "weight", "cell")
    )
    vectors = (
        pc.list_flatten(pair["vector"]).to_numpy().astype(float).reshape(len(nodes), -1)
    )
    row_indices = [np.flatnonzero(cells == cell) for cell in np.unique(cells)]
    trees = [CoverTree(vectors[indices]) for indices in row_indices]
    match_counts = np.zeros(len(nodes))
    roots = np.arange(len(nodes))

    def record_matches(
        depth: int, src: int, a: np.ndarray, dst: int, b: np.ndarray
    ) -> None:
        src_level = trees[src].levels[depth]
        dst_level = trees[dst].levels[depth]
        dst_weights = np.bincount(dst_level.node_of, weights[row_indices[dst]])[b]
        counts = np.bincount(a, dst_weights, len(src_level.centres))[src_level.node_of]
        match_counts[row_indices[src]] += counts
        centres = row_indices[src][src_level.centres]
        union_sets(
            roots, row_indices[src][counts > 0], centres[src_level.node_of[counts > 0]]
        )
        union_sets(roots, centres[a], row_indices[dst][dst_level.centres[b]])

    for depth, a, b in find_linked_node_pairs(trees[0], trees[-1], min_cosine):
        record_matches(depth, 0, a, -1, b)
        if len(trees) > 1:
            record_matches(depth, -1, b, 0, a)
    matches = {
        "node": nodes,
        "reached": match_counts.astype(np.int64),
        "root": nodes[roots],
    }
    return pa.table(matches).filter(match_counts > 0)


def _dot_product_sql(a: str, b: str) -> str:
    products = f"zip_with({a}.vector, {b}.vector, (x, y) -> double(x) * y)"
    return f"aggregate({products}, 0D, (total, product) -> total + product)"


def _angle_sql(a: str, b: str) -> str:
    return f"acos(greatest(-1D, least(1D, {_dot_product_sql(a, b)} / {a}.norm / {b}.norm)))"
