"""Weighted source mixing: compute how many copies of each document to sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from touchline.functions.expressions import named_exprs
from touchline.llm.cube import BLOCK_UNITS, balanced_sample
from touchline.llm.rows import left_join_columns, column, row_digest, sanitize_text
from touchline.operators.frames import temp_column_name
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import OrderedGroups, RunningSum
from touchline.sources.scratch import materialize

MAX_COPIES = 3


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(sanitize_text(text_column), lit(r"\S+")).cast("bigint")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight), cycling ``weights`` over sources in ascending order, nulls last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    with_keys = sources.select(
        "*", *named_exprs(everyone="true", is_null="source IS NULL")
    )
    ordered = OrderedGroups.of(with_keys, ["everyone"], ["is_null", "source"])
    index = ((col("number") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), index).alias("weight")
    return ordered.scan(number=RunningSum("1")).rows().select("source", weight)


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` to (source_size, weight) rows, splitting ``share`` of the total by weight.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed to
    the other sources by weight.
    """
    cap = col("source_size").cast("double") * max_copies
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < col("weight") * size_per_weight
        num_capped, remaining_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * size_per_weight)
            )
        size_per_weight = remaining_size / uncapped_weight
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_units: int = BLOCK_UNITS,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of ``copies``.

    ``weights`` has columns (source, weight); see ``compute_source_targets``. Size defaults to the
    word count; pass ``size`` to use another measure, such as a token count. Each document gets
    target / source_size copies, rounded up or down by balanced sampling, so a source meets its
    target within half a document and preserves its mean document length. The result is
    deterministic for the same rows and ``seed``.

    A null source is treated as a regular source. Sources with no positive weight or with zero size
    are not sampled. Null text has size 0. Ids may be null or duplicated, and every duplicate row
    is counted. Existing columns with the same names are replaced.
    """
    size = (
        word_count(text_column)
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    digest = row_digest(docs, text_column)
    doc_sizes = docs.select(
        digest.alias("key"),
        column(source_column).alias("stratum"),
        size.alias("size"),
        xxhash64(lit(seed), column(id_column), column(text_column)).alias("draw"),
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(*named_exprs(repeats="count(*)"))
    )
    sources = compute_source_targets(
        _build_weighted_sources(units, weights), share, max_copies
    )

    rate = f"least(coalesce(try_divide(target, source_size), 0), {max_copies})"
    with_probabilities = lookup_join(
        units, sources, "stratum", match_nulls=True
    ).select(
        "*",
        *named_exprs(
            certain=f"floor(repeats * {rate})", chance=f"repeats * {rate} % 1"
        ),
    )
    key = temp_column_name(docs, "row")
    count_column = temp_column_name(docs, "repeats")
    unit_plan = balanced_sample(with_probabilities, block_units).select(
        *("key", "size", "source_size", "target"),
        *named_exprs(copies="certain + bigint(chance)", **{count_column: "repeats"}),
    )
    mix_plan = left_join_columns(docs.withColumn(key, digest), col(key), unit_plan)
    if not units.where("repeats > 1").isEmpty():
        mix_plan = _distribute_copies_to_duplicates(mix_plan, key, count_column)
    return mix_plan.drop(key, count_column)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``."""
    copy_numbers = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mix_plan.withColumn("copy_no", explode(copy_numbers))


def _build_weighted_sources(units: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = units.groupBy("stratum").agg(
        *named_exprs(source_size="sum(size * repeats)", stratum_units="count(*)")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(*named_exprs(weight="double(sum(weight))"))
    )
    joined = lookup_join(
        source_sizes, source_weights, {"stratum": "source"}, match_nulls=True
    )
    return materialize(joined.fillna(0, "weight"))


def _distribute_copies_to_duplicates(
    mix_plan: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Split copies as evenly as possible across duplicate rows, which are sampled as one unit."""
    row_id_column = temp_column_name(mix_plan, "place")
    rank_column = temp_column_name(mix_plan, "number")
    with_ids = materialize(
        mix_plan.withColumn(row_id_column, monotonically_increasing_id())
    )
    groups = OrderedGroups.of(
        with_ids.where(f"{count_column} > 1").select(key, row_id_column),
        [key],
        [row_id_column],
    )
    ranks = groups.scan(**{rank_column: RunningSum("1")}).rows().drop(key)
    row_copies = expr(f"(copies + coalesce({rank_column}, 1) - 1) DIV {count_column}")
    return (
        lookup_join(with_ids, ranks, row_id_column)
        .withColumn("copies", row_copies)
        .drop(row_id_column, rank_column)
    )
