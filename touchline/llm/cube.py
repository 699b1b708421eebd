"""Blockwise balanced sampling using the cube method (Deville and Tillé, 2004).

The units' inclusion probabilities form a point in the unit cube. The flight phase runs a zero-drift
random walk that preserves the expected unit count and total size, until at most two probabilities
are fractional. Blocks are processed independently, and their undecided units are pooled for the
next round. The landing phase then rounds the last two units of each stratum.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, pmod

from touchline.llm.workers import prepare_workers
from touchline.operators.frames import union_all
from touchline.sources.scratch import materialize

BLOCK_UNITS = 256

_NUM_CONSTRAINTS = 2
_EPSILON = 1e-9
_IS_FRACTIONAL = "chance > 0 AND chance < 1"


def balanced_sample(units: DataFrame, block_units: int = BLOCK_UNITS) -> DataFrame:
    """Draw a balanced sample by resolving each unit's inclusion probability, ``chance``, to 0 or 1.

    Each unit needs a unique ``key``, a ``stratum``, that stratum's unit count ``stratum_units``, a
    ``size`` and a hash ``draw``. Block assignment and random steps depend only on the hashes, so the
    sample is deterministic across partitionings and retries. In each stratum, the total sampled size
    is within half a unit's size of its expected value, and the sampled count is within two.
    """
    if block_units < 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"block_units must be at least {2 * _NUM_CONSTRAINTS}")
    prepare_workers(units.sparkSession)
    undecided = units.withColumn("blocks", ceil(col("stratum_units") / block_units))
    decided = []
    while not decided or not undecided.isEmpty():
        blocks = undecided.withColumn("block", pmod("draw", "blocks"))
        updated = materialize(
            blocks.groupBy("stratum", "block").applyInArrow(
                _run_flight_on_block, blocks.schema
            )
        )
        decided.append(updated.where(f"NOT ({_IS_FRACTIONAL})"))
        next_block_count = ceil(col("blocks") * _NUM_CONSTRAINTS / block_units)
        undecided = updated.where(_IS_FRACTIONAL).withColumn("blocks", next_block_count)
    return union_all(decided).drop("blocks", "block")


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but at most two probabilities to 0 or 1, preserving expectations and totals.

    ``sizes`` must be sorted in descending order. Large units are resolved first, leaving small ones
    for the landing phase.
    """
    probs = _round_near_integers(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > _NUM_CONSTRAINTS:
        current = probs[undecided]
        direction = _null_space_direction(current, sizes[undecided])
        forward = 1 / np.maximum(direction / (1 - current), -direction / current).max()
        backward = 1 / np.maximum(-direction / (1 - current), direction / current).max()
        step = forward if rng.random() * (forward + backward) < backward else -backward
        probs[undecided] = _round_near_integers(current + step * direction)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few remaining probabilities, minimizing the error in total size, then in count."""
    undecided = np.flatnonzero(probs % 1)

    def rounding_error(vertex: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(vertex) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return rounded


def _null_space_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that raises the first probability, offset by the rest, weighted by p(1 - p)."""
    if sizes[1] == sizes[-1]:
        # Equal-sized units can only offset each other.
        return np.concatenate([[0, 1, -1], np.zeros(len(sizes) - 3)])
    weights = probs[1:] * (1 - probs[1:])
    weights /= weights.sum()
    deviations = sizes - weights @ sizes[1:]
    slope = deviations[0] / (weights @ deviations[1:] ** 2)
    return np.concatenate([[1], -weights * (1 + slope * deviations[1:])])


def _round_near_integers(probs: np.ndarray) -> np.ndarray:
    nearest = np.rint(probs)
    return np.where(np.abs(probs - nearest) < _EPSILON, nearest, probs)


def _run_flight_on_block(block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [("size", "descending"), ("draw", "ascending"), ("key", "ascending")]
    )
    sizes = block["size"].to_numpy().astype(float)
    rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint64).min())
    probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
