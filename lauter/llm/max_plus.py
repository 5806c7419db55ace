"""Find the best path through each chain of max-plus matrices with a parallel scan, so no task loads a whole chain.

Entry (i, j) of a matrix is the maximum weight of a path that enters that step in state i and leaves it in state j.
The product of two matrices, with max as addition and + as multiplication, gives those weights across both steps.
The product is associative, so blocks of steps are multiplied independently, the best path is found over the block
products, and each block then backtracks its own segment of that path.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from lauter.sources.files import materialize

STEPS_PER_BLOCK = 256

MATRIX_TYPE = "array<array<double>>"


def best_paths(steps: DataFrame, steps_per_block: int = STEPS_PER_BLOCK) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each step on its chain's best path.

    ``steps`` needs ``chain``, ``step`` and ``matrix`` columns. A path starts in state 0 and can end in any state.
    A task holds one block's matrices or one chain's block products.
    """
    sorted_steps = sort_array(collect_list(struct("step", "matrix"))).alias("parts")
    blocks = steps.groupBy(
        "chain", floor(col("step") / steps_per_block).alias("block")
    ).agg(sorted_steps)
    blocks = materialize(blocks.withColumnRenamed("block", "step"))
    chains = (
        blocks.withColumn("matrix", _max_plus_product(col("parts.matrix")))
        .groupBy("chain")
        .agg(sorted_steps)
    )
    block_states = _backtrack_spans(
        chains.withColumns({"entry": lit(0), "exit": lit(None).cast("int")})
    )
    return _backtrack_spans(blocks.join(block_states, ["chain", "step"]))


def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two matrices."""
    return np.array([(row[:, None] + right).max(axis=0) for row in left])


def best_states(
    matrices: list[np.ndarray], entry: int, exit_state: int | None
) -> list[int]:
    """Return the Viterbi path: the states before, between and after the matrices. Ties go to the lowest state."""
    scores = [np.where(np.arange(len(matrices[0])) == entry, 0.0, -np.inf)]
    for matrix in matrices:
        scores.append(multiply(scores[-1][None], matrix)[0])
    states = [int(scores[-1].argmax()) if exit_state is None else exit_state]
    for matrix, prev_scores in zip(reversed(matrices), reversed(scores[:-1])):
        states.append(int((prev_scores + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def _max_plus_product(matrices: Column) -> Column:
    @arrow_udf(MATRIX_TYPE)
    def multiply_batch(rows: pa.Array) -> pa.Array:
        products = [
            reduce(multiply, map(np.array, row.as_py())).tolist() for row in rows
        ]
        return pa.array(products, pa.list_(pa.list_(pa.float64())))

    return multiply_batch(matrices)


def _backtrack_spans(spans: DataFrame) -> DataFrame:
    """Derive the ``entry`` and ``exit`` state of each step in ``parts`` from those of the enclosing span."""

    @arrow_udf("array<int>")
    def decode_batch(
        rows: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        matrices = (list(map(np.array, row.as_py())) for row in rows)
        return pa.array(
            map(
                best_states, matrices, entry_states.to_pylist(), exit_states.to_pylist()
            ),
            pa.list_(pa.int32()),
        )

    def attach_states(step: Column, i: Column) -> Column:
        return struct(
            step.alias("step"),
            col("states")[i].alias("entry"),
            col("states")[i + 1].alias("exit"),
        )

    decoded = spans.withColumn("states", decode_batch("parts.matrix", "entry", "exit"))
    return decoded.select("chain", inline(transform("parts.step", attach_states)))
