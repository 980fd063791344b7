"""Expected remaining steps in absorbing Markov chains, solved for many chains in parallel."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-13
_PLAIN_PASSES = 200
_EXTRAPOLATED_PASSES = 30

Step = Callable[[np.ndarray], np.ndarray]


def expected_steps(transitions: DataFrame, *, max_passes: int = 200_000) -> DataFrame:
    """Solve E(a) = sum over b of p(a, b) * (1 + E(b)) from transition counts.

    ``transitions`` has ``chain``, ``state``, ``next_state`` (null on absorption) and ``count``.
    Returns ``chain``, ``state``, ``visits`` and ``expected_steps``.

    Each chain's vector E is solved by fixed-point iteration. Memory and time per iteration are
    linear in the number of distinct transitions, regardless of their counts. The job fails if a
    chain has not converged after ``max_passes`` iterations.
    """

    def solve(table: pa.Table) -> pa.Table:
        return _solve_chain(table, max_passes)

    input_df = transitions.select("chain", "state", "next_state", "count")
    output_template = input_df.selectExpr(
        "chain", "state", "count AS visits", "count / 1 AS expected_steps"
    )
    return input_df.groupBy("chain").applyInArrow(solve, output_template.schema)


def _solve_chain(transitions: pa.Table, max_passes: int) -> pa.Table:
    states = transitions.group_by("state").aggregate([("count", "sum")])
    visits = states["count_sum"].to_numpy()
    non_terminal = transitions.filter(transitions["next_state"].is_valid())
    source_idx, target_idx = (
        pc.index_in(non_terminal[column], states["state"]).to_numpy()
        for column in ("state", "next_state")
    )
    counts = non_terminal["count"].to_numpy()
    is_self_loop = source_idx == target_idx
    # Eliminate self-loops analytically by renormalizing over each state's other transitions.
    exit_counts = visits - np.bincount(
        source_idx[is_self_loop], counts[is_self_loop], len(visits)
    )
    probabilities = np.where(is_self_loop, 0, counts / exit_counts[source_idx])
    expected = _solve_fixed_point(
        np.bincount(source_idx, counts, len(visits)) / exit_counts,
        lambda values: np.bincount(
            source_idx, probabilities * values[target_idx], len(visits)
        ),
        max_passes,
    )
    chain = transitions["chain"].take(np.zeros(len(visits), int))
    return pa.table(
        {
            "chain": chain,
            "state": states["state"],
            "visits": visits,
            "expected_steps": expected,
        }
    )


def _solve_fixed_point(constant: np.ndarray, step: Step, max_passes: int) -> np.ndarray:
    values = constant
    for _ in range(0, max_passes, _PLAIN_PASSES + _EXTRAPOLATED_PASSES):
        for _ in range(_PLAIN_PASSES):
            previous_values = values
            values = constant + step(values)
            if np.allclose(values, previous_values, rtol=_TOLERANCE, atol=0):
                return values
        values = previous_values + _gmres_correction(values - previous_values, step)
    raise ArithmeticError(
        f"the expected steps have not settled after {max_passes} passes"
    )


def _gmres_correction(residual: np.ndarray, step: Step) -> np.ndarray:
    """Run one GMRES cycle to accelerate fixed-point iteration, which is slow for very long walks."""
    basis = [residual / np.linalg.norm(residual)]
    images = []
    while True:
        images.append(basis[-1] - step(basis[-1]))
        next_vector = images[-1]
        for basis_vector in basis:
            next_vector = next_vector - (next_vector @ basis_vector) * basis_vector
        if len(basis) == _EXTRAPOLATED_PASSES or np.linalg.norm(next_vector) < 1e-10:
            weights = np.linalg.lstsq(np.transpose(images), residual, rcond=None)[0]
            return weights @ basis
        basis.append(next_vector / np.linalg.norm(next_vector))
