"""Ridge-penalized Poisson regression of failure counts on categorical factors.

Spark ML's generalized linear model solves for all levels on one machine, which limits it to 4,096. This solver has
no such limit. The highest-cardinality factor, usually the drive model, is profiled out: given the other effects,
each of its levels is a one-dimensional problem that is solved within a task. Newton's method then optimizes the
remaining *shared* effects, with one Spark job per step to sum their gradient and the Hessian block of the most
common ones. If that block does not cover every shared effect, the step is solved by preconditioned conjugate
gradient, with one job per Hessian-vector product.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.sources import storage

# Number of shared effects in the dense Hessian block. This affects the number of Spark jobs, not the result.
_PRECONDITIONER_BLOCK_SIZE = 256
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 2.0
# With no failures the likelihood has no maximum, so the rate falls back to
# 0.5 / (days observed + _PRIOR_DAYS). The prior equals 50 drive-years.
_PRIOR_DAYS = 18_250

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RateFit:
    """Fitted model in which a cell's log daily rate is ``intercept`` plus the ``effect`` of each of its levels.

    ``effects`` has the columns ``factor``, ``level``, ``days_observed``, ``failures`` and ``effect``.
    """

    intercept: float
    effects: DataFrame


def fit_rates(cells: DataFrame, penalties: Mapping[str, float]) -> RateFit:
    """Maximize the Poisson log-likelihood with a per-factor L2 penalty of ``penalty / 2 * sum(effect ** 2)``.

    ``cells`` has one row per combination of levels: a non-null string column for each factor in ``penalties``,
    ``days_observed`` and ``failures``. It is read several times, so it should be materialized.
    """
    sum_aggs = [F.sum(name).alias(name) for name in ("days_observed", "failures")]
    by_factor = cells.unpivot(
        ["days_observed", "failures"], list(penalties), "factor", "level"
    )
    levels = by_factor.groupBy("factor", "level").agg(*sum_aggs)
    factors = (
        levels.groupBy("factor").agg(F.count("*").alias("levels"), *sum_aggs).collect()
    )
    if not factors or not factors[0].failures:
        days = factors[0].days_observed if factors else 0
        return RateFit(
            math.log(0.5 / (days + _PRIOR_DAYS)),
            levels.withColumn("effect", F.lit(0.0)),
        )

    profiled_factor, *shared_factors = sorted(
        factors, key=lambda row: (-row.levels, row.factor)
    )
    shared_levels = levels.where(F.col("factor") != profiled_factor.factor).toArrow()
    shared_levels = shared_levels.sort_by(
        [
            ("days_observed", "descending"),
            ("factor", "ascending"),
            ("level", "ascending"),
        ]
    )
    keys = list(
        zip(shared_levels["factor"].to_pylist(), shared_levels["level"].to_pylist())
    )
    problem = _Problem(
        positions={key: position for position, key in enumerate(keys, start=1)},
        shared_factors=[row.factor for row in shared_factors],
        penalty=penalties[profiled_factor.factor],
    )
    # The collected list is bounded: a profiled level has at most one cell per combination of shared levels.
    grouped = storage.materialize(
        cells.groupBy(F.col(profiled_factor.factor).alias("level")).agg(
            F.collect_list(
                F.struct(*problem.shared_factors, "days_observed", "failures")
            ).alias("cells"),
            *sum_aggs,
        )
    )

    initial_coefs = np.zeros(len(keys) + 1)
    initial_coefs[0] = math.log(
        profiled_factor.failures / profiled_factor.days_observed
    )
    solution = _optimize_newton(
        grouped,
        problem,
        initial_coefs,
        np.array([0.0, *(penalties[factor] for factor, _ in keys)]),
    )

    profiled_effects = grouped.mapInArrow(
        partial(problem.own_effects, solution),
        "level string, days_observed bigint, failures bigint, effect double",
    )
    shared_effects = cells.sparkSession.createDataFrame(
        shared_levels.append_column("effect", pa.array(solution[1:]))
    )
    return RateFit(
        float(solution[0]),
        shared_effects.unionByName(
            profiled_effects.withColumn("factor", F.lit(profiled_factor.factor))
        ),
    )


def _sum_partition_vectors(
    grouped: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector per partition and return their sum. Nonzero entries are aggregated on the executors."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = compute_vector(batches)
        yield pa.record_batch(
            {"entry": np.flatnonzero(vector), "value": vector[vector != 0]}
        )

    sums = (
        grouped.mapInArrow(emit_nonzero_entries, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _optimize_newton(
    grouped: DataFrame, problem: "_Problem", coefs: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Maximize the concave objective with Newton's method, halving any step that overshoots."""
    size = len(coefs)
    block_size = min(len(coefs), _PRECONDITIONER_BLOCK_SIZE)
    best_objective, step = -math.inf, np.zeros(size)
    for _ in range(_MAX_ITERATIONS):
        candidate = coefs + step
        sums = _sum_partition_vectors(
            grouped,
            partial(problem.derivatives, candidate, block_size),
            1 + 2 * size + block_size**2,
        )
        objective = sums[0] - penalty @ candidate**2 / 2
        if objective < best_objective - 1e-12 * abs(best_objective):
            step /= 2
            continue
        coefs, best_objective = candidate, objective
        gradient, diagonal, block = np.split(sums[1:], [size, 2 * size])
        precondition = partial(
            _apply_preconditioner,
            block.reshape(block_size, block_size) + np.diag(penalty[:block_size]),
            diagonal + penalty,
        )

        def hessian_matvec(direction: np.ndarray) -> np.ndarray:
            return (
                _sum_partition_vectors(
                    grouped, partial(problem.curvature_times, coefs, direction), size
                )
                + penalty * direction
            )

        gradient = gradient - penalty * coefs
        step = (
            precondition(gradient)
            if block_size == size
            else _solve_conjugate_gradient(hessian_matvec, precondition, gradient)
        )
        step_norm = np.abs(step).max()
        # Convergence is quadratic near the optimum, so the remaining error is about the square of the step.
        if step_norm**2 < _TOLERANCE:
            return coefs + step
        step *= min(1.0, _MAX_STEP_SIZE / step_norm)
    raise RuntimeError(f"The rate fit did not converge in {_MAX_ITERATIONS} steps")


def _apply_preconditioner(
    block: np.ndarray, diagonal: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Solve for the right-hand side ``wanted``, approximating the Hessian by its leading block and its diagonal."""
    return np.concatenate(
        [
            np.linalg.solve(block, wanted[: len(block)]),
            (wanted / diagonal)[len(block) :],
        ]
    )


def _solve_conjugate_gradient(
    matvec: Callable, precondition: Callable, wanted: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = wanted`` by preconditioned conjugate gradient, with a tighter tolerance near the optimum."""
    solution, residual = np.zeros_like(wanted), wanted
    direction = precondition(residual)
    error = residual @ direction
    tolerance = error * np.clip(error, 1e-8, 1e-2)
    for _ in range(_MAX_ITERATIONS):
        if error <= tolerance:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        error, previous_error = residual @ preconditioned, error
        direction = preconditioned + error / previous_error * direction
    return solution


@dataclass(frozen=True)
class _Problem:
    """Executor-side state for evaluating a partition's profiled levels at given shared effects."""

    positions: Mapping[tuple[str, str], int]
    shared_factors: list[str]
    penalty: float

    def derivatives(
        self, shared_effects: np.ndarray, block_size: int, batches: Batches
    ) -> np.ndarray:
        """Pack the objective, gradient, and approximate diagonal and leading block of the negated Hessian in a vector."""
        size = len(shared_effects)
        objective = 0.0
        gradient = np.zeros(size)
        diagonal = np.zeros(size)
        # The last row and column accumulate the effects outside the leading block, and are dropped.
        hessian = np.zeros((block_size + 1, block_size + 1))
        for batch in batches:
            level_idx, terms, failures, expected, level_effects = self._solve(
                shared_effects, batch
            )
            objective += (
                failures
                @ (shared_effects[terms].sum(axis=0) + level_effects[level_idx])
                - expected.sum()
            )
            objective -= self.penalty * level_effects @ level_effects / 2
            coupling = np.zeros((len(level_effects), block_size + 1))
            block_indices = np.minimum(terms, block_size)
            for term, row in zip(terms, block_indices):
                gradient += np.bincount(term, failures - expected, size)
                diagonal += np.bincount(term, expected, size)
                np.add.at(coupling, (level_idx, row), expected)
                for column in block_indices:
                    np.add.at(hessian, (row, column), expected)
            # Take the Schur complement, because the profiled effects vary with the shared ones.
            hessian -= (coupling.T / (coupling[:, 0] + self.penalty)) @ coupling
        return np.concatenate(
            [[objective], gradient, diagonal, hessian[:block_size, :block_size].ravel()]
        )

    def curvature_times(
        self, shared_effects: np.ndarray, direction: np.ndarray, batches: Batches
    ) -> np.ndarray:
        """Multiply the full negated Hessian by ``direction``."""
        product = np.zeros(len(shared_effects))
        for batch in batches:
            level_idx, terms, _, expected, _ = self._solve(shared_effects, batch)
            log_rate_delta = direction[terms].sum(axis=0)
            level_correction = np.bincount(level_idx, expected * log_rate_delta) / (
                np.bincount(level_idx, expected) + self.penalty
            )
            for term in terms:
                product += np.bincount(
                    term,
                    expected * (log_rate_delta - level_correction[level_idx]),
                    len(shared_effects),
                )
        return product

    def own_effects(self, shared_effects: np.ndarray, batches: Batches) -> Batches:
        for batch in batches:
            *_, level_effects = self._solve(shared_effects, batch)
            yield batch.drop_columns("cells").append_column(
                "effect", pa.array(level_effects)
            )

    def _solve(
        self, shared_effects: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        """Return each cell's level index, shared term indices, observed and expected failures, then the level effects."""
        cells = batch["cells"].flatten()
        level_idx = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
        )
        shared_indices = [
            [self.positions[name, v] for v in cells.field(name).to_pylist()]
            for name in self.shared_factors
        ]
        terms = np.array([[0] * len(cells), *shared_indices])
        failures = cells.field("failures").to_numpy().astype(float)
        baseline = cells.field("days_observed").to_numpy() * np.exp(
            shared_effects[terms].sum(axis=0)
        )

        observed = np.bincount(level_idx, failures)
        predicted = np.bincount(level_idx, baseline)
        # Start at or above the optimum, from where Newton's method never overshoots on this equation.
        level_effects = np.log(np.maximum(observed / predicted, 1.0))
        for _ in range(_MAX_ITERATIONS):
            fitted = predicted * np.exp(level_effects)
            step = (observed - fitted - self.penalty * level_effects) / (
                fitted + self.penalty
            )
            level_effects += step
            if np.abs(step).max() < 1e-13:
                break
        return (
            level_idx,
            terms,
            failures,
            baseline * np.exp(level_effects[level_idx]),
            level_effects,
        )
