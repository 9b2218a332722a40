"""Brute-force, in-memory reference implementations of data preparation and model fitting."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import product, zip_longest

import numpy as np

from centrate.plans.common_sql import EXPORT_READINGS, MESSAGES, READING_COLUMNS_SQL
from centrate.plant import OPERATING_STATE
from tests.support.compare import run_sql
from tests.support.fleet import Reading


def load_exported_readings(data_dir: str) -> list[Reading]:
    return [
        Reading(*row)
        for row in run_sql(
            data_dir, f"SELECT {READING_COLUMNS_SQL} FROM {EXPORT_READINGS}"
        )[1]
    ]


def load_streamed_readings(data_dir: str) -> list[Reading]:
    query = (
        f"SELECT {READING_COLUMNS_SQL} FROM {MESSAGES} ORDER BY received_at, message_id"
    )
    return [Reading(*row) for row in run_sql(data_dir, query)[1]]


def finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def states(
    readings: list[Reading], parameters: Sequence[str] = OPERATING_STATE
) -> dict[int, tuple]:
    """Return the finite value combinations found in at least two aligned rows, keyed by first row number."""

    def sort_key(row: Reading) -> list:
        fields = (row.data_registrazione, row.id_macchina, row.id, row.valore)
        return [
            (0, 0) if field is None else (2, 0) if field != field else (1, field)
            for field in fields
        ]

    sorted_readings = sorted(readings, key=sort_key)
    series = [
        [row.valore for row in sorted_readings if row.nome_parametro == name]
        for name in parameters
    ]
    positions_by_state = defaultdict(list)
    for position, values in enumerate(zip_longest(*series), start=1):
        if all(map(finite, values)):
            positions_by_state[values].append(position)
    return {
        positions[0]: values
        for values, positions in positions_by_state.items()
        if len(positions) > 1
    }


def compute_snapshot_values(readings: list[Reading]) -> dict[tuple, dict[str, float]]:
    """Return the maximum finite value of each parameter, keyed and sorted by (time, machine)."""
    grouped = defaultdict(lambda: defaultdict(list))
    for row in readings:
        if (
            row.id_macchina is not None
            and row.data_registrazione is not None
            and finite(row.valore)
        ):
            grouped[row.data_registrazione, row.id_macchina][row.nome_parametro].append(
                row.valore
            )
    return {
        key: {name: max(values) for name, values in grouped[key].items()}
        for key in sorted(grouped)
    }


def snapshots(
    readings: list[Reading], parameters: Sequence[str] = OPERATING_STATE
) -> dict[tuple, list[float]]:
    """Return the snapshots that contain all the given parameters, keyed and sorted by (time, machine)."""
    values = compute_snapshot_values(readings)
    return {
        key: [values[key][name] for name in parameters]
        for key in values
        if values[key].keys() >= {*parameters}
    }


def to_matrix(rows: dict, key_filter=lambda key: True) -> np.ndarray:
    return np.array([values for key, values in rows.items() if key_filter(key)])


def fit(
    rows: np.ndarray, reg_param: float = 0.0, elastic_net: float = 0.0
) -> np.ndarray:
    """Fit an exact elastic net by enumerating sign patterns; return the coefficients followed by the intercept.

    Iterative refinement in extended precision keeps each solution accurate on rows with extreme outliers.
    """
    features = rows[:, :-1].astype(np.longdouble)
    labels = rows[:, -1].astype(np.longdouble)
    has_variance = (np.ptp(features, axis=0) > 0) & (np.ptp(labels) > 0)
    means = features.mean(axis=0)
    stddevs = np.where(has_variance, features.std(axis=0), np.inf)
    scaled = (features - means) / stddevs
    ridge = reg_param * (1 - elastic_net) / (labels.std() or 1)
    gram = scaled.T @ scaled / len(rows) + ridge * np.eye(len(means))
    covariances = scaled.T @ (labels - labels.mean()) / len(rows)
    candidates = []
    for signs in product((-1, 0, 1) if elastic_net else (1,), repeat=len(means)):
        active_set = np.flatnonzero(has_variance * signs)
        weights = np.zeros_like(means)
        inverse = np.linalg.pinv(gram[np.ix_(active_set, active_set)].astype(float))
        rhs = covariances - reg_param * elastic_net * np.array(signs)
        for _ in range(2):
            weights[active_set] += inverse @ (rhs - gram @ weights)[active_set]
        candidates.append(
            np.append(
                weights / stddevs, labels.mean() - weights / stddevs @ means
            ).astype(float)
        )
    return min(
        candidates, key=lambda model: objective(rows, model, reg_param, elastic_net)
    )


def compute_residuals(rows: np.ndarray, model: np.ndarray) -> np.ndarray:
    return rows[:, :-1] @ model[:-1] + model[-1] - rows[:, -1]


def rmse(rows: np.ndarray, model: np.ndarray) -> float:
    return math.sqrt(np.mean(compute_residuals(rows, model) ** 2))


def objective(
    rows: np.ndarray, model: np.ndarray, reg_param: float, elastic_net: float
) -> float:
    weights = model[:-1] * rows[:, :-1].std(axis=0)
    ridge = (1 - elastic_net) * (weights**2).sum() / (2 * (rows[:, -1].std() or 1))
    return rmse(rows, model) ** 2 / 2 + reg_param * (
        elastic_net * np.abs(weights).sum() + ridge
    )
