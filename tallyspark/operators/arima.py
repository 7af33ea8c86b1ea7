"""Seasonal ARIMA(1,1,1)(1,1,1) models by exact likelihood, on NumPy arrays.

The differenced series is a state-space model, and a Kalman filter gives the likelihood of
its four terms: ordinary and seasonal autoregression, ordinary and seasonal moving average.
The first state is unknown, so no term has to lie between -1 and 1.  The filter runs for many
series and many sets of terms at once, and the search asks for all points of a gradient or a
line together.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np

#: Variance of the unknown first state, for shocks of variance 1.
_UNKNOWN = 1e6
#: Terms from which the search starts, the best combination first.
_STARTS = ((0.0, 0.4), (0.0, 0.4), (-0.8, -0.3, 0.3), (-0.9, -0.4, 0.2))


def _polynomials(terms: np.ndarray, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of earlier values and of earlier shocks, for each row of terms."""
    earlier, shocks = np.zeros((2, len(terms), season + 2))  # the last is 0 for earlier values
    for weights, (one, seasonal), sign in ((earlier, terms[:, :2].T, -1), (shocks, terms[:, 2:].T, 1)):
        weights[:, 0], weights[:, season - 1], weights[:, season] = one, seasonal, sign * one * seasonal
    return earlier, np.concatenate([np.ones((len(terms), 1)), shocks[:, :-1]], axis=1)


def kalman_filter(series: list[np.ndarray], terms: np.ndarray, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Twice the negative log-likelihood of terms, and the state after the last value.

    ``terms`` has several rows for each series.  All series end together, and a short one
    joins in when its first value comes.
    """
    n, points, _ = terms.shape
    order = sorted(range(n), key=lambda k: -len(series[k]))
    lengths = np.array([len(series[k]) for k in order])
    longest = int(lengths.max())
    values = np.zeros((longest, n))
    for column, k in enumerate(order):
        values[longest - len(series[k]):, column] = series[k]
    values = np.repeat(values, points, axis=1)
    earlier, shocks = _polynomials(terms[order].reshape(n * points, -1), season)
    size = shocks.shape[1]
    noise = shocks[:, :, None] * shocks[:, None, :]
    state, spread = np.zeros((n * points, size)), np.zeros((n * points, size, size))
    spread[:, range(size), range(size)] = _UNKNOWN
    squares, logs = np.zeros(n * points), np.zeros(n * points)
    weights = earlier[:, :, None] * earlier[:, None, :]
    begun = [points * int(np.searchsorted(-lengths, -(longest - t), side="right")) for t in range(longest)]
    for t in range(longest):
        k = begun[t]
        now, left = state[:k], spread[:k]
        error, variance = values[t, :k] - now[:, 0], left[:, 0, 0].copy()
        if t >= size and begun[t - size]:
            told = begun[t - size]  # the first errors of a series only tell its first state
            squares[:told] += error[:told] ** 2 / variance[:told]
            logs[:told] += np.log(variance[:told])
        gain = left[:, :, 0] / variance[:, None]
        now = now + gain * error[:, None]
        left = left - gain[:, :, None] * left[:, None, 0, :]
        # The next state: every part moves up and takes its share of the first.
        state[:k] = earlier[:k] * now[:, :1]
        state[:k, :-1] += now[:, 1:]
        spread[:k] = noise[:k] + left[:, :1, :1] * weights[:k]
        spread[:k, :-1, :-1] += left[:, 1:, 1:]
        cross = earlier[:k, :, None] * left[:, :1, 1:]
        spread[:k, :, :-1] += cross
        spread[:k, :-1, :] += cross.transpose(0, 2, 1)
    count = np.repeat(np.maximum(lengths - size, 1), points)
    found = (count * np.log(np.maximum(squares / count, 1e-300)) + logs).reshape(n, points)
    back = np.argsort(order)
    return found[back], state.reshape(n, points, size)[back]


def minimise(f: Callable[[list[int], np.ndarray], np.ndarray], start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """A local minimum for each row of ``start``, by quasi-Newton searches side by side.

    ``f`` takes the numbers of the searches that still run and several points for each.
    """
    x, n = start.copy(), start.shape[1]
    steps = 1e-4 * np.concatenate([np.zeros((1, n)), np.eye(n), -np.eye(n)])
    lengths = 2.0 ** np.arange(1, -8, -1)
    curves, before, live = [np.eye(n) for _ in x], {}, list(range(len(x)))
    for _ in range(rounds):
        around = f(live, x[live][:, None] + steps)
        slopes, ways = (around[:, 1:n + 1] - around[:, n + 1:]) / 2e-4, []
        for k, slope in zip(live, slopes, strict=True):
            if k in before:
                moved, change = x[k] - before[k][0], slope - before[k][1]
                if moved @ change > 1e-12:
                    turn = np.eye(n) - np.outer(moved, change) / (moved @ change)
                    curves[k] = turn @ curves[k] @ turn.T + np.outer(moved, moved) / (moved @ change)
            else:
                curves[k] = np.eye(n) / max(np.abs(slope).max(), 1.0)
            ways.append(-curves[k] @ slope)
        ways = np.nan_to_num(np.array(ways), nan=0, posinf=0, neginf=0)
        values = f(live, x[live][:, None] + lengths[:, None] * ways[:, None])
        best = values.argmin(axis=1)
        going = []
        for row, k in enumerate(live):
            if values[row, best[row]] < around[row, 0] - 1e-3:
                before[k] = (x[k].copy(), slopes[row])
                x[k] += lengths[best[row]] * ways[row]
                going.append(k)
        live = going
        if not live:
            break
    return x


def fit_terms(series: list[np.ndarray], season: int) -> np.ndarray:
    """The most likely terms of each differenced series; all 0 for a series too short to tell."""
    terms = np.zeros((len(series), 4))
    long = [k for k, w in enumerate(series) if len(w) >= 2 * (season + 2) and np.any(w)]
    if long:
        def likelihood(which: list[int], points: np.ndarray) -> np.ndarray:
            with np.errstate(all="ignore"):
                found = kalman_filter([series[long[k]] for k in which], points, season)[0]
            return np.where(np.isfinite(found), found, 1e300)

        grid = np.array(list(itertools.product(*_STARTS)))
        first = likelihood(list(range(len(long))), np.repeat(grid[None], len(long), axis=0)).argmin(axis=1)
        terms[long] = minimise(likelihood, grid[first])
    return terms


def forecast(many: list[np.ndarray], horizons: list[int], season: int = 7) -> list[np.ndarray | None]:
    """The values after each series, as many as its horizon; null if it has no seasonal difference.

    Later shocks are 0.  If a growing model leaves the range of numbers, its autoregression is
    held below 1.
    """
    known = [k for k, y in enumerate(many) if len(y) >= season + 2 and horizons[k] > 0]
    changes = [np.diff(many[k].astype(float))[season:] - np.diff(many[k].astype(float))[:-season] for k in known]
    scales = [float(np.std(w)) or 1.0 for w in changes]
    changes = [w / scale for w, scale in zip(changes, scales, strict=True)]
    forecasts: list[np.ndarray | None] = [None] * len(many)
    for k, w, scale, terms in zip(known, changes, scales, fit_terms(changes, season), strict=True):
        forecasts[k] = _continue(many[k].astype(float), horizons[k], w, scale, terms, season)
    return forecasts


def _continue(y: np.ndarray, horizon: int, w: np.ndarray, scale: float, terms: np.ndarray, season: int) -> np.ndarray | None:
    n = len(y)
    for held in (terms, np.r_[np.clip(terms[:2], -0.99, 0.99), terms[2:]]):
        with np.errstate(all="ignore"):
            earlier, _ = _polynomials(held[None], season)
            state, found = kalman_filter([w], held[None, None], season)[1][0, 0], np.r_[y, np.zeros(horizon)]
            for t in range(n, n + horizon):
                found[t] = scale * state[0] + found[t - 1] + found[t - season] - found[t - season - 1]
                state = earlier[0] * state[0] + np.r_[state[1:], 0]
        if np.isfinite(found).all() and np.abs(found).max() < 1e6 * (np.abs(y).max() + scale):
            return found[n:]
    return None
