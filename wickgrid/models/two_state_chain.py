"""NumPy routines for a two-state (calm and turbulent) hidden Markov model with Gaussian emissions.

A model is a vector of five unconstrained parameters: the calm mean, and the logarithms of the gap to the turbulent
mean, the shared standard deviation, and the odds of leaving each state. A segment of observations is summarized exactly
by a *transfer*: the four entries of the 2 x 2 transfer matrix from the state before the segment to its last state,
followed by their log scale factor.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, replace

import numpy as np

N_PARAMETERS = 5
# Weak priors keep the model well defined for a short or featureless series, and classify such a series as calm.
_PRIOR_MEANS = np.array([0.0, np.log(0.7), np.log(0.5), np.log(1 / 60), np.log(1 / 30)])
_PRIOR_STDDEVS = np.array([2.0, 1.0, 1.0, 2.0, 2.0])
_MIN_STDDEV = 0.01
_FINITE_DIFFERENCE_STEP = 1e-4
_UNITS = np.eye(N_PARAMETERS)
_PAIRS = np.triu_indices(N_PARAMETERS, 1)
# Finite-difference offsets at which the likelihood is evaluated to estimate its gradient and Hessian.
STENCIL = _FINITE_DIFFERENCE_STEP * np.vstack(
    [np.zeros(N_PARAMETERS), _UNITS, -_UNITS, _UNITS[_PAIRS[0]] + _UNITS[_PAIRS[1]]]
)
IDENTITY_TRANSFER = np.array([1.0, 0.0, 0.0, 1.0, 0.0])


def _switch_probabilities(models: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-models.T[3:]))


def observation_transfers(observations: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Return the transfer of each observation under each model, with shape ``(5, n_observations, n_models)``."""
    stddev, (p_leave_calm, p_leave_turbulent) = _MIN_STDDEV + np.exp(
        models[:, 2]
    ), _switch_probabilities(models)
    z_calm = (observations[:, None] - models[:, 0]) / stddev
    log_densities = -np.stack([z_calm, z_calm - np.exp(models[:, 1]) / stddev]) ** 2 / 2
    log_scale = log_densities.max(axis=0)
    calm, turbulent = np.exp(log_densities - log_scale)
    entries = [
        (1 - p_leave_calm) * calm,
        p_leave_calm * turbulent,
        p_leave_turbulent * calm,
    ]
    return np.stack(
        [*entries, (1 - p_leave_turbulent) * turbulent, log_scale - np.log(stddev)]
    )


def compose_transfers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Multiply the transfers of two consecutive segments and renormalize the result."""
    entries = [
        first[row] * second[col] + first[row + 1] * second[col + 2]
        for row in (0, 2)
        for col in (0, 1)
    ]
    total = sum(entries)
    return np.stack(
        [*(entry / total for entry in entries), first[4] + second[4] + np.log(total)]
    )


def reduce_transfers(transfers: np.ndarray) -> np.ndarray:
    """Reduce the transfers of consecutive segments, stacked along axis 1, to a single transfer."""
    while (n_pairs := transfers.shape[1] // 2) > 0:
        paired = compose_transfers(transfers[:, : 2 * n_pairs : 2], transfers[:, 1::2])
        transfers = np.concatenate([paired, transfers[:, 2 * n_pairs :]], axis=1)
    return transfers[:, 0]


def prefix_suffix_transfers(transfers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive prefix and suffix products of the transfers of consecutive segments."""
    prefixes = np.c_[IDENTITY_TRANSFER, transfers[:, :-1]]
    suffixes = np.c_[transfers[:, 1:], IDENTITY_TRANSFER]
    for stride in (
        1 << level for level in range((transfers.shape[1] - 1).bit_length())
    ):
        prefixes[:, stride:] = compose_transfers(
            prefixes[:, :-stride], prefixes[:, stride:]
        )
        suffixes[:, :-stride] = compose_transfers(
            suffixes[:, :-stride], suffixes[:, stride:]
        )
    return prefixes, suffixes


def _final_state_weights(
    transfer: np.ndarray, models: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized probabilities of ending calm and turbulent, starting from the stationary distribution."""
    p_leave_calm, p_leave_turbulent = _switch_probabilities(models)
    p_calm = p_leave_turbulent / (p_leave_calm + p_leave_turbulent)
    return (
        p_calm * transfer[0] + (1 - p_calm) * transfer[2],
        p_calm * transfer[1] + (1 - p_calm) * transfer[3],
    )


def turbulence_probabilities(
    observations: np.ndarray, model: np.ndarray, prefix: np.ndarray, suffix: np.ndarray
) -> np.ndarray:
    """Return each observation's posterior probability of the turbulent state, using forward-backward smoothing.

    ``prefix`` and ``suffix`` are the transfers of the entire series before and after this segment.
    """
    prefixes, suffixes = prefix_suffix_transfers(
        np.c_[prefix, observation_transfers(observations, model[None])[:, :, 0], suffix]
    )
    (calm, turbulent), backward = (
        _final_state_weights(prefixes[:, 2:], model),
        suffixes[:, 1:-1],
    )
    calm = calm * (backward[0] + backward[1])
    turbulent = turbulent * (backward[2] + backward[3])
    return turbulent / (calm + turbulent)


def log_posterior(transfer: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Return each model's unnormalized log posterior, given the transfer of the entire series under that model."""
    log_prior = -(((models - _PRIOR_MEANS) / _PRIOR_STDDEVS) ** 2).sum(axis=1) / 2
    return np.log(sum(_final_state_weights(transfer, models))) + transfer[4] + log_prior


def select_initial_model(observations: np.ndarray) -> np.ndarray:
    """Select a starting model by grid search over candidates that match the sample mean and variance.

    Candidates range from short, well-separated regimes to long, weakly separated ones.
    """
    sample_stddev = max(observations.std(), _MIN_STDDEV)
    gap, p_turbulent, duration = np.array(
        list(itertools.product([0.5, 1.5], [0.2, 0.45], [10, 60, 400]))
    ).T
    stddev = sample_stddev * np.sqrt(1 - gap**2 * p_turbulent * (1 - p_turbulent))
    positive_params = [
        gap * sample_stddev,
        stddev,
        p_turbulent / (1 - p_turbulent) / duration,
        1 / duration,
    ]
    models = np.column_stack(
        [
            observations.mean() - p_turbulent * gap * sample_stddev,
            *np.log(positive_params),
        ]
    )
    return models[
        log_posterior(
            reduce_transfers(observation_transfers(observations, models)), models
        ).argmax()
    ]


@dataclass(frozen=True)
class NewtonSearch:
    """State of a backtracking Newton search: the best ``model``, its log posterior ``value``, and the next ``step``."""

    model: np.ndarray
    value: float
    step: np.ndarray

    def trials(self) -> np.ndarray:
        """Return the models for which the next iteration needs the transfer of the series."""
        return self.model + self.step + STENCIL

    def advanced(self, transfer: np.ndarray) -> NewtonSearch:
        """Return the next search state, given the transfers evaluated at :meth:`trials`."""
        values = log_posterior(transfer, self.trials())
        if values[0] <= self.value:
            return replace(self, step=self.step / 4)
        forward_diff, backward_diff, cross_diff = np.split(
            values[1:] - values[0], [N_PARAMETERS, 2 * N_PARAMETERS]
        )
        hessian = np.diag(forward_diff + backward_diff)
        hessian[_PAIRS] = cross_diff - forward_diff[_PAIRS[0]] - forward_diff[_PAIRS[1]]
        eigvals, eigvecs = np.linalg.eigh(hessian / _FINITE_DIFFERENCE_STEP**2, "U")
        # Using absolute eigenvalues makes the step ascend along every eigenvector, which also escapes saddle points.
        eigenbasis_step = (
            eigvecs.T
            @ (forward_diff - backward_diff)
            / (2 * _FINITE_DIFFERENCE_STEP)
            / np.maximum(np.abs(eigvals), 1e-3)
        )
        return NewtonSearch(
            self.model + self.step, values[0], eigvecs @ eigenbasis_step.clip(-1, 1)
        )

    def is_settled(self, tolerance: float) -> bool:
        """Return whether the search has converged: the next step changes no parameter by more than ``tolerance``."""
        return bool(self.value > -np.inf and np.abs(self.step).max() <= tolerance)
