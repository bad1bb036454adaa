"""A sparse logistic factorization machine over binary features (Rendle 2010).

A row's margin is ``bias - toll * extent + sum_i w_i + sum_{i<j} <v_i, v_j>`` over its features. The
pairwise term equals half of ``|sum_i v_i|^2 - sum_i |v_i|^2``, so it also takes linear time.

The number of pairs is quadratic in a row's feature count, so even small spurious weights would
dominate the score of a long row. A feature therefore gets a weight only if it is significantly
associated with the label, and latent factors only if they help on held-out rows; all others stay
exactly 0. Weights are non-negative, so features cannot cancel each other. Longer rows contain more
features by chance, which a learned length penalty (``toll``) on row size (``extent``) corrects for.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import permutations

import numpy as np

# Approximate number of nonzero features per mini-batch. Smaller datasets use a single batch.
FEATURES_PER_STEP = 300_000
_BYTES_AT_ONCE = 2**17
_TRIAL_ROWS = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are in units of one row's log loss.

    Each of the ``searches`` feature selection rounds adds weights for up to ``admissions``
    features, with at most ``false_admissions`` expected false positives. Factors need a z-score
    above ``factor_evidence`` after a trial fit of at least ``trial_steps`` and ``trial_epochs``.
    """

    factors: int = 8
    searches: int = 4
    admissions: int = 1024
    false_admissions: float = 100
    factor_evidence: float = 3.5
    trial_steps: int = 400
    trial_epochs: int = 12
    steps: int = 200
    rate: float = 0.2
    weight_penalty: float = 0.1
    factor_penalty: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """A binary matrix in COO format (``owners``, ``features``), with row sizes in ``extents``."""

    owners: np.ndarray
    features: np.ndarray
    extents: np.ndarray

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum per-feature ``values`` over the features of each row."""
        return _scatter_add(values, self.features, self.owners, len(self.extents))

    def per_feature(self, values: np.ndarray, count: int) -> np.ndarray:
        """Sum per-row ``values`` over the rows containing each of the ``count`` features."""
        return _scatter_add(values, self.owners, self.features, count)


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``weights`` has a row per feature: its linear weight, then its factors."""

    bias: float
    weights: np.ndarray
    toll: float = 0.0

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of the positive class for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the summed log loss gradient with respect to ``bias``, ``toll`` and ``weights``."""
        probabilities, sums = self._forward(rows)
        errors, sums[0] = probabilities - labels, 1
        row_grads = (errors * total for total in sums)
        grads = np.column_stack(
            [rows.per_feature(grad, len(self.weights)) for grad in row_grads]
        )
        grads[:, 1:] -= grads[:, :1] * self.weights[:, 1:]
        return np.concatenate([[errors.sum(), -errors @ rows.extents], grads.ravel()])

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        sums = np.array([rows.per_row(column) for column in self.weights.T])
        self_interactions = rows.per_row((self.weights[:, 1:] ** 2).sum(axis=1))
        interactions = ((sums[1:] ** 2).sum(axis=0) - self_interactions) / 2
        margins = self.bias - self.toll * rows.extents + sums[0] + interactions
        return np.exp(-np.logaddexp(0, -margins)), sums


def fit_factorization_machine(
    bits: np.ndarray,
    row_sizes: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    training: TrainingConfig,
) -> FactorizationMachine:
    """Alternate feature selection and weight fitting until the residuals yield no new features.

    ``bits`` holds the bit-packed features of each row.
    """
    n_rows = len(labels)
    n_positives = labels.sum()
    rng = np.random.default_rng(training.seed)
    bias = float(np.log((n_positives + 1) / (n_rows - n_positives + 2)))
    model = FactorizationMachine(bias, np.zeros((n_features, 1 + training.factors)))
    if not 0 < n_positives < n_rows:
        return model

    selected = interacting = np.zeros(0, np.int64)
    probabilities = np.full(n_rows, n_positives / n_rows)
    search_factors = training.factors > 0
    for iteration in range(training.searches):
        enriched, unexplained = _find_enriched_features(
            bits, labels, probabilities, training
        )
        next_interacting = interacting
        # Skip the first round, when any pair containing a predictive feature would look predictive.
        if search_factors and iteration:
            candidates = np.flatnonzero(unexplained > training.factor_evidence)
            z_scores = _compute_factor_z_scores(
                bits, candidates, labels - probabilities, training, rng
            )
            next_interacting = np.union1d(
                interacting, candidates[z_scores > training.factor_evidence]
            )
            search_factors = len(next_interacting) > len(interacting)
        if iteration and not search_factors and np.isin(enriched, selected).all():
            break
        interacting = next_interacting
        selected = np.unique(
            np.r_[np.flatnonzero(model.weights[:, 0]), enriched, interacting]
        )
        selected_bits = _select_packed_features(bits, selected)
        fitted = _minimize_log_loss(
            selected_bits,
            row_sizes,
            labels,
            np.isin(selected, interacting),
            training,
            rng,
        )
        blocks = (
            SparseRows(*np.nonzero(block), row_sizes[row_slice])
            for row_slice, block in _iter_unpacked_blocks(selected_bits)
        )
        probabilities = np.concatenate(list(map(fitted.probabilities, blocks)))
        model = replace(fitted, weights=np.zeros_like(model.weights))
        model.weights[selected] = fitted.weights
    return model


def _find_enriched_features(
    bits: np.ndarray,
    labels: np.ndarray,
    probabilities: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features with more positives than expected, and each feature's positive residual sum.

    Features are scored by the exponent of a Chernoff bound, which holds even for very rare ones.
    """
    row_stats = np.float32([labels, probabilities, labels * (1 - probabilities)])
    observed, expected, unexplained = sum(
        row_stats[:, row_slice] @ block
        for row_slice, block in _iter_unpacked_blocks(bits)
    )
    lift = np.maximum(observed / np.maximum(expected, 1e-9), 1)
    scores = expected * (lift * np.log(lift) - lift + 1)
    significant = np.flatnonzero(
        scores > np.log1p(len(scores) / training.false_admissions)
    )
    top_k = np.argsort(-scores[significant], kind="stable")[: training.admissions]
    return significant[top_k], unexplained


def _compute_factor_z_scores(
    bits: np.ndarray,
    features: np.ndarray,
    residuals: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute a z-score for each feature's trial factors using two-fold cross-validation.

    Factors are shared across pairs, so interactions such as insults with group names are detected
    even if each individual pair is rare.
    """
    scores, variance = np.zeros((2, len(features)))
    for train, test in permutations([slice(0, None, 2), slice(1, None, 2)]):
        factors = _fit_trial_factors(
            bits[train], features, residuals[train], training, rng
        )
        for row_slice, block in _iter_unpacked_blocks(bits[test]):
            inputs = np.float32(block.take(features, 1))
            block_residuals = np.float32(residuals[test][row_slice])
            interactions = inputs * (
                inputs @ factors @ factors.T - (factors**2).sum(axis=1)
            )
            scores += block_residuals @ interactions
            variance += block_residuals**2 @ interactions**2
    return scores / np.sqrt(variance + 1e-12)


def _fit_trial_factors(
    bits: np.ndarray,
    features: np.ndarray,
    residuals: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit unconstrained factors with AdaGrad to predict the sign of each residual.

    Rows are sampled in proportion to their absolute residual.
    """
    factors = np.float32(rng.normal(0, 0.01, (len(features), training.factors)))
    sum_sq_grads = np.full((len(features), 1), 0.01, np.float32)
    sample_weights = np.abs(residuals) + 1e-12
    steps = max(
        training.trial_steps,
        int(training.trial_epochs * 2 * sample_weights.sum() / _TRIAL_ROWS),
    )
    for rows in rng.choice(
        len(bits), (steps, _TRIAL_ROWS), p=sample_weights / sample_weights.sum()
    ):
        inputs = np.float32(np.unpackbits(bits[rows], axis=1).take(features, 1))
        sums = inputs @ factors
        margins = ((sums**2).sum(axis=1) - inputs @ (factors**2).sum(axis=1)) / 2
        errors = np.float32(np.tanh(margins / 2) - np.sign(residuals[rows])) / 2
        grads = (
            inputs.T @ (sums * errors[:, None]) - (errors @ inputs)[:, None] * factors
        )
        sum_sq_grads += (grads**2).sum(axis=1, keepdims=True)
        factors -= training.rate / 2 * grads / np.sqrt(sum_sq_grads)
    return factors


def _minimize_log_loss(
    bits: np.ndarray,
    row_sizes: np.ndarray,
    labels: np.ndarray,
    has_factors: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> FactorizationMachine:
    """Minimize log loss with Adam (Kingma and Ba 2015), keeping all but the bias non-negative.

    Weights have an L2 penalty. Factors also have an L1 penalty, which drives unhelpful ones to 0.
    """

    def flatten_params(
        scalars: list[float], linear: float, factors: np.ndarray | float
    ) -> np.ndarray:
        weights = np.full((len(has_factors), 1 + training.factors), linear, float)
        weights[:, 1:] = factors
        return np.append(scalars, weights)

    def build_model(size_offset: float = 0.0) -> FactorizationMachine:
        bias, length_penalty = params[:2].tolist()
        weights = params[2:].reshape(len(has_factors), 1 + training.factors)
        return FactorizationMachine(
            bias + length_penalty * size_offset, weights, length_penalty
        )

    @lru_cache(maxsize=8)
    def get_batch(index: int) -> tuple[SparseRows, np.ndarray]:
        row_slice = slice(index, None, n_batches)
        coords = np.array(np.nonzero(np.unpackbits(bits[row_slice], axis=1)))
        return SparseRows(*coords, row_sizes[row_slice] - mean_size), labels[row_slice]

    mean_size = float(row_sizes.mean())
    n_batches = (
        1 + max(int(np.bitwise_count(bits).sum()), bits.size // 32) // FEATURES_PER_STEP
    )
    prior_log_odds = np.log(labels.mean() / (1 - labels.mean()))
    factor_mask = has_factors[:, None] * np.ones(training.factors)
    params = flatten_params(
        [prior_log_odds, 0], 0, rng.uniform(0, 0.1, factor_mask.shape) * factor_mask
    )
    l1_penalties = flatten_params([0, 1], 0, training.factor_penalty)
    l2_penalties = flatten_params(
        [0, 0], training.weight_penalty, training.factor_penalty
    )
    learning_rates = flatten_params([1, 1], 1, factor_mask / 4) * training.rate
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, training.steps + 1):
        grads = (
            n_batches * build_model().gradient(*get_batch(step % n_batches))
            + l1_penalties
            + l2_penalties * params
        )
        first_moment = 0.8 * first_moment + 0.2 * grads
        second_moment = 0.9 * second_moment + 0.1 * grads**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-6)
        )
        params -= learning_rates * min(1, 2 - 2 * step / training.steps) * direction
        params[1:] = np.maximum(params[1:], 0)
    return build_model(mean_size)


def _select_packed_features(bits: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            np.packbits(block.take(features, 1), axis=1)
            for _, block in _iter_unpacked_blocks(bits)
        ]
    )


def _iter_unpacked_blocks(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    step = 1 + _BYTES_AT_ONCE // (1 + bits.shape[1])
    for start in range(0, len(bits), step):
        yield slice(start, start + step), np.unpackbits(
            bits[start : start + step], axis=1
        )


def _scatter_add(
    values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
) -> np.ndarray:
    """Sum ``values[source]`` by ``target`` index, skipping all-zero input such as unused factors."""
    sums = np.bincount(target, values[source], size) if values.any() else np.zeros(size)
    return sums.astype(float, copy=False)
