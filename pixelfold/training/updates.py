"""Optimizer update rules and learning rate schedules.

The update rules follow the original papers: Adam (Kingma and Ba, 2015), AdamW (Loshchilov and Hutter, 2019), RAdam
(Liu et al., 2020) and Lookahead (Zhang et al., 2019), which wraps RAdam here.
"""

import math
from collections.abc import Sequence

import numpy as np

from pixelfold.kernels.network import Network
from pixelfold.training.config import TrainConfig

# Decay rates of the first and second moment estimates (beta1, beta2), and each optimizer's denominator epsilon.
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999
EPSILONS = {"Adam": 1e-8, "AdamW": 1e-8, "RAdam": 1e-3, "Lookahead": 1e-3}
LOOKAHEAD_STEPS, LOOKAHEAD_PULL = 5, 0.5

# Levenberg-Marquardt damping. Logits are linear in the head, so it needs only enough to keep the system non-singular.
HEAD_DAMPING, STEM_DAMPING = 1e-7, 1.0

# Scheduler settings: the cosine cycle length in epochs, the minimum learning rates of Cosine and CosWarm, the
# per-epoch decay factor of Steplr, and the decay factor and relative improvement threshold of Plateau.
CYCLE = 10
COSINE_FLOOR = 1e-5
RESTART_FLOOR = 1e-6
STEP_DECAY_FACTOR = 0.95
PLATEAU_FACTOR, PLATEAU_GAIN = 0.5, 1e-4


def learning_rate(config: TrainConfig, scores: Sequence[float]) -> float:
    """Return the learning rate for the next epoch, given the validation scores of all previous epochs."""
    epoch = len(scores)

    def cosine_anneal(progress, min_lr):
        return min_lr + (config.lr - min_lr) * (1 + math.cos(math.pi * progress)) / 2

    match config.scheduler:
        case "Cosine":
            return cosine_anneal(epoch / CYCLE, COSINE_FLOOR)
        case "CosWarm":
            return cosine_anneal(epoch % CYCLE / CYCLE, RESTART_FLOOR)
        case "WarmupV2":
            return cosine_anneal((epoch - 1) / (CYCLE - 1), 0.0) if epoch else 0.0
        case "Steplr":
            return config.lr * STEP_DECAY_FACTOR**epoch
        case "Lambda":
            return config.lr / (epoch + 1)
        case "Plateau":
            return config.lr * PLATEAU_FACTOR ** _count_plateaus(
                scores, config.patience
            )
    return float(config.lr)


def _count_plateaus(scores: Sequence[float], patience: int) -> int:
    best = -math.inf
    num_bad_epochs = 0
    num_plateaus = 0
    for score in scores:
        best, num_bad_epochs = (
            (score, 0)
            if score > best * (1 + PLATEAU_GAIN)
            else (best, num_bad_epochs + 1)
        )
        if num_bad_epochs > patience:
            num_plateaus, num_bad_epochs = num_plateaus + 1, 0
    return num_plateaus


def step(
    config: TrainConfig,
    network: Network,
    state: dict,
    lr: float,
    gradient: np.ndarray,
    curvature: np.ndarray | None,
) -> tuple[Network, float]:
    """Return the network after one optimizer step and the predicted loss decrease. ``state`` is updated in place."""
    weights = network.parameters
    decay = network.with_parameters(np.full(weights.size, float(config.weight_decay)))
    if not config.decay_biases:
        decay.head[:, -1] = decay.stem[:, -1] = 0
    decay = decay.parameters
    regularised_gradient = gradient + decay * weights

    match config.optimizer:
        case "Newton":
            damping = decay + np.repeat(
                [HEAD_DAMPING, STEM_DAMPING], [network.head.size, network.stem.size]
            )
            # The curvature matrix covers all weights, the head only, or one block shared by every class.
            # Weights that it does not cover are updated with Adam.
            num_newton_weights = max(len(curvature), network.head.size)
            curvature_dim = len(curvature)
            direction = np.linalg.solve(
                curvature + np.diag(damping[:curvature_dim]),
                regularised_gradient[:num_newton_weights].reshape(-1, curvature_dim).T,
            ).T
            adam_direction = (
                config.backbone_lr
                * _compute_adaptive_update("Adam", state, gradient[num_newton_weights:])
                if num_newton_weights < weights.size
                else []
            )
            direction = np.concatenate([direction.ravel(), adam_direction])
        case "SGD":
            direction = state["velocity"] = (
                MOMENTUM * state.get("velocity", 0) + regularised_gradient
            )
        case "AdamW":
            direction = (
                _compute_adaptive_update(config.optimizer, state, gradient)
                + decay * weights
            )
        case _:
            direction = _compute_adaptive_update(
                config.optimizer, state, regularised_gradient
            )

    new_weights = weights - lr * direction
    if config.optimizer == "Lookahead":
        slow_weights = state.setdefault("anchor", weights)
        if state["steps"] % LOOKAHEAD_STEPS == 0:
            new_weights = state["anchor"] = slow_weights + LOOKAHEAD_PULL * (
                new_weights - slow_weights
            )
    return network.with_parameters(new_weights), abs(
        float(regularised_gradient @ direction)
    )


def _compute_adaptive_update(
    optimizer: str, state: dict, gradient: np.ndarray
) -> np.ndarray:
    steps = state["steps"] = state.get("steps", 0) + 1
    state["mean"] = MOMENTUM * state.get("mean", 0) + (1 - MOMENTUM) * gradient
    state["square"] = (
        SQUARE_MOMENTUM * state.get("square", 0) + (1 - SQUARE_MOMENTUM) * gradient**2
    )
    first_moment = state["mean"] / (1 - MOMENTUM**steps)
    beta2_power = SQUARE_MOMENTUM**steps
    adam_update = first_moment / (
        np.sqrt(state["square"] / (1 - beta2_power)) + EPSILONS[optimizer]
    )
    if optimizer in ("Adam", "AdamW"):
        return adam_update
    rho_inf = 2 / (1 - SQUARE_MOMENTUM) - 1
    rho_t = rho_inf - 2 * steps * beta2_power / (1 - beta2_power)
    if rho_t < 5:
        return first_moment
    return adam_update * math.sqrt(
        (rho_t - 4) * (rho_t - 2) * rho_inf / ((rho_inf - 4) * (rho_inf - 2) * rho_t)
    )
