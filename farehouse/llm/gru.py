"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, sequence), so that both directions of a whole batch advance with one
matrix product and every gate is a contiguous block.
"""

from collections.abc import Callable

import numpy as np

from farehouse.llm.boosting import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Return random weights, with signs chosen so that larger inputs initially increase attention and the logit."""
    shapes = {
        "input": (2, 3 * hidden_dim, input_dim),
        "recurrent": (2, 3 * hidden_dim, hidden_dim),
    }
    shapes |= {"attention": (2 * hidden_dim,), "output": (2 * hidden_dim,)}
    weights = {
        name: rng.normal(0, 0.5 / shape[-1] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    for param in (
        weights["input"][:, 2 * hidden_dim :],
        weights["attention"],
        weights["output"],
    ):
        param[:] = 2 * np.abs(param)
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Return the logit of each sequence in ``inputs`` (step, feature, sequence) and a backward-pass function.

    That function takes the loss gradient with respect to the logits and returns the weight and input gradients.
    """
    seq_len, _, batch_size = inputs.shape
    hidden_dim = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden_dim, batch_size), inputs.dtype)
    cache = []
    for step in range(seq_len):
        input_proj, hidden_proj = (
            weights["input"] @ bidir_inputs[step],
            weights["recurrent"] @ states[step],
        )
        input_proj += weights["gate_bias"]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_dim] + hidden_proj[:, : 2 * hidden_dim]
        )
        update, reset, hidden_proj = (
            gates[:, :hidden_dim],
            gates[:, hidden_dim:],
            hidden_proj[:, 2 * hidden_dim :],
        )
        candidate = np.tanh(input_proj[:, 2 * hidden_dim :] + reset * hidden_proj)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        cache.append((update, reset, hidden_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = weights["attention"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, outputs)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_scores = (
            attention
            * grad_logits
            * (weights["output"] @ outputs - weights["output"] @ pooled)
        )
        grad_outputs = weights["output"][:, None] * (attention * grad_logits)[:, None]
        grad_outputs += weights["attention"][:, None] * grad_scores[:, None]
        grad_states = np.stack(
            [grad_outputs[:, :hidden_dim], grad_outputs[::-1, hidden_dim:]], axis=1
        )
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, seq_len, 2, 3 * hidden_dim, batch_size), inputs.dtype
        )
        grad_next = 0
        for step, (update, reset, hidden_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            grad_hidden = grad_states[step] + grad_next
            grad_candidate = grad_hidden * (1 - update) * (1 - candidate * candidate)
            grad_update = (
                grad_hidden * (states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            np.concatenate(
                [grad_update, grad_reset, grad_candidate],
                axis=1,
                out=grad_input_proj[step],
            )
            np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset],
                axis=1,
                out=grad_hidden_proj[step],
            )
            grad_next = (
                grad_hidden * update + weights["recurrent"].mT @ grad_hidden_proj[step]
            )
        gradients = {
            "input": (grad_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tb,thb->h", grad_scores, outputs),
            "output": pooled @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].mT @ grad_input_proj
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    return weights["output"] @ pooled + weights["output_bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
