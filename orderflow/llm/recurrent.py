"""Forward and backward passes for a small bidirectional GRU with attention pooling.

Inputs have shape (time step, feature, window), so each step is vectorized over the batch of windows. The two
directions are stacked along an extra axis, and the second processes its input in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from orderflow.llm.arrays import sigmoid

Parameters = dict[str, np.ndarray]


def init_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. Each direction's rows hold its update gate, reset gate and candidate state."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "heads": (2, 2, n_hidden),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "offset": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over a batch of windows, exposing their ``logits`` and per-step ``attention`` weights.

    Two linear heads project each step's forward and backward hidden states to an attention score and a step logit.
    """

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, training: bool = False
    ):
        self._parameters, self._trace = parameters, []
        seq_len, _, n_windows = inputs.shape
        n_hidden = parameters["recurrent"].shape[-1]
        state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
        heads = np.empty((seq_len, 2, 2, n_windows), inputs.dtype)
        for step in range(seq_len):
            x = inputs[[step, -1 - step]]
            input_proj = parameters["input"] @ x
            hidden_proj = parameters["recurrent"] @ state
            input_proj += parameters["bias"]
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
            )
            prev_state = state
            state = state + update * (candidate - state)
            heads[step] = parameters["heads"] @ state
            if training:
                self._trace.append(
                    (
                        x,
                        prev_state,
                        update,
                        reset,
                        hidden_proj[:, -n_hidden:],
                        candidate,
                        state,
                    )
                )
        attention_scores, self._votes = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self.attention = attention / attention.sum(axis=0)
        self._pooled = (self.attention * self._votes).sum(axis=0)
        self.logits = self._pooled + parameters["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the loss gradients with respect to the parameters and inputs."""
        parameters = self._parameters
        grads = {
            name: np.zeros_like(parameters[name])
            for name in ("input", "recurrent", "heads", "bias")
        }
        grad_step_logits = self.attention * grad_logits
        grad_heads = np.stack(
            [grad_step_logits * (self._votes - self._pooled), grad_step_logits], axis=1
        )
        grad_inputs, grad_state = [], 0
        for step, (
            x,
            prev_state,
            update,
            reset,
            hidden_proj,
            candidate,
            state,
        ) in reversed(list(enumerate(self._trace))):
            grad_head = grad_heads[[step, -1 - step]]
            grad_state = grad_state + parameters["heads"].mT @ grad_head
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grads["heads"] += grad_head @ state.mT
            grads["input"] += grad_input_proj @ x.mT
            grads["recurrent"] += grad_hidden_proj @ prev_state.mT
            grads["bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_inputs.append(parameters["input"].mT @ grad_input_proj)
            grad_state = (
                grad_state * (1 - update)
                + parameters["recurrent"].mT @ grad_hidden_proj
            )
        reversed_grads = np.array(grad_inputs)
        return (
            grads | {"offset": grad_logits.sum(keepdims=True)},
            reversed_grads[::-1, 0] + reversed_grads[:, 1],
        )


@dataclass
class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with per-parameter learning rates."""

    rates: dict[str, float]
    n_steps: int = 0
    means: Parameters = field(default_factory=dict)
    squares: Parameters = field(default_factory=dict)

    def descend(self, parameters: Parameters, gradients: Parameters) -> None:
        self.n_steps += 1
        correction = (1 - 0.999**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            self.squares[name] = 0.999 * self.squares.get(name, 0) + 0.001 * gradient**2
            parameters[name] -= (
                self.rates[name]
                * correction
                * self.means[name]
                / (np.sqrt(self.squares[name]) + 1e-6)
            )
