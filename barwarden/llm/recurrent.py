"""A bidirectional GRU with attention pooling in NumPy: forward pass, backpropagation and an optimiser.

Arrays are laid out as (step, direction, unit, sequence), so each operation is vectorised across sequences.
"""

from dataclasses import dataclass, field
from typing import Self

import numpy as np

from barwarden.llm.logistic import sigmoid

# Avoid a ``type`` statement here: it is pickled by name, which would make executors import this module.
Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForwardPass:
    """The model's ``results``, shaped (output, sequence), and the activations cached for the backward pass."""

    results: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


@dataclass(frozen=True)
class AttentiveGru:
    """A sequence-to-vector GRU. The gates have no bias terms, so include a constant feature in the inputs."""

    weights: Weights

    @classmethod
    def initial(
        cls, n_inputs: int, n_units: int, n_outputs: int, rng: np.random.Generator
    ) -> Self:
        """Create a randomly initialised network with ``n_units`` hidden units per direction."""
        shapes = {
            "input": (2, 3 * n_units, n_inputs),
            "recurrent": (2, 3 * n_units, n_units),
            "key": (n_units // 2, 2 * n_units),
            "query": (n_units // 2,),
            "output": (n_outputs, 2 * n_units),
        }
        weights = {
            name: rng.normal(0, shape[-1] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights["bias"] = np.zeros((n_outputs, 1))
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def forward(self, sequences: np.ndarray, for_training: bool = False) -> ForwardPass:
        """Run the forward pass on sequences shaped (step, input, sequence)."""
        weights = self.weights
        n_steps, _, n_sequences = sequences.shape
        n_units = weights["recurrent"].shape[-1]
        inputs = np.stack([sequences, sequences[::-1]], axis=1)
        states = np.zeros((n_steps + 1, 2, n_units, n_sequences), sequences.dtype)
        gates = []
        for step in range(n_steps):
            input_proj = weights["input"] @ inputs[step]
            hidden_proj = weights["recurrent"] @ states[step]
            gate_values = sigmoid(
                input_proj[:, : 2 * n_units] + hidden_proj[:, : 2 * n_units]
            )
            reset = gate_values[:, :n_units]
            update = gate_values[:, n_units:]
            hidden_term = hidden_proj[:, 2 * n_units :]
            candidate = np.tanh(input_proj[:, 2 * n_units :] + reset * hidden_term)
            states[step + 1] = candidate + update * (states[step] - candidate)
            if for_training:
                gates.append((reset, update, hidden_term, candidate))
        outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        keys = np.tanh(weights["key"] @ outputs)
        scores = weights["query"] @ keys
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tun->un", attention, outputs)
        results = weights["output"] @ pooled + weights["bias"]
        return ForwardPass(
            results, inputs, states, gates, outputs, keys, attention, pooled
        )

    def backward(
        self, cache: ForwardPass, d_results: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the weight and input gradients. Requires a forward pass run with ``for_training=True``."""
        weights = self.weights
        d_pooled = weights["output"].T @ d_results
        d_scores = cache.attention * ((cache.outputs - cache.pooled) * d_pooled).sum(
            axis=1
        )
        d_keys = d_scores[:, None] * weights["query"][:, None] * (1 - cache.keys**2)
        d_forward, d_reverse = np.split(
            cache.attention[:, None] * d_pooled + weights["key"].T @ d_keys, 2, axis=1
        )
        d_states = np.stack([d_forward, d_reverse[::-1]], axis=1)

        d_input_proj, d_hidden_proj, d_next = [], [], 0
        for step in reversed(range(len(cache.gates))):
            reset, update, hidden_term, candidate = cache.gates[step]
            d_state = d_states[step] + d_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = (
                d_state * (cache.states[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * hidden_term * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_next = d_state * update + weights["recurrent"].mT @ d_hidden_proj[-1]
        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])

        gradients = {
            "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ cache.states[:-1].mT).sum(axis=0),
            "key": (d_keys @ cache.outputs.mT).sum(axis=0),
            "query": np.einsum("tn,tkn->k", d_scores, cache.keys),
            "output": d_results @ cache.pooled.T,
            "bias": d_results.sum(axis=1, keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    weights: Weights
    decays: tuple[float, float] = (0.9, 0.99)
    _moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    _steps: int = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step to the weights."""
        self._steps += 1
        beta1, beta2 = self.decays
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0, 0))
            mean = beta1 * mean + (1 - beta1) * gradient
            mean_sq = beta2 * mean_sq + (1 - beta2) * gradient**2
            self._moments[name] = mean, mean_sq
            rms = np.sqrt(mean_sq / (1 - beta2**self._steps)) + 1e-6
            self.weights[name] -= learning_rate * mean / (1 - beta1**self._steps) / rms
