"""Task-local network training with mini-batch Adam (Kingma and Ba, 2015) on the mean squared error."""

import math
from collections.abc import Sequence

import numpy as np

from centrate.models.network import Layers

# Adam's decay rates for the gradient's first and second moment, and its guard against division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

Shapes = Sequence[tuple[int, ...]]


def layer_shapes(n_features: int, hidden_sizes: tuple[int, int]) -> Shapes:
    """Return the shape of each field of ``Layers``."""
    units1, units2 = hidden_sizes
    return (n_features, units1), (units1,), (units1, units2), (units2,), (units2,), ()


def as_layers(flat: np.ndarray, shapes: Shapes) -> Layers:
    """Split a flat vector into per-layer views that share its memory."""
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return Layers(
        *(part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes))
    )


def initial_state(shapes: Shapes, label_mean: float, seed: int) -> np.ndarray:
    """Return Glorot-uniform weights with the output bias set to the label mean, and zeroed Adam moments."""
    state = np.zeros((3, sum(math.prod(shape) for shape in shapes)))
    layers = as_layers(state[0], shapes)
    rng = np.random.default_rng(seed % 2**64)
    for weights in (layers.w1, layers.w2, layers.w3[:, None]):
        limit = math.sqrt(6 / sum(weights.shape))
        weights[...] = rng.uniform(-limit, limit, weights.shape)
    layers.b3[...] = label_mean
    return state


class AdamTrainer:
    """Runs Adam on a copy of the training state, whose three rows are the weights and the two moment estimates."""

    def __init__(
        self, state: np.ndarray, shapes: Shapes, learning_rate: float, initial_step: int
    ):
        self.state = state.copy()
        self._learning_rate = learning_rate
        self._steps = initial_step
        self._layers = as_layers(self.state[0], shapes)
        self._gradient = np.zeros_like(self.state[0])
        self._slopes = as_layers(self._gradient, shapes)

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the batch's mean squared error. The next call overwrites the returned buffer."""
        layers, grads = self._layers, self._slopes
        hidden1, hidden2, output = layers.activations(inputs)
        output_delta = (output - labels) * (2 / len(labels))
        hidden2_delta = output_delta[:, None] * layers.w3 * (hidden2 > 0)
        hidden1_delta = (hidden2_delta @ layers.w2.T) * (hidden1 > 0)
        for weight_grad, bias_grad, layer_input, delta in (
            (grads.w1, grads.b1, inputs, hidden1_delta),
            (grads.w2, grads.b2, hidden1, hidden2_delta),
            (grads.w3, grads.b3, hidden2, output_delta),
        ):
            np.matmul(layer_input.T, delta, out=weight_grad)
            delta.sum(axis=0, out=bias_grad)
        return self._gradient

    def step(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Apply one Adam update for a mini-batch."""
        weights, first_moment, second_moment = self.state
        gradient = self.gradient(inputs, labels)
        gradient += 1e-15  # Keeps the moments of dead units from decaying into slow subnormal numbers.
        self._steps += 1
        first_moment *= BETA_1
        first_moment += (1 - BETA_1) * gradient
        second_moment *= BETA_2
        second_moment += (1 - BETA_2) * np.square(gradient, out=gradient)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - BETA_2**self._steps)
            / (1 - BETA_1**self._steps)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
