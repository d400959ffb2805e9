"""Per-task NumPy kernel for ``models.lstm``: forward pass and gradient computation on a batch.

The network is two stacked LSTM layers, a ReLU layer and a linear output. Its weights are stored as
a single flat vector so that Spark can average them.
"""

import math

import numpy as np

UNITS = 64
DENSE_UNITS = 32

# Weight matrix shape per layer, with the biases in the last row. An LSTM layer maps its input and
# previous hidden state to an input gate, a forget gate, an output gate and a candidate cell state.
_SHAPES = [
    (1 + UNITS + 1, 4 * UNITS),
    (UNITS + UNITS + 1, 4 * UNITS),
    (UNITS + 1, DENSE_UNITS),
    (DENSE_UNITS + 1, 1),
]


def initialize_weights(seed: int) -> np.ndarray:
    """Return Glorot-uniform weights, with forget gate biases set to 1 and all other biases to 0."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape)) for shape in _SHAPES
    ]
    for layer in layers:
        layer[-1] = 0
    for layer in layers[:2]:
        layer[-1, UNITS : 2 * UNITS] = 1
    return np.concatenate(layers, axis=None)


def _unpack_layers(weights):
    offsets = np.cumsum([math.prod(shape) for shape in _SHAPES])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(weights, offsets[:-1]), _SHAPES)
    ]


def _with_bias(*blocks):
    return np.hstack([*blocks, np.ones((len(blocks[0]), 1))])


def _lstm_forward(layer_weights, inputs):
    hidden = cell = np.zeros((len(inputs[0]), UNITS))
    outputs, cache = [], []
    for step_input in inputs:
        concat = _with_bias(step_input, hidden)
        z = concat @ layer_weights
        gates = 0.5 + 0.5 * np.tanh(z[:, :-UNITS] / 2)
        input_gate, forget_gate, output_gate = np.split(gates, 3, axis=1)
        candidate = np.tanh(z[:, -UNITS:])
        prev_cell = cell
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        hidden = output_gate * tanh_cell
        outputs.append(hidden)
        cache.append((concat, gates, candidate, prev_cell, tanh_cell))
    return outputs, cache


def _lstm_backward(layer_weights, cache, d_outputs):
    d_weights = np.zeros_like(layer_weights)
    d_inputs = []
    d_recurrent = 0.0
    d_cell = 0.0
    for (concat, gates, candidate, prev_cell, tanh_cell), d_hidden in zip(
        cache[::-1], d_outputs[::-1]
    ):
        input_gate, forget_gate, output_gate = np.split(gates, 3, axis=1)
        d_hidden = d_hidden + d_recurrent
        d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
        d_gates = np.hstack(
            [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
        )
        d_z = np.hstack(
            [d_gates * gates * (1 - gates), d_cell * input_gate * (1 - candidate**2)]
        )
        d_weights += concat.T @ d_z
        d_input, d_recurrent = np.split(d_z @ layer_weights[:-1].T, [-UNITS], axis=1)
        d_inputs.insert(0, d_input)
        d_cell = d_cell * forget_gate
    return d_weights, d_inputs


def _forward(weights, sequences):
    w_lstm1, w_lstm2, w_dense, w_output = _unpack_layers(weights)
    lstm1_out, lstm1_cache = _lstm_forward(w_lstm1, sequences.T[:, :, None])
    lstm2_out, lstm2_cache = _lstm_forward(w_lstm2, lstm1_out)
    dense_input = _with_bias(lstm2_out[-1])
    hidden = _with_bias(np.maximum(dense_input @ w_dense, 0))
    return (hidden @ w_output)[:, 0], (lstm1_cache, lstm2_cache, dense_input, hidden)


def predict(weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Return one prediction for each row of ``sequences``."""
    return _forward(weights, sequences)[0]


def loss_and_gradient(
    weights: np.ndarray, sequences: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute a batch's mean squared error and its gradient using backpropagation through time."""
    w_lstm1, w_lstm2, w_dense, w_output = _unpack_layers(weights)
    predictions, (lstm1_cache, lstm2_cache, dense_input, hidden) = _forward(
        weights, sequences
    )
    errors = predictions - labels
    d_prediction = 2 * errors[:, None] / len(errors)
    d_hidden = (d_prediction @ w_output[:-1].T) * (hidden[:, :-1] > 0)
    d_lstm2_out = [0.0] * (len(lstm2_cache) - 1) + [d_hidden @ w_dense[:-1].T]
    d_w_lstm2, d_lstm1_out = _lstm_backward(w_lstm2, lstm2_cache, d_lstm2_out)
    d_w_lstm1, _ = _lstm_backward(w_lstm1, lstm1_cache, d_lstm1_out)
    gradients = [
        d_w_lstm1,
        d_w_lstm2,
        dense_input.T @ d_hidden,
        hidden.T @ d_prediction,
    ]
    return float(np.mean(errors**2)), np.concatenate(gradients, axis=None)
