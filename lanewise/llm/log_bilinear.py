"""NumPy log-bilinear language model (Mnih and Hinton, 2007) for use within a single task.

The embeddings of the context symbols are multiplied by position-specific matrices and summed into
a predicted vector. Its dot product with a symbol's output embedding offsets that symbol's unigram
log-probability. Symbols are split into classes, so an exactly normalised probability needs only two
small softmaxes: one over classes and one over the symbols in a class. Both are trained by
noise-contrastive estimation (NCE) against the unigram distribution (Mnih and Teh, 2012).
"""

import math

import numpy as np

N_CLASSES = CLASS_SIZE = 64
N_SYMBOLS = N_CLASSES * CLASS_SIZE

_START_SYMBOL = N_SYMBOLS
_GROUP_SIZE = 32  # Number of same-class examples that share noise samples.
_N_NOISE_SAMPLES = 16
_GROUPS_PER_STEP = 64
_SCORING_BATCH_SIZE = 4096


def build_contexts(symbols: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return the ``size`` symbols preceding each one in its document, padded with start symbols."""
    position = np.arange(len(symbols)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    lagged_symbols = (
        np.where(position >= lag, np.roll(symbols, lag), _START_SYMBOL)
        for lag in range(1, size + 1)
    )
    return np.stack(list(lagged_symbols), axis=1)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values`` in place, accumulating over duplicate row indices."""
    flat_indices = rows.reshape(-1, 1).astype(np.intp) * table.shape[1] + np.arange(
        table.shape[1]
    )
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _log_softmax_at(
    outputs: np.ndarray,
    log_prior: np.ndarray,
    predicted: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    log_probs = np.empty(len(targets), np.float32)
    for start in range(0, len(targets), _SCORING_BATCH_SIZE):
        batch = slice(start, start + _SCORING_BATCH_SIZE)
        logits = outputs @ predicted[batch].T
        logits += log_prior[:, None]
        logits -= logits.max(axis=0)
        log_probs[batch] = logits[targets[batch], np.arange(logits.shape[1])]
        log_probs[batch] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs


class LogBilinear:
    """A log-bilinear model with a unigram prior. ``parameters`` is a single flat vector."""

    def __init__(
        self,
        unigram_weights: np.ndarray,
        context: int,
        dimensions: int,
        parameters: np.ndarray | None = None,
    ) -> None:
        self.context = context
        # Output embeddings end in a bias term, multiplied by a constant 1 in the predicted vector.
        self._shapes = [
            (N_SYMBOLS + 1, dimensions),
            (context * dimensions, dimensions),
            (N_CLASSES, dimensions + 1),
            (N_SYMBOLS, dimensions + 1),
        ]
        self.parameters = (
            self._initial() if parameters is None else parameters.astype(np.float32)
        )
        self._inputs, self._mixer, self._classes, self._outputs = self.tables(
            self.parameters
        )
        by_class = unigram_weights.reshape(N_CLASSES, CLASS_SIZE).astype(np.float64)
        self._class_prior = by_class.sum(axis=1) / by_class.sum()
        self._symbol_prior = by_class / np.maximum(
            by_class.sum(axis=1, keepdims=True), 1e-300
        )

    def tables(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split ``vector`` into views: inputs, position matrices, class outputs, symbol outputs."""
        chunks = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, self._shapes)]

    def _initial(self) -> np.ndarray:
        """Return parameters with random inputs and zero outputs, matching the unigram model."""
        parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        inputs, projection, _, _ = self.tables(parameters)
        inputs[:] = np.random.default_rng(0).normal(0, 0.03, inputs.shape)
        projection[:] = np.tile(np.eye(inputs.shape[1]), (self.context, 1))
        return parameters

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_embeddings = self._inputs.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = np.ones((len(contexts), self._outputs.shape[1]), np.float32)
        np.matmul(context_embeddings, self._mixer, out=predicted[:, :-1])
        return context_embeddings, predicted

    def log_probabilities(
        self, symbols: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each symbol given its context."""
        _, predicted = self._predict(contexts)
        classes, offsets = np.divmod(symbols, CLASS_SIZE)
        with np.errstate(divide="ignore"):
            class_log_prior = np.log(self._class_prior).astype(np.float32)
            symbol_log_prior = np.log(self._symbol_prior).astype(np.float32)
        log_probs = _log_softmax_at(self._classes, class_log_prior, predicted, classes)
        outputs = self._outputs.reshape(N_CLASSES, CLASS_SIZE, -1)
        for class_id, rows in enumerate(
            _group_by_class(np.arange(len(symbols)), classes)
        ):
            log_probs[rows] += _log_softmax_at(
                outputs[class_id],
                symbol_log_prior[class_id],
                predicted.take(rows, axis=0),
                offsets[rows],
            )
        return log_probs

    def train(
        self, symbols: np.ndarray, contexts: np.ndarray, learning_rate: float, seed: int
    ) -> None:
        """Run one epoch of AdaGrad, shuffling the examples with ``seed``."""
        rng = np.random.default_rng(seed)
        groups, symbol_noise = self._groups(symbols, rng)
        class_noise = rng.choice(N_CLASSES, symbol_noise.shape, p=self._class_prior)
        squared_grad_sum = np.full_like(self.parameters, _GROUP_SIZE)
        order = rng.permutation(len(groups))
        for batch in np.array_split(order, math.ceil(len(order) / _GROUPS_PER_STEP)):
            rows = groups[batch]
            gradient = self.gradient(
                symbols[rows],
                contexts[rows],
                rows >= 0,
                class_noise[batch],
                symbol_noise[batch],
            )
            squared_grad_sum += gradient * gradient
            gradient *= learning_rate
            self.parameters += gradient / np.sqrt(squared_grad_sum)

    def _groups(self, symbols: np.ndarray, rng: np.random.Generator):
        """Return same-class groups of example indices, padded with -1, and their noise samples."""
        shuffled = rng.permutation(len(symbols)).astype(np.int32)
        groups, noise = [], []
        for class_id, rows in enumerate(
            _group_by_class(shuffled, symbols[shuffled] // CLASS_SIZE)
        ):
            if len(rows):
                padded = np.pad(rows, (0, -len(rows) % _GROUP_SIZE), constant_values=-1)
                groups.append(padded.reshape(-1, _GROUP_SIZE))
                shape = (len(groups[-1]), _N_NOISE_SAMPLES)
                prior = self._symbol_prior[class_id]
                noise.append(
                    class_id * CLASS_SIZE + rng.choice(CLASS_SIZE, shape, p=prior)
                )
        return np.concatenate(groups), np.concatenate(noise)

    def gradient(
        self,
        symbols: np.ndarray,
        contexts: np.ndarray,
        valid_mask: np.ndarray,
        class_noise: np.ndarray,
        symbol_noise: np.ndarray,
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for the examples selected by ``valid_mask``.

        Each example is contrasted with its group's noise samples.
        """
        gradient = np.zeros_like(self.parameters)
        grad_inputs, grad_projection, grad_classes, grad_outputs = self.tables(gradient)
        context_embeddings, predicted = self._predict(
            contexts.reshape(symbols.size, -1)
        )
        predicted = predicted.reshape(*symbols.shape, -1)
        grad_predicted = np.zeros_like(predicted)
        for table, grad_table, targets, noise in (
            (self._classes, grad_classes, symbols // CLASS_SIZE, class_noise),
            (self._outputs, grad_outputs, symbols, symbol_noise),
        ):
            positives = table.take(targets, axis=0)
            negatives = table.take(noise, axis=0)
            log_k = np.float32(math.log(noise.shape[1]))
            pos_error = (
                _sigmoid(log_k - np.einsum("ged,ged->ge", predicted, positives))
                * valid_mask
            )
            neg_error = (
                _sigmoid(predicted @ negatives.mT - log_k) * valid_mask[..., None]
            )
            grad_predicted += pos_error[..., None] * positives - neg_error @ negatives
            _scatter_add(grad_table, targets, pos_error[..., None] * predicted)
            _scatter_add(grad_table, noise, -(neg_error.mT @ predicted))
        grad_hidden = grad_predicted.reshape(symbols.size, -1)[:, :-1]
        grad_projection[:] = context_embeddings.T @ grad_hidden
        _scatter_add(grad_inputs, contexts, grad_hidden @ self._mixer.T)
        return gradient


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _group_by_class(rows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
    end_offsets = np.cumsum(np.bincount(classes, minlength=N_CLASSES))
    return np.split(
        rows[np.argsort(classes.astype(np.uint8), kind="stable")], end_offsets[:-1]
    )
