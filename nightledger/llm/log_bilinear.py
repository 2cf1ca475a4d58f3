"""A log-bilinear trigram language model. This code runs on the executors.

Each context symbol's embedding is multiplied by a position-specific matrix, and the sum predicts
the next symbol's embedding (Mnih and Hinton, "Three New Graphical Models for Statistical Language
Modelling", 2007). Training uses noise-contrastive estimation (NCE) to avoid normalising over the
vocabulary (Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language
Models", 2012). Scoring computes the exact normaliser for all contexts in one matrix product.
"""

from collections.abc import Callable

import numpy as np

from nightledger.llm.arrays import concat_ranges
from nightledger.llm.training import Adam, Weights, sigmoid

# Parallel arrays over concatenated texts: each symbol, and those one and two positions before it.
Trigrams = tuple[np.ndarray, np.ndarray, np.ndarray]

_CONTEXT_POSITIONS = ("near", "far")


def build_trigrams(
    symbols: np.ndarray, lengths: np.ndarray, start_symbol: int
) -> Trigrams:
    """Build trigrams for texts of the given ``lengths``, left-padding each with ``start_symbol``."""
    context = []
    for distance in (1, 2):
        shifted = np.roll(symbols, distance)
        shifted[
            concat_ranges(np.cumsum(lengths) - lengths, np.minimum(lengths, distance))
        ] = start_symbol
        context.append(shifted)
    return symbols, *context


class LogBilinear:
    """A log-bilinear model that predicts a symbol from the previous two.

    ``prior`` is the corpus unigram distribution, which is also the NCE noise distribution. Symbol
    ID ``len(prior)`` is the start-of-text marker.
    """

    def __init__(self, prior: np.ndarray, weights: Weights):
        self.prior, self.weights = prior, weights

    @classmethod
    def untrained(cls, prior: np.ndarray, dimensions: int, seed: int) -> "LogBilinear":
        """Initialise a model that predicts the prior in every context."""
        input_embeddings = np.random.default_rng(seed).normal(
            0, 0.05, (len(prior) + 1, dimensions)
        )
        weights = {
            "inputs": input_embeddings,
            "near": np.eye(dimensions),
            "far": np.eye(dimensions),
            "outputs": np.zeros((len(prior), dimensions)),
            "bias": np.zeros(len(prior)),
        }
        return cls(
            prior, {name: value.astype(np.float32) for name, value in weights.items()}
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def with_flat(self, flat_weights: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with its weights copied from ``flat_weights``."""
        ends = np.cumsum([value.size for value in self.weights.values()])
        parts = zip(
            self.weights.items(), np.split(flat_weights.astype(np.float32), ends[:-1])
        )
        return LogBilinear(
            self.prior, {name: new.reshape(old.shape) for (name, old), new in parts}
        )

    def trained(
        self,
        examples: Trigrams,
        steps: int,
        num_negatives: int,
        lr_range: np.ndarray,
        seed: list[int],
    ) -> "LogBilinear":
        """Return a copy trained for one epoch, with linear learning rate decay over ``lr_range``."""
        model = self.with_flat(self.flat())
        rng = np.random.default_rng(seed)
        optimizer, steps = Adam(model.weights), min(steps, len(examples[0]))
        for step, lr in enumerate(np.linspace(*lr_range, steps, endpoint=False)):
            targets, *context = (
                column[step::steps].astype(np.intp) for column in examples
            )
            noise = np.repeat(
                np.arange(len(self.prior)), rng.multinomial(len(targets), self.prior)
            )
            rng.shuffle(noise)
            negatives = [np.roll(noise, shift) for shift in range(num_negatives)]
            optimizer.descend(
                model.gradients(np.stack([targets, *negatives]), context), float(lr)
            )
        return model

    def gradients(self, candidates: np.ndarray, context: list[np.ndarray]) -> Weights:
        """Compute the gradients of the mean NCE loss.

        The first row of ``candidates`` holds the targets, and the other rows hold noise samples.
        """
        weights = self.weights
        vocab_size = len(self.prior)
        predictions = self._predictions()
        pair_indices = [
            context_ids * vocab_size + candidates for context_ids in context
        ]
        logits = weights["bias"][candidates] - float(np.log(len(candidates) - 1))
        for predicted, indices in zip(predictions, pair_indices):
            logits += (predicted @ weights["outputs"].T).take(indices)
        errors = sigmoid(logits)
        errors[0] -= 1
        errors = errors.ravel() / candidates.shape[1]
        grads = dict(
            bias=np.bincount(candidates.ravel(), errors, vocab_size),
            inputs=0,
            outputs=0,
        )
        for position, predicted, indices in zip(
            _CONTEXT_POSITIONS, predictions, pair_indices
        ):
            pair_grads = np.zeros((vocab_size + 1, vocab_size), errors.dtype)
            np.add.at(pair_grads.ravel(), indices.ravel(), errors)
            prediction_grads = pair_grads @ weights["outputs"]
            grads[position] = weights["inputs"].T @ prediction_grads
            grads["inputs"] += prediction_grads @ weights[position].T
            grads["outputs"] += pair_grads.T @ predicted
        return grads

    def scorer(self) -> Callable[..., np.ndarray]:
        """Return a function from :data:`Trigrams` to exactly normalised natural log-probabilities."""
        near, far = (
            p.astype(float) @ self.weights["outputs"].T for p in self._predictions()
        )
        near += np.log(self.prior) + self.weights["bias"]
        log_norm = np.log(np.exp(near) @ np.exp(far).T)
        return lambda symbols, prev1, prev2: (
            near[prev1, symbols] + far[prev2, symbols] - log_norm[prev1, prev2]
        )

    def _predictions(self) -> list[np.ndarray]:
        """Return each symbol's contribution to the predicted embedding, per context position."""
        return [
            self.weights["inputs"] @ self.weights[position]
            for position in _CONTEXT_POSITIONS
        ]
