"""A small neural network that predicts the class of a masked token from its context window."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class WindowNetwork(NamedTuple):
    """The network architecture: embeddings of `radius` tokens on each side, one tanh layer, and a softmax.

    Weights are stored as one flat float32 vector so that Spark can average them. A sequence is passed as
    the `embedding_ids` of its tokens, with `radius` extra context tokens on each side, and the class
    `labels` of the tokens in between, where -1 marks padding.
    """

    n_rows: int = 2_048
    n_classes: int = 32
    radius: int = 2
    width: int = 8
    hidden: int = 24

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, the hidden weights and bias, and the output weights and bias."""
        end_offsets = np.cumsum([math.prod(shape) for shape in self._shapes()])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, end_offsets[:-1]), self._shapes())
        ]

    def initial_weights(self, class_priors: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial weights that predict the class priors regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self.layers(weights)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_priors + 1e-12)
        return weights

    def log_probabilities(
        self, weights: np.ndarray, embedding_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each class given each token's context, with shape (n_classes, n_tokens)."""
        *_, logits = self._forward(weights, embedding_ids)
        return logits - np.log(np.exp(logits).sum(axis=0))

    def gradient(
        self, weights: np.ndarray, embedding_ids: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the sequence's negative log pseudo-likelihood."""
        context, activations, logits = self._forward(weights, embedding_ids)
        logit_grad = np.exp(logits)
        logit_grad /= logit_grad.sum(axis=0)
        logit_grad[labels, np.arange(len(labels))] -= 1
        logit_grad[:, labels < 0] = 0

        _, hidden_weights, _, output_weights, _ = self.layers(weights)
        hidden_grad = output_weights.T @ logit_grad * (1 - activations * activations)
        input_grad = np.zeros((self.width, len(embedding_ids)), weights.dtype)
        for offset, context_grad in zip(
            self._places(), np.split(hidden_weights.T @ hidden_grad, 2 * self.radius)
        ):
            input_grad[:, offset : offset + len(labels)] += context_grad
        embedding_grads = [
            np.bincount(embedding_ids, dim_grad, self.n_rows) for dim_grad in input_grad
        ]
        dense_grads = (
            hidden_grad @ context.T,
            hidden_grad.sum(axis=1),
            logit_grad @ activations.T,
            logit_grad.sum(axis=1),
        )
        return np.concatenate(
            [*embedding_grads, *map(np.ravel, dense_grads)], dtype=weights.dtype
        )

    def _forward(
        self, weights: np.ndarray, embedding_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self.layers(weights)
        )
        embedded = embeddings.take(embedding_ids, axis=1)
        n_tokens = len(embedding_ids) - 2 * self.radius
        context = np.concatenate(
            [embedded[:, offset : offset + n_tokens] for offset in self._places()]
        )
        activations = np.tanh(hidden_weights @ context + hidden_bias)
        logits = output_weights @ activations + output_bias
        return context, activations, logits - logits.max(axis=0)

    def _places(self) -> list[int]:
        """Return the window offsets of the context tokens, excluding the masked token in the middle."""
        return [
            offset for offset in range(2 * self.radius + 1) if offset != self.radius
        ]

    def _shapes(self) -> list[tuple[int, int]]:
        hidden_shape = (self.hidden, 2 * self.radius * self.width)
        output_shape = (self.n_classes, self.hidden)
        return [
            (self.width, self.n_rows),
            hidden_shape,
            (self.hidden, 1),
            output_shape,
            (self.n_classes, 1),
        ]
