"""Gated attention network for multiple instance learning (Ilse, Tomczak and Welling, 2018).

    h = tanh(x W + b)                              instance encoding
    a = softmax(w . (tanh(h V) * sigmoid(h U)))    attention weight within the bag
    p = sigmoid(c . sum(a h) + d)                  bag score

Instances are the rows of a matrix, and ``bag_offsets`` delimits each bag's rows. Bags must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from lauter.llm.batches import sizes_to_offsets, segment_ids

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


class Weights(NamedTuple):
    """Model parameters: W, b, V, U, w, c and d in the module docstring."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def init_weights(num_features: int, prior: float = 0.5) -> Weights:
    """Initialise the weights from a fixed seed, such that every bag initially scores ``prior``."""
    rng = np.random.default_rng(0)

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Weights(
        encoder=sample_normal(num_features, ENCODING_SIZE),
        encoder_bias=np.zeros(ENCODING_SIZE),
        relevance=sample_normal(ENCODING_SIZE, ATTENTION_SIZE),
        gate=sample_normal(ENCODING_SIZE, ATTENTION_SIZE),
        attention=sample_normal(ATTENTION_SIZE),
        output=np.zeros(ENCODING_SIZE),
        output_bias=np.log([prior / (1 - prior)]),
    )


def forward(
    weights: Weights, instances: np.ndarray, bag_offsets: np.ndarray
) -> Activations:
    """Run a vectorised forward pass over all bags."""
    bag_ids = segment_ids(bag_offsets)
    starts = bag_offsets[:-1]
    encoded = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    relevance = np.tanh(encoded @ weights.relevance)
    gate = _sigmoid(encoded @ weights.gate)
    attention_logits = (relevance * gate) @ weights.attention
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    score = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, relevance, gate, attention, pooled, score)


def gradient(
    weights: Weights, instances: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, relevance, gate, attention, pooled, score = forward(
        weights, instances, bag_offsets
    )
    bag_ids = segment_ids(bag_offsets)
    d_logit = (score - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights.output)[bag_ids]
    d_attention_logits = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(
        axis=1
    )
    d_gated = np.outer(d_attention_logits, weights.attention)
    d_relevance = d_gated * gate * (1 - relevance**2)
    d_gate = d_gated * relevance * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_relevance @ weights.relevance.T
        + d_gate @ weights.gate.T
    )
    d_encoded *= 1 - encoded**2
    return Weights(
        encoder=instances.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        relevance=encoded.T @ d_relevance,
        gate=encoded.T @ d_gate,
        attention=(relevance * gate).T @ d_attention_logits,
        output=pooled.T @ d_logit,
        output_bias=d_logit.sum(keepdims=True),
    )


def fit(
    weights: Weights, bags: list[np.ndarray], labels: np.ndarray, num_steps: int
) -> Weights:
    """Train a copy of ``weights`` on labelled bags using Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    weights = Weights(*map(np.copy, weights))
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        indices = rng.choice(len(bags), min(BAGS_PER_BATCH, len(bags)), replace=False)
        batch = [bags[i] for i in indices]
        grads = gradient(
            weights,
            np.vstack(batch),
            sizes_to_offsets([len(bag) for bag in batch]),
            labels[indices],
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += WEIGHT_DECAY * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
