"""Single-task training and inference for a GRU language model with a class-factored softmax.

P(symbol | state) is P(class | state) x P(symbol | class, state), where a class is a range of
consecutive symbols, so a prediction costs about twice the square root of the number of symbols.
Words that share a symbol are distinguished by the deeper levels of ``class_trees`` and by their own
embeddings.

Texts are processed as a batch of parallel sequences, one window of time steps at a time.
Activations have shape (step, unit, batch). Training uses truncated backpropagation through time
(BPTT): the hidden state carries over between windows, but gradients stop at the start of each one.
"""

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from oddsledger.llm import arrays
from oddsledger.llm.class_trees import ClassTrees, add_to_distinct_rows, add_to_rows

# End-of-text symbol. As an input, it resets the hidden state to zero and starts the next text.
END_CODE = 0

_BPTT_WINDOW = 16
_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 100
_ADAM_BETAS = 0.9, 0.99
_ROW_LR_MULTIPLIER = 20


class Weights(NamedTuple):
    """Model parameters. The last column of ``classes`` and ``members`` is that layer's bias."""

    embedding: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    forks: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Weights are stored in one flat vector so they can be averaged across tasks.

    ``depth`` is the depth of the class trees. Their internal nodes (``forks``) and ``leaves`` each
    have a weight matrix with ``rows`` rows.
    """

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    depth: int = 12
    rows: int = 16_384

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def _dimensions(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        num_classes = self.classes
        class_size = self.class_size
        cell_shapes = [
            (self.symbols, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        softmax_shapes = [
            (num_classes, hidden + 1),
            (num_classes, class_size, hidden + 1),
        ]
        return [*cell_shapes, *softmax_shapes, (self.rows, hidden), (self.rows, hidden)]

    def views(self, params: np.ndarray) -> Weights:
        parts = np.split(
            params, np.cumsum([math.prod(shape) for shape in self._dimensions])[:-1]
        )
        return Weights(
            *[part.reshape(shape) for part, shape in zip(parts, self._dimensions)]
        )

    def initial(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution given by ``frequencies``."""
        params = np.zeros(sum(map(math.prod, self._dimensions)), np.float32)
        weights = self.views(params)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.inputs, weights.recurrent):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Bias the update gates for time scales of 1 to 100 words, longer than a BPTT window can learn.
        weights.gate_bias[self.hidden : 2 * self.hidden, 0] = np.linspace(
            -1, 2.3, self.hidden
        )
        probs = np.maximum(frequencies / frequencies.sum(), 1e-20).reshape(
            self.classes, self.class_size
        )
        weights.classes[..., -1] = np.log(probs.sum(1))
        weights.members[..., -1] = np.log(probs / probs.sum(1, keepdims=True))
        return params


class _ForwardCache(NamedTuple):
    """Activations saved by one window's forward pass for use in the backward pass."""

    embedded: np.ndarray
    continues: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


def _forward(
    weights: Weights, trees: ClassTrees, inputs: np.ndarray, state: np.ndarray
) -> _ForwardCache:
    hidden, (positions, nodes) = len(state), trees.leaves(inputs)
    embedded = weights.embedding.take(trees.symbols(inputs), axis=0)
    leaf_embeddings = weights.leaves.take(trees.rows.take(nodes), axis=0)
    add_to_distinct_rows(embedded.reshape(-1, hidden), positions, leaf_embeddings)
    carry_mask = (inputs != END_CODE).astype(state.dtype)
    gates = weights.inputs @ embedded.transpose(0, 2, 1)
    prev_states, candidate_proj, states = np.empty(
        (3, len(inputs), *state.shape), state.dtype
    )
    for step, gate in enumerate(gates):
        state = np.multiply(state, carry_mask[step], out=prev_states[step])
        state_proj = weights.recurrent @ state
        candidate_proj[step] = state_proj[2 * hidden :]
        gate += weights.gate_bias
        reset_update = gate[: 2 * hidden]
        candidate = gate[2 * hidden :]
        reset_update += state_proj[: 2 * hidden]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
        np.tanh(reset_update, out=reset_update)
        reset_update += 1
        reset_update *= 0.5
        candidate += reset_update[:hidden] * candidate_proj[step]
        np.tanh(candidate, out=candidate)
        state = np.add(
            candidate, reset_update[hidden:] * (state - candidate), out=states[step]
        )
    return _ForwardCache(
        embedded, carry_mask, prev_states, gates, candidate_proj, states
    )


def _backward(
    weights: Weights, cache: _ForwardCache, d_states: np.ndarray, grads: Weights
) -> np.ndarray:
    """Accumulate the GRU cell's gradients in ``grads`` and return the input embedding gradients."""
    hidden, batch_size = cache.states.shape[1:]
    d_state = np.zeros_like(cache.states[0])
    d_gate = np.empty_like(cache.gates[0])
    d_embedded = np.empty_like(cache.embedded)
    d_reset, d_update, d_candidate = d_gate.reshape(3, hidden, batch_size)
    for step in reversed(range(len(d_states))):
        reset, update, candidate = cache.gates[step].reshape(3, hidden, batch_size)
        d_state += d_states[step]
        d_carry = d_state * update
        d_new = d_state - d_carry
        np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
        np.multiply(2 * d_new, cache.states[step] - candidate, out=d_update)
        d_candidate_proj = d_candidate * reset
        np.multiply(d_candidate_proj * cache.recalled[step], 2 - 2 * reset, out=d_reset)
        grads.inputs[:] += d_gate @ cache.embedded[step]
        grads.gate_bias[:] += d_gate.sum(1, keepdims=True)
        np.matmul(d_gate.T, weights.inputs, out=d_embedded[step])
        d_candidate[:] = d_candidate_proj
        grads.recurrent[:] += d_gate @ cache.previous[step].T
        d_state = (d_carry + weights.recurrent.T @ d_gate) * cache.continues[step]
    return d_embedded.reshape(-1, hidden)


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grads: bool
) -> np.ndarray:
    """Return the log probability of each column's target row.

    ``logits`` is overwritten, and holds the loss gradients afterwards if ``compute_grads`` is set.
    """
    target_idx = targets * len(targets) + np.arange(len(targets))
    flat_logits = logits.reshape(-1)
    logits -= logits.max(0)
    target_logits = flat_logits[target_idx]
    sum_exp = np.exp(logits, out=logits).sum(0)
    if compute_grads:
        logits *= 1 / sum_exp
        flat_logits[target_idx] -= 1
    return target_logits - np.log(sum_exp)


def run_window(
    weights: Weights,
    trees: ClassTrees,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    grads: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the targets' symbol log probabilities, their leaf adjustments, and the final state.

    Leaf adjustments are the log-space terms from ``ClassTrees.tilts``. The loss is the negative sum
    of the first two outputs, and its gradient is accumulated in ``grads`` if given.
    """
    cache = _forward(weights, trees, inputs, state)
    symbols = trees.symbols(targets).ravel()
    _, class_size, width = weights.members.shape
    # Sort by target so that each class's predictions take a single matrix multiplication.
    order = np.argsort(symbols, kind="stable")
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    states_with_bias = np.ones((*targets.shape, width), state.dtype)
    states_with_bias[..., :-1] = cache.states.transpose(0, 2, 1)
    states = states_with_bias.reshape(-1, width).take(order, axis=0)
    symbols = symbols[order].astype(np.intp)
    classes = symbols // class_size
    spans = [
        (classes[start], slice(start, start + count))
        for start, count in zip(*arrays.find_runs(classes))
    ]

    class_logits = weights.classes @ states.T
    member_logits = np.empty((class_size, len(states)), state.dtype)
    for class_id, span in spans:
        np.matmul(weights.members[class_id], states[span].T, out=member_logits[:, span])
    log_p = _log_softmax(class_logits, classes, grads is not None)
    log_p += _log_softmax(
        member_logits, symbols - classes * class_size, grads is not None
    )
    leaf_adj, (_, nodes) = np.zeros_like(log_p), trees.leaves(targets.take(order))
    # Symbols that have a class tree sort last.
    tree_span = slice(len(leaf_adj) - len(nodes), None)
    tree_states = states[tree_span, :-1].copy()
    leaf_adj[tree_span], d_tree_states = trees.tilts(
        weights.forks, nodes, tree_states, grads and grads.forks
    )

    if grads is not None:
        grads.classes[:] += class_logits @ states
        d_states = class_logits.T @ weights.classes[:, :-1]
        d_states[tree_span] += d_tree_states
        for class_id, span in spans:
            grads.members[class_id] += member_logits[:, span] @ states[span]
            d_states[span] += (
                member_logits[:, span].T @ weights.members[class_id, :, :-1]
            )
        d_step_states = (
            d_states.take(inverse, axis=0)
            .reshape(*targets.shape, -1)
            .transpose(0, 2, 1)
        )
        d_embedded, (positions, nodes) = _backward(
            weights, cache, d_step_states, grads
        ), trees.leaves(inputs)
        add_to_rows(grads.embedding, trees.symbols(inputs), d_embedded)
        add_to_rows(
            grads.leaves, trees.rows.take(nodes), d_embedded.take(positions, axis=0)
        )
    return (
        log_p[inverse].reshape(targets.shape),
        leaf_adj[inverse].reshape(targets.shape),
        cache.states[-1],
    )


def train(
    shape: NetworkShape,
    trees: ClassTrees,
    params: np.ndarray,
    codes: np.ndarray,
    learning_rate: float,
) -> None:
    """Update ``params`` in place with one Adam epoch over concatenated texts, each ending in ``END_CODE``.

    The class tree rows use Adagrad instead, because Adam would take too large a step on a single
    occurrence of a rare word.
    """
    batch_size = int(
        np.clip(len(codes) // (_BPTT_WINDOW * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
    )
    num_steps = math.ceil(len(codes) / batch_size)
    # Pad the last sequence by wrapping around to the first text.
    targets = np.resize(codes, (batch_size, num_steps)).T.copy()
    inputs = np.resize(np.roll(codes, 1), (batch_size, num_steps)).T.copy()
    flat_grads = np.zeros_like(params)
    num_dense = len(params) - 2 * shape.rows * shape.hidden
    weights = shape.views(params)
    grads = shape.views(flat_grads)
    (exp_avg, exp_avg_sq), adagrad_sum = np.zeros(
        (2, num_dense), params.dtype
    ), np.ones(2 * shape.rows, params.dtype)
    tree_params, tree_grads = (
        vector[num_dense:].reshape(-1, shape.hidden) for vector in (params, flat_grads)
    )
    dense_grads = flat_grads[:num_dense]
    state = np.zeros((shape.hidden, batch_size), params.dtype)
    beta1, beta2 = _ADAM_BETAS
    # Lower the learning rate for smaller batches, whose gradients are noisier.
    scaled_lr = learning_rate * (batch_size / _MAX_BATCH_SIZE) ** 0.25
    for iteration, start in enumerate(range(0, num_steps, _BPTT_WINDOW), 1):
        window = slice(start, start + _BPTT_WINDOW)
        *_, state = run_window(
            weights, trees, inputs[window], targets[window], state, grads
        )
        exp_avg += (1 - beta1) * (dense_grads - exp_avg)
        exp_avg_sq += (1 - beta2) * (dense_grads * dense_grads - exp_avg_sq)
        bias_corrected_lr = (
            scaled_lr * math.sqrt(1 - beta2**iteration) / (1 - beta1**iteration)
        )
        params[:num_dense] -= bias_corrected_lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-3)
        active_rows = np.flatnonzero(tree_grads[:, 0])
        row_grads = tree_grads.take(active_rows, axis=0)
        adagrad_sum[active_rows] += np.einsum("rh,rh->r", row_grads, row_grads)
        step_sizes = (
            -_ROW_LR_MULTIPLIER * learning_rate / np.sqrt(adagrad_sum[active_rows])
        )
        add_to_distinct_rows(
            tree_params, active_rows, np.einsum("r,rh->rh", step_sizes, row_grads)
        )
        flat_grads.fill(0)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Pack whole texts into sequences of similar length; return (start offsets, batch size, steps)."""
    batch_size = min(_MAX_BATCH_SIZE, int(lengths.sum() // lengths.max()))
    heap = [(0, seq_id) for seq_id in range(batch_size)]
    seq_ids, start_steps = np.empty((2, len(lengths)), np.int64)
    for text_idx in np.argsort(-lengths, kind="stable").tolist():
        step, seq_id = heap[0]
        seq_ids[text_idx], start_steps[text_idx] = seq_id, step
        heapq.heapreplace(heap, (step + int(lengths[text_idx]), seq_id))
    num_steps = max(heap)[0]
    return seq_ids * num_steps + start_steps, batch_size, num_steps


def log_likelihoods(
    shape: NetworkShape,
    trees: ClassTrees,
    params: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return two rows in natural log space: each token's symbol probability and its leaf adjustment.

    The hidden state is carried through each whole text, up to its ``END_CODE``.
    """
    lengths = np.diff(offsets)
    starts, batch_size, num_steps = _pack_sequences(lengths)
    spans = [slice(start, start + length) for start, length in zip(starts, lengths)]
    packed = np.full(batch_size * num_steps, END_CODE, codes.dtype)
    for span, text in zip(spans, np.split(codes, offsets[1:-1])):
        packed[span] = text
    stream = np.full((num_steps + 1, batch_size), END_CODE, codes.dtype)
    stream[1:] = packed.reshape(batch_size, num_steps).T

    weights = shape.views(params)
    state = np.zeros((shape.hidden, batch_size), params.dtype)
    scores = np.empty((2, batch_size, num_steps), params.dtype)
    window_size = _BPTT_WINDOW * _MAX_BATCH_SIZE // batch_size
    for start in range(0, num_steps, window_size):
        window = slice(start, start + window_size)
        *window_scores, state = run_window(
            weights, trees, stream[:-1][window], stream[1:][window], state
        )
        scores[..., window] = np.transpose(window_scores, (0, 2, 1))
    return np.concatenate([scores.reshape(2, -1)[:, span] for span in spans], axis=1)
