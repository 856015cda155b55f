"""A bidirectional GRU layer with backpropagation through time and an Adam optimiser.

Batches have shape (time, features, batch), so each time step is one matrix product over many
sequences. Sequences are right-padded, and padding never affects the states at valid time steps.
"""

from collections.abc import Callable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]

# Sized so that the arrays for one time step fit in the CPU cache.
_MAX_BATCH_SEQUENCES = 1_024


def init_gru_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> np.ndarray:
    """Initialise per-direction weights mapping (state, input, 1) to four ``hidden_size`` blocks.

    The blocks are the update gate, the reset gate, and the candidate's state and input projections.
    """
    weights = rng.normal(
        0,
        (input_size + hidden_size) ** -0.5,
        (2, 4 * hidden_size, hidden_size + input_size + 1),
    )
    weights[:, :hidden_size, -1] = np.linspace(-2.5, 0.5, hidden_size)
    return _mask_unused_weights(weights.astype(np.float32))


def run_gru(
    weights: np.ndarray,
    inputs: np.ndarray,
    lengths: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Return both directions' hidden states at every step, saving activations to ``tape`` if set."""
    num_steps, _, batch_size = inputs.shape
    hidden_size = weights.shape[1] // 4
    min_length = lengths.min()
    states = np.empty((num_steps, 2, hidden_size, batch_size), weights.dtype)
    cell_input = np.ones((2, weights.shape[2], batch_size), weights.dtype)
    state = cell_input[:, :hidden_size]
    state[:] = 0
    activations = np.empty((2, 4 * hidden_size, batch_size), weights.dtype)
    gates, (update, reset, state_proj, candidate) = activations[
        :, : 2 * hidden_size
    ], _split_gate_blocks(activations)

    with np.errstate(over="ignore"):
        for fwd_step, bwd_step in enumerate(reversed(range(num_steps))):
            cell_input[0, hidden_size:-1], cell_input[1, hidden_size:-1] = (
                inputs[fwd_step],
                inputs[bwd_step],
            )
            np.matmul(weights, cell_input, out=activations)
            _sigmoid_in_place(gates)
            candidate += reset * state_proj
            np.tanh(candidate, out=candidate)
            if tape is not None:
                tape.append((cell_input.copy(), activations.copy()))
            candidate -= state
            candidate *= update
            state += candidate
            if bwd_step >= min_length:
                state[1] *= bwd_step < lengths
            states[fwd_step, 0], states[bwd_step, 1] = state
    return states.reshape(num_steps, 2 * hidden_size, batch_size)


def backpropagate(
    weights: np.ndarray, tape: list, lengths: np.ndarray, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and input gradients. ``grad_states`` must be zero at padded positions."""
    num_steps = len(tape)
    hidden_size = weights.shape[1] // 4
    cell_inputs, activations = map(np.stack, zip(*tape))
    update, reset, state_proj, candidate = _split_gate_blocks(activations)
    candidate_deriv = update * (1 - candidate**2)
    block_derivs = [
        (candidate - cell_inputs[:, :, :hidden_size]) * update * (1 - update),
        candidate_deriv * state_proj * reset * (1 - reset),
        candidate_deriv * reset,
        candidate_deriv,
    ]
    grad_blocks = np.stack(block_derivs, axis=2)
    carry_gate = 1 - update
    grad_preactivations = grad_blocks.reshape(activations.shape)
    grad_cell_inputs = np.empty_like(cell_inputs)

    grad_outputs = np.stack(
        [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
    )
    grad_state = 0
    weights_transposed = weights.swapaxes(1, 2).copy()
    for step in reversed(range(num_steps)):
        grad_state = grad_state + grad_outputs[step]
        grad_state[1] *= num_steps - 1 - step < lengths
        grad_blocks[step] *= grad_state[:, None]
        np.matmul(
            weights_transposed, grad_preactivations[step], out=grad_cell_inputs[step]
        )
        grad_state = (
            grad_state * carry_gate[step] + grad_cell_inputs[step, :, :hidden_size]
        )

    grad_weights = _mask_unused_weights(
        (grad_preactivations @ cell_inputs.swapaxes(2, 3)).sum(axis=0)
    )
    return (
        grad_weights,
        grad_cell_inputs[:, 0, hidden_size:-1]
        + grad_cell_inputs[::-1, 1, hidden_size:-1],
    )


def train(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Optimise ``weights`` in place using Adam, with gradient clipping and learning rate decay."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        gradients = gradient_fn()
        norm = max(
            1.0,
            sum(float(np.square(value).sum()) for value in gradients.values()) ** 0.5,
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / num_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient / norm - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(gradient / norm) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-5)
            )


def batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Batch the indices of similar-length sequences to minimise padding."""
    order = np.argsort(lengths, kind="stable")
    return (
        order[start : start + _MAX_BATCH_SEQUENCES]
        for start in range(0, len(order), _MAX_BATCH_SEQUENCES)
    )


def gather_padded_batch(
    flat_values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Gather the sequences that begin at ``starts`` into a padded (time, batch) array."""
    return flat_values.take(starts + np.arange(lengths.max())[:, None], mode="clip")


def sequence_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a (time, batch) mask that is false at padded positions."""
    return np.arange(lengths.max())[:, None] < lengths


def embed(table: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Look up embeddings in ``table`` for a (time, batch) array of token ids."""
    return np.ascontiguousarray(table.take(token_ids, axis=0).swapaxes(1, 2))


def sum_by_key(keys: np.ndarray, columns: np.ndarray, num_keys: int) -> np.ndarray:
    """Sum each column grouped by ``keys``, returning an array of shape (``num_keys``, columns)."""
    sums = [np.bincount(keys.ravel(), column.ravel(), num_keys) for column in columns]
    return np.stack(sums, axis=1).astype(columns.dtype)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along an axis."""
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs


def _sigmoid_in_place(values: np.ndarray) -> None:
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    np.reciprocal(values, out=values)


def _split_gate_blocks(blocks: np.ndarray) -> list[np.ndarray]:
    return np.split(blocks, 4, axis=-2)


def _mask_unused_weights(weights: np.ndarray) -> np.ndarray:
    """Zero the input weights in the candidate's state projection, and vice versa."""
    hidden_size = weights.shape[1] // 4
    _, _, state_weights, input_weights = _split_gate_blocks(weights)
    state_weights[..., hidden_size:-1] = input_weights[..., :hidden_size] = 0
    return weights
