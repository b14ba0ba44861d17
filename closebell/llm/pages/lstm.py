"""A NumPy bidirectional LSTM for binary sequence labelling that outputs log-odds for each element.

Variable-length sequences are concatenated into one matrix. Time step ``t`` processes all sequences longer than ``t``
together, so no padding is needed and one very long page doesn't inflate the batch.
"""

import numpy as np

from closebell.llm import ragged


class BiLstm:
    """A dense layer feeding a forward and a backward LSTM, with a linear readout over the outputs of all three."""

    def __init__(
        self, n_features: int, width: int = 32, hidden: int = 16, seed: int = 0
    ):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        # The first axis of the LSTM parameters is the direction. Gate order: input, forget, output, candidate.
        self.parameters = {
            "dense": init_weights(n_features, width),
            "dense_bias": np.zeros(width, np.float32),
            "input": init_weights(2, width, 4 * hidden),
            "recurrent": init_weights(2, hidden, 4 * hidden),
            "gate_bias": np.tile(
                np.repeat(np.float32([0, 1, 0, 0]), hidden), (2, 1, 1)
            ),
            "readout": init_weights(width + 2 * hidden, 1)[:, 0],
            "readout_bias": np.zeros(1, np.float32),
        }

    def log_odds(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``features``, which holds concatenated sequences of the given lengths."""
        return _ForwardPass(self.parameters, features, lengths).log_odds

    def gradients(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the weighted cross-entropy loss using backpropagation through time."""
        forward = _ForwardPass(self.parameters, features, lengths, remember=True)
        return forward.backward(
            (sample_weights * (_sigmoid(forward.log_odds) - labels)).astype(
                features.dtype
            )
        )

    def fit(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        batch_size: int = 24,
        learning_rate: float = 0.02,
        weight_decay: float = 0.02,
    ) -> None:
        """Run ``n_steps`` of AdamW with linear learning rate decay, on mini-batches of similar-length sequences."""
        rng = np.random.default_rng(0)
        starts = ragged.lengths_to_offsets(lengths)[:-1]
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.parameters.items()}
            for _ in range(2)
        )
        batches = []
        for step in range(1, n_steps + 1):
            if not batches:
                length_order = np.argsort(lengths * rng.uniform(0.5, 1.5, len(lengths)))
                batches = np.array_split(
                    length_order, max(len(lengths) // batch_size, 1)
                )
            batch = batches.pop(rng.integers(len(batches)))
            rows = ragged.concat_ranges(starts[batch], lengths[batch])
            gradients = self.gradients(
                features[rows],
                lengths[batch],
                labels[rows],
                np.full(len(rows), 1 / len(rows)),
            )
            step_size = learning_rate * (1 - step / (n_steps + 1))
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                self.parameters[name] -= step_size * (
                    update + weight_decay * self.parameters[name]
                )


class _ForwardPass:
    """A single forward pass. ``order`` holds the row indices in processing order for each direction."""

    def __init__(
        self,
        parameters: dict[str, np.ndarray],
        features: np.ndarray,
        lengths: np.ndarray,
        remember: bool = False,
    ):
        self.parameters = parameters
        self.features = features
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[:0:-1])[::-1]
        time_steps = ragged.parent_indices(batch_sizes)
        seq_ids = longest_first[ragged.concat_ranges(0, batch_sizes)]
        offsets = ragged.lengths_to_offsets(lengths)
        self.order = np.stack(
            [offsets[seq_ids] + time_steps, offsets[seq_ids + 1] - 1 - time_steps]
        )

        self.dense = np.maximum(
            features @ parameters["dense"] + parameters["dense_bias"], 0
        )
        input_projection = (
            self.dense[self.order] @ parameters["input"] + parameters["gate_bias"]
        )
        hidden = parameters["recurrent"].shape[1]
        outputs = np.empty((2, len(features), hidden), features.dtype)
        output = cell = np.zeros((2, len(lengths), hidden), features.dtype)
        self.steps = []
        for start, batch_size in zip(
            ragged.lengths_to_offsets(batch_sizes).tolist(), batch_sizes.tolist()
        ):
            span = slice(start, start + batch_size)
            prev_output = output[:, :batch_size]
            prev_cell = cell[:, :batch_size]
            gate_inputs = (
                input_projection[:, span] + prev_output @ parameters["recurrent"]
            )
            gates = _sigmoid(gate_inputs[..., : 3 * hidden])
            candidate = np.tanh(gate_inputs[..., 3 * hidden :])
            cell = (
                gates[..., :hidden] * candidate
                + gates[..., hidden : 2 * hidden] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            outputs[:, span] = output = gates[..., 2 * hidden :] * tanh_cell
            if remember:
                self.steps.append(
                    (span, prev_output, prev_cell, gates, candidate, tanh_cell)
                )

        self.read_at = np.argsort(self.order, axis=1)
        self.joined = np.hstack(
            [
                self.dense,
                *(states[indices] for states, indices in zip(outputs, self.read_at)),
            ]
        )
        self.log_odds = self.joined @ parameters["readout"] + parameters["readout_bias"]

    def backward(self, d_logits: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the parameter gradients from the gradients with respect to the log-odds."""
        recurrent = self.parameters["recurrent"]
        width = self.dense.shape[1]
        hidden = recurrent.shape[1]
        d_dense, *d_outputs = np.split(
            np.outer(d_logits, self.parameters["readout"]),
            [width, width + hidden],
            axis=1,
        )
        d_outputs = np.stack(
            [gradient[rows] for gradient, rows in zip(d_outputs, self.order)]
        )

        d_gate_inputs = np.empty((2, len(d_logits), 4 * hidden), d_logits.dtype)
        prev_outputs = np.empty_like(d_outputs)
        d_output_next, d_cell_next = np.zeros(
            (2, *self.steps[0][1].shape), d_logits.dtype
        )
        for span, prev_output, prev_cell, gates, candidate, tanh_cell in reversed(
            self.steps
        ):
            batch_size = span.stop - span.start
            d_output = d_outputs[:, span] + d_output_next[:, :batch_size]
            d_cell = d_cell_next[:, :batch_size] + d_output * gates[
                ..., 2 * hidden :
            ] * (1 - tanh_cell**2)
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_output * tanh_cell], axis=2
            )
            d_gate_inputs[:, span, : 3 * hidden] = d_gates * gates * (1 - gates)
            d_gate_inputs[:, span, 3 * hidden :] = (
                d_cell * gates[..., :hidden] * (1 - candidate**2)
            )
            prev_outputs[:, span] = prev_output
            d_output_next[:, :batch_size] = d_gate_inputs[:, span] @ recurrent.mT
            d_cell_next[:, :batch_size] = d_cell * gates[..., hidden : 2 * hidden]

        for gradient, indices in zip(
            d_gate_inputs @ self.parameters["input"].mT, self.read_at
        ):
            d_dense += gradient[indices]
        d_dense *= self.dense > 0
        return {
            "dense": self.features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "input": self.dense[self.order].mT @ d_gate_inputs,
            "recurrent": prev_outputs.mT @ d_gate_inputs,
            "gate_bias": d_gate_inputs.sum(axis=1, keepdims=True),
            "readout": d_logits @ self.joined,
            "readout_bias": d_logits.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
