"""A bidirectional LSTM over characters with CRF transitions, trained in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Printable ASCII characters have an input of their own; line breaks, Latin letters and all others share one each.
_INPUTS = 99
_TABLE = np.full(0x250, _INPUTS - 2, np.int64)
_TABLE[:0x20], _TABLE[0x20:0x7F], _TABLE[0x7F:0xC0] = 1, np.arange(2, 97), _INPUTS - 1


def input_numbers(text: str) -> np.ndarray:
    """One number from 1 up for each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < len(_TABLE), _TABLE[np.minimum(codes, len(_TABLE) - 1)], _INPUTS - 1)


def encode(texts: list[str], width: int) -> np.ndarray:
    """Input numbers of each text, 0 where it is shorter than ``width``."""
    out = np.zeros((len(texts), width), np.int64)
    for row, text in zip(out, texts, strict=True):
        row[: len(text)] = input_numbers(text)
    return out


def _bounded(x: np.ndarray, out: np.ndarray | None = None, spare: np.ndarray | None = None) -> np.ndarray:
    """Values between -1 and 1 on a curve like tanh's, ``x / sqrt(1 + x * x)``, which takes a fraction of its time.

    ``spare`` is memory of the same shape to work in.
    """
    root = np.multiply(x, x, out=spare)
    root += 1
    np.sqrt(root, out=root)
    return np.divide(x, root, out=out)


def _slope(y: np.ndarray) -> np.ndarray:
    """How steep :func:`_bounded` is where its value is ``y``."""
    room = 1 - y * y
    return room * np.sqrt(room)


def _gate(x: np.ndarray) -> np.ndarray:
    """Values between 0 and 1, from shut to open."""
    return 0.5 * (_bounded(x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights by name: ``read`` (inputs), ``keep`` (recurrence) and ``bias`` per direction, ``out``, ``out_bias`` and ``follow``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, labels: int, hidden: int = 24, seed: int = 42) -> Tagger:
        draw = np.random.default_rng(seed)
        bias = np.zeros((2, 1, 4 * hidden), np.float32)
        bias[..., hidden: 2 * hidden] = 1
        return cls({
            "read": draw.normal(0, 0.3, (2, _INPUTS, 4 * hidden)).astype(np.float32),
            "keep": draw.normal(0, hidden ** -0.5, (2, hidden, 4 * hidden)).astype(np.float32), "bias": bias,
            "out": draw.normal(0, 0.1, (2 * hidden, labels)).astype(np.float32), "out_bias": np.zeros(labels, np.float32),
            "follow": np.zeros((labels, labels), np.float32)})

    def _run(self, inputs: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden values (windows, characters, both directions) and what the backward pass needs."""
        w = self.weights
        hidden, (n, width) = w["keep"].shape[1], inputs.shape
        both = np.stack([inputs, inputs[:, ::-1]])
        h, c, steps = np.zeros((2, n, hidden), np.float32), np.zeros((2, n, hidden), np.float32), []
        out = np.empty((width, 2, n, hidden), np.float32)
        for t in range(width):
            gates = np.stack([w["read"][d][both[d, :, t]] for d in (0, 1)]) + h @ w["keep"] + w["bias"]
            open_ = _gate(gates[..., : 3 * hidden])
            new = _bounded(gates[..., 3 * hidden:])
            before, last = c, h
            c = open_[..., hidden: 2 * hidden] * c + open_[..., :hidden] * new
            shown = _bounded(c)
            h = open_[..., 2 * hidden:] * shown
            out[t] = h
            steps.append((open_, new, before, shown, last))
        return np.concatenate([out[:, 0].transpose(1, 0, 2), out[::-1, 1].transpose(1, 0, 2)], axis=2), steps

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each label's chance at each character, how often labels are expected to follow each other, and the log of the sum over all paths."""
        n, width, labels = scores.shape
        follow = self.weights["follow"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + follow, 1)
        for t in range(width - 2, -1, -1):
            behind[:, t] = _log_sum(follow + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)
        pairs = np.zeros((labels, labels), np.float32)
        for t in range(1, width):
            pairs += np.exp(ahead[:, t - 1, :, None] + follow + (scores[:, t] + behind[:, t] - total[:, None])[:, None]).sum(axis=0)
        return np.exp(ahead + behind - total[:, None, None]), pairs, total

    def gradients(self, inputs: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of the true labels, and its gradient by every weight."""
        w, (n, width) = self.weights, inputs.shape
        hidden, labels = w["keep"].shape[1], len(w["out_bias"])
        values, steps = self._run(inputs)
        scores = values @ w["out"] + w["out_bias"]
        chances, pairs, total = self._chances(scores)
        rows, places = np.arange(n)[:, None], np.arange(width)
        path = scores[rows, places, truth].sum(axis=1) + w["follow"][truth[:, :-1], truth[:, 1:]].sum(axis=1)
        seen = np.zeros((labels, labels), np.float32)
        np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
        wrong = chances
        wrong[rows, places, truth] -= 1
        wrong /= n
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        grads["follow"] = (pairs - seen) / n
        grads["out"] = np.tensordot(values, wrong, ([0, 1], [0, 1]))
        grads["out_bias"] = wrong.sum(axis=(0, 1))
        back = wrong @ w["out"].T
        both = np.stack([inputs, inputs[:, ::-1]])
        given = np.stack([back[..., :hidden], back[:, ::-1, hidden:]])
        dh, dc = np.zeros((2, n, hidden), np.float32), np.zeros((2, n, hidden), np.float32)
        by_step = np.empty((2, width, n, 4 * hidden), np.float32)
        for t in range(width - 1, -1, -1):
            open_, new, before, shown, last = steps[t]
            let_in, kept, let_out = open_[..., :hidden], open_[..., hidden: 2 * hidden], open_[..., 2 * hidden:]
            dh = dh + given[:, :, t]
            dc = dc + dh * let_out * _slope(shown)
            gates = np.concatenate([dc * new, dc * before, dh * shown, dc * let_in], axis=2)
            gates[..., : 3 * hidden] *= 0.5 * _slope(2 * open_ - 1)
            gates[..., 3 * hidden:] *= _slope(new)
            by_step[:, t] = gates
            grads["keep"] += last.transpose(0, 2, 1) @ gates
            grads["bias"] += gates.sum(axis=1, keepdims=True)
            dh, dc = gates @ w["keep"].transpose(0, 2, 1), dc * kept
        for d in (0, 1):
            shown = np.arange(_INPUTS)[:, None] == both[d].T.reshape(-1)
            grads["read"][d] = shown.astype(np.float32) @ by_step[d].reshape(-1, 4 * hidden)
        return float((total - path).mean()), grads

    def fit(self, inputs: np.ndarray, truth: np.ndarray, steps: int, batch: int = 96, rate: float = 0.01, seed: int = 42) -> None:
        """Adam on random batches, with a rate that falls to a tenth."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(inputs), batch)
            _, grads = self.gradients(inputs[chosen], truth[chosen])
            size = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
            for name, grad in grads.items():
                grad = grad * min(1, 5 / (size + 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad ** 2
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7)
                self.weights[name] = (self.weights[name] - rate * (1 - 0.9 * step / steps) * change).astype(np.float32)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Each label's score at each character, as (labels, characters, windows).

        Computes what :meth:`_run` does without keeping anything for training.  One
        pass bounds all four gates, and every gate has its values side by side in memory.
        """
        w = self.weights
        hidden, (n, width) = w["keep"].shape[1], inputs.shape
        read, keep = (np.ascontiguousarray(x.reshape(2, -1, 4, hidden).transpose(0, 2, 1, 3)) for x in (w["read"] + w["bias"], w["keep"]))
        both = np.ascontiguousarray(np.stack([inputs.T, inputs[:, ::-1].T]), np.intp)
        out = np.empty((2, width, n, hidden), np.float32)
        gates, given = np.empty((2, 4, n, hidden), np.float32), np.empty((2, 4, n, hidden), np.float32)
        h, c, shown = (np.zeros((2, n, hidden), np.float32) for _ in range(3))
        for t in range(width):
            for d in (0, 1):
                for gate in range(4):
                    np.take(read[d, gate], both[d, t], axis=0, out=given[d, gate], mode="clip")
            np.matmul(h[:, None], keep, out=gates)
            gates += given
            _bounded(gates, gates, given)
            gates[:, :3] += 1
            let_in, kept, let_out, new = (gates[:, gate] for gate in range(4))
            c *= kept
            let_in *= new
            c += let_in
            c *= 0.5
            _bounded(c, shown, h)
            np.multiply(shown, let_out, out=h)
            h *= 0.5
            out[0, t], out[1, width - 1 - t] = h[0], h[1]
        ahead, behind = (w["out"][k: k + hidden].T @ out[d].reshape(-1, hidden).T for d, k in ((0, 0), (1, hidden)))
        return (ahead + behind + w["out_bias"][:, None]).reshape(-1, width, n)

    def find(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows whose best path has a label other than 0, these paths, and the chance of each of their labels.

        A path gains nothing by leaving label 0 where every other label is behind
        by more than any transitions can add, so only the other windows need a search.
        """
        scores, follow = self.scores(inputs), self.weights["follow"] - self.weights["follow"][0, 0]
        enter, leave = follow[0, 1:].max(), follow[1:, 0].max()
        most = max(0, enter, leave, enter + leave, follow[1:, 1:].max())
        rows = np.flatnonzero((scores[1:].max(axis=0) - scores[0] + most >= 0).any(axis=0))
        path, chances = self._best_paths(np.ascontiguousarray(scores[:, :, rows].transpose(2, 1, 0)))
        tagged = path.any(axis=1)
        return rows[tagged], path[tagged], chances[tagged]

    def _best_paths(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best label path of each window, and the chance of each of its labels."""
        (n, width, labels), follow = scores.shape, self.weights["follow"]
        came, best = np.empty((n, width, labels), np.int64), scores[:, 0]
        for t in range(1, width):
            ways = best[:, :, None] + follow
            came[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
        path = np.empty((n, width), np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(width - 1, 0, -1):
            path[:, t - 1] = came[np.arange(n), t, path[:, t]]
        return path, np.take_along_axis(self._chances(scores)[0], path[..., None], axis=2)[..., 0]
