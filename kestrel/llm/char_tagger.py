"""A character tagger: a bidirectional LSTM with CRF transitions, trained and run with numpy.

Texts are handled as windows of ``WINDOW`` characters. Tags are 0 for outside, and for each
kind k of span 2k+1 for its first character and 2k+2 for the others.
"""

from __future__ import annotations

import numpy as np

WINDOW = 96
SYMBOLS = 130  # ASCII, other characters, padding
_PAD, _OTHER = 129, 128


def char_numbers(text: str) -> np.ndarray:
    """The input symbols of a text's characters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, _OTHER).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class CharTagger:
    """The model and its training."""

    def __init__(self, kinds: int, hidden: int = 16, embedded: int = 12, seed: int = 3) -> None:
        chance = np.random.default_rng(seed)
        self.tags, self.hidden = 2 * kinds + 1, hidden

        def start(*shape: int) -> np.ndarray:
            return chance.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.weights = {"embedding": start(SYMBOLS, embedded), "out": start(2 * hidden, self.tags), "out_bias": np.zeros(self.tags, np.float32)}
        self.weights["moves"] = np.zeros((self.tags, self.tags), np.float32)
        for side in ("left", "right"):
            self.weights[side] = start(embedded + hidden, 4 * hidden)
            self.weights[f"{side}_bias"] = np.repeat([0, 1, 0, 0], hidden).astype(np.float32)  # open forget gates

    def _run(self, x: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """Hidden states (steps, rows, hidden) of one direction over embedded input."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        states = np.empty((*x.shape[:2], self.hidden), np.float32)
        for step in range(len(x)) if side == "left" else range(len(x) - 1, -1, -1):
            joined = np.concatenate([x[step], h], 1)
            gates = joined @ self.weights[side] + self.weights[f"{side}_bias"]
            i, f, o = (_sigmoid(gates[:, k * self.hidden : (k + 1) * self.hidden]) for k in range(3))
            g, before = np.tanh(gates[:, 3 * self.hidden :]), c
            c = f * c + i * g
            states[step] = h = o * np.tanh(c)
            if trace is not None:
                trace.append((step, joined, i, f, o, g, before, c))
        return states

    def emissions(self, symbols: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Tag scores (steps, rows, tags) for windows of symbols (rows, steps)."""
        x = self.weights["embedding"][symbols.T]
        sides = [self._run(x, side, None if traces is None else traces.setdefault(side, [])) for side in ("left", "right")]
        states = np.concatenate(sides, 2)
        if traces is not None:
            traces["states"] = states
        return states @ self.weights["out"] + self.weights["out_bias"]

    def _gradients(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log-likelihood of ``tags`` (rows, steps)."""
        traces: dict = {}
        scores, moves = self.emissions(symbols, traces), self.weights["moves"]
        steps, rows, _ = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _logsumexp(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _logsumexp(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _logsumexp(ahead[-1], 1)
        by_tag = np.exp(ahead + behind - whole[:, None])
        pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]
        found = {"moves": np.exp(pairs).sum((0, 1))}
        np.subtract.at(found["moves"], (tags[:, :-1], tags[:, 1:]), 1)
        by_tag[np.arange(steps)[:, None], np.arange(rows), tags.T] -= 1
        found["out"] = np.tensordot(traces["states"], by_tag, ((0, 1), (0, 1)))
        found["out_bias"] = by_tag.sum((0, 1))
        to_states = by_tag @ self.weights["out"].T
        found["embedding"] = np.zeros_like(self.weights["embedding"])
        width = self.weights["embedding"].shape[1]
        for k, side in enumerate(("left", "right")):
            total, bias = np.zeros_like(self.weights[side]), np.zeros(4 * self.hidden, np.float32)
            to_h = to_c = np.zeros((rows, self.hidden), np.float32)
            for step, joined, i, f, o, g, before, c in reversed(traces[side]):
                to_h = to_h + to_states[step, :, k * self.hidden : (k + 1) * self.hidden]
                bent = np.tanh(c)
                to_c = to_c + to_h * o * (1 - bent**2)
                gates = np.concatenate(
                    [to_c * g * i * (1 - i), to_c * before * f * (1 - f), to_h * bent * o * (1 - o), to_c * i * (1 - g**2)], 1
                )
                total += joined.T @ gates
                bias += gates.sum(0)
                to_joined = gates @ self.weights[side].T
                np.add.at(found["embedding"], symbols[:, step], to_joined[:, :width])
                to_h, to_c = to_joined[:, width:], to_c * f
            found[side], found[f"{side}_bias"] = total, bias
        return found

    def train(self, symbols: np.ndarray, tags: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches of windows."""
        chance = np.random.default_rng(5)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(passes):
            order = chance.permutation(len(symbols))
            for rows in np.array_split(order, -(-len(order) // batch)):
                step += 1
                for name, slope in self._gradients(symbols[rows], tags[rows]).items():
                    slope = np.clip(slope / len(rows), -1, 1)
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope**2 - square[name])
                    near = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                    self.weights[name] -= (rate * near).astype(np.float32)

    def _best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence (rows, steps) of each window."""
        steps, rows, _ = scores.shape
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, steps):
            paths = best[:, :, None] + self.weights["moves"]
            came[t] = paths.argmax(1)
            best = scores[t] + paths.max(1)
        tags = np.empty((steps, rows), np.int64)
        tags[-1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(rows), tags[t]]
        return tags.T

    def tag(self, symbols: np.ndarray, of_interest: np.ndarray) -> np.ndarray:
        """One tag per symbol of a long sequence; 0 away from the positions ``of_interest``.

        Windows overlap by half. Each character has its tag from the window in whose middle half it
        lies, so that every tag is decided with context on both sides.
        """
        half = WINDOW // 2
        padded = np.concatenate([np.full(half // 2, _PAD), symbols, np.full(WINDOW, _PAD)])
        near = np.unique(np.concatenate([(of_interest + shift) // half for shift in (-half, 0, half)]))
        windows = near[(near >= 0) & (near * half < len(symbols))]
        tags = np.zeros(len(symbols) + WINDOW, np.int64)
        for some in np.array_split(windows, -(-len(windows) // 2048)) if len(windows) else []:
            found = self._best_tags(self.emissions(padded[some[:, None] * half + np.arange(WINDOW)]))
            tags[some[:, None] * half + np.arange(half)] = found[:, half // 2 : half // 2 + half]
        return tags[: len(symbols)]
