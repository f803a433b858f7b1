"""A bidirectional LSTM over characters with a CRF on top, in numpy.

It marks spans of several kinds in short windows of text. Each kind has two tags, one for a
span's first character and one for the others; tag 0 is for all other text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_CODES = 72
PAD = 0
_FORBIDDEN = np.float32(-1e4)


def _code_table() -> np.ndarray:
    """A small number per code point: digits and the cases of letters aren't told apart, nor
    are characters beyond ASCII."""
    table = np.full(129, 71, dtype=np.int64)
    signs = [c for c in range(32, 127) if not chr(c).isalnum()]
    table[:32] = 1
    table[signs] = np.arange(2, 2 + len(signs))
    table[ord("0"):ord("9") + 1] = 2 + len(signs)
    letters = np.arange(26) + 3 + len(signs)
    table[ord("a"):ord("z") + 1] = letters
    table[ord("A"):ord("Z") + 1] = letters
    return table


_CODES = _code_table()


def codes_of(text: str) -> np.ndarray:
    """The character code at every position of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CODES[np.minimum(points, 128)]


def tags_of(spans: list[tuple[int, int, int]], length: int) -> np.ndarray:
    """The tag of every position, from ``start, end, kind`` of each span."""
    tags = np.zeros(length, dtype=np.int64)
    for start, end, kind in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class CharTagger:
    """Weights of both directions are stacked: the first axis is forward, then backward."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, n_kinds: int, hidden: int = 16, seed: int = 3) -> CharTagger:
        rng = np.random.default_rng(seed)
        tags = 1 + 2 * n_kinds

        def drawn(*shape, scale):
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls({"input": drawn(2, N_CODES, 4 * hidden, scale=0.3),
                    "state": drawn(2, hidden, 4 * hidden, scale=hidden ** -0.5),
                    "output": drawn(2, hidden, tags, scale=0.3),
                    "bias": np.zeros(tags, dtype=np.float32),
                    "moves": np.zeros((tags, tags), dtype=np.float32)})

    @property
    def moves(self) -> np.ndarray:
        """Scores of each tag after each other; a span can't go on where none began."""
        moves = self.weights["moves"].copy()
        for inner in range(2, len(moves), 2):
            before = np.ones(len(moves), dtype=bool)
            before[[inner - 1, inner]] = False
            moves[before, inner] = _FORBIDDEN
        return moves

    def _run(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores for every position, and the states that training needs."""
        n, length = codes.shape
        w = self.weights
        both = np.stack([codes, codes[:, ::-1]])
        size = w["state"].shape[1]
        h = np.zeros((2, n, size), dtype=np.float32)
        c = np.zeros_like(h)
        out = np.empty((2, length, n, size), dtype=np.float32)
        steps = []
        for t in range(length):
            z = h @ w["state"]
            z[0] += w["input"][0][both[0, :, t]]
            z[1] += w["input"][1][both[1, :, t]]
            gates = _sigmoid(z[..., :3 * size])
            new = np.tanh(z[..., 3 * size:])
            i, f, o = gates[..., :size], gates[..., size:2 * size], gates[..., 2 * size:]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            steps.append((h, before, i, f, o, new, squashed))
            h = o * squashed
            out[:, t] = h
        scores = out[0] @ w["output"][0] + out[1, ::-1] @ w["output"][1] + w["bias"]
        return scores, [both, steps, out]

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """The mean loss of a batch (negative log-likelihood of its tags) and its slopes."""
        scores, (both, steps, out) = self._run(codes)
        length, n, k = scores.shape
        moves = self.moves
        ahead = np.empty_like(scores)
        behind = np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1][..., None] + moves + (scores + behind)[1:][:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        at, row = np.arange(length)[:, None], np.arange(n)
        truth = tags.T
        loss = total.sum() - scores[at, row, truth].sum() - moves[truth[:-1], truth[1:]].sum()
        slope[at, row, truth] -= 1
        np.subtract.at(pairs, (truth[:-1], truth[1:]), 1)
        slope /= n

        w, grads = self.weights, {"moves": pairs / n, "bias": slope.sum(axis=(0, 1))}
        turned = np.stack([slope, slope[::-1]])
        flat = (2, length * n, -1)
        grads["output"] = out.reshape(flat).transpose(0, 2, 1) @ turned.reshape(flat)
        dh_out = turned @ w["output"].transpose(0, 2, 1)[:, None]
        dz = np.empty((2, length, n, w["state"].shape[2]), dtype=np.float32)
        dh = np.zeros_like(out[:, 0])
        dc = np.zeros_like(dh)
        for t in range(length - 1, -1, -1):
            _, before, i, f, o, new, squashed = steps[t]
            dh = dh + dh_out[:, t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz[:, t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f),
                                       dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], 2)
            dc = dc * f
            dh = dz[:, t] @ w["state"].transpose(0, 2, 1)
        states = np.stack([s[0] for s in steps], axis=1)
        grads["state"] = states.reshape(flat).transpose(0, 2, 1) @ dz.reshape(flat)
        hot = (both.transpose(0, 2, 1).reshape(2, 1, -1) == np.arange(N_CODES)[:, None])
        grads["input"] = hot.astype(np.float32) @ dz.reshape(flat)
        return float(loss / n), grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48,
            rate: float = 0.02, seed: int = 11) -> list[float]:
        """Trains with Adam on windows of equal length and returns the loss of every step."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            loss, grads = self._gradients(codes[rows], tags[rows])
            losses.append(loss)
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g ** 2 - square[k])
                self.weights[k] -= (now * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return losses

    def spans(self, codes: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """``window, start, end, kind, margin`` of the spans on each window's best path.

        The margin is how much better the path scores there than with no span.
        """
        if not len(codes):
            return []
        scores, _ = self._run(codes)
        length, n, _ = scores.shape
        moves = self.moves
        best, back = scores[0].copy(), []
        best[:, 2::2] = _FORBIDDEN
        for t in range(1, length):
            reach = best[:, :, None] + moves
            back.append(reach.argmax(axis=1))
            best = reach.max(axis=1) + scores[t]
        tags = np.empty((length, n), dtype=np.int64)
        tags[-1] = best.argmax(axis=1)
        row = np.arange(n)
        for t in range(length - 2, -1, -1):
            tags[t] = back[t][row, tags[t + 1]]
        gain = scores[np.arange(length)[:, None], row, tags] - scores[..., 0]
        gain[1:] += moves[tags[:-1], tags[1:]] - moves[0, 0]
        gain = np.concatenate([np.zeros((1, n)), np.cumsum(gain, axis=0)])
        found = []
        for t, r in zip(*np.nonzero(tags % 2), strict=True):
            kind, end = (tags[t, r] - 1) // 2, t + 1
            while end < length and tags[end, r] == 2 + 2 * kind:
                end += 1
            found.append((int(r), int(t), int(end), int(kind), float(gain[end, r] - gain[t, r])))
        return sorted(found)
