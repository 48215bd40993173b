"""A character-level bidirectional LSTM with CRF transitions, in numpy.

It reads windows of character classes and gives every character a tag: outside,
or the beginning or inside of a span of one kind.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def allowed_steps(kinds: int) -> np.ndarray:
    """Penalties that forbid an inside tag after anything but the same kind's tags.

    Tag 0 is outside; kind k begins with tag 2k + 1 and goes on with tag 2k + 2.
    """
    tags = 2 * kinds + 1
    penalty = np.zeros((tags, tags), np.float32)
    for inside in range(2, tags, 2):
        penalty[:, inside] = -30
        penalty[[inside - 1, inside], inside] = 0
    return penalty


@dataclass
class Tagger:
    """Parameters by name; the first axis of the LSTM's is the reading direction."""

    parameters: dict[str, np.ndarray]
    kinds: int

    @classmethod
    def new(cls, classes: int, kinds: int, hidden: int = HIDDEN) -> Tagger:
        random, tags = np.random.default_rng(0), 2 * kinds + 1
        shapes = {
            "input": (2, classes, 4 * hidden),
            "state": (2, hidden, 4 * hidden),
            "output": (2, hidden, tags),
            "bias": (tags,),
            "steps": (tags, tags),
        }
        made = {name: random.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        made["input"][:, :, hidden : 2 * hidden] += 1.0  # remember by default
        made["steps"] *= 0.1
        return cls(made, kinds)

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores of every character, and what each step leaves for the way back."""
        p, size = self.parameters, self.parameters["state"].shape[1]
        count, length = windows.shape
        both = np.stack([windows, windows[:, ::-1]])
        h = np.zeros((2, count, size), np.float32)
        c = np.zeros_like(h)
        states, kept = np.zeros((length, 2, count, size), np.float32), []
        for t in range(length):
            z = np.stack([p["input"][d][both[d, :, t]] for d in range(2)]) + np.matmul(h, p["state"])
            gates = _sigmoid(z[..., : 3 * size])
            new = np.tanh(z[..., 3 * size :])
            before, held = c, h
            c = gates[..., size : 2 * size] * c + gates[..., :size] * new
            squashed = np.tanh(c)
            h = gates[..., 2 * size :] * squashed
            states[t] = h
            kept.append((gates, new, before, held, squashed))
        scores = np.matmul(states[:, 0], p["output"][0]) + np.matmul(states[::-1, 1], p["output"][1]) + p["bias"]
        return scores, [both, states, kept]

    def chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over each window: the chance of every tag, and expected transition counts."""
        step = np.exp(self.parameters["steps"] + allowed_steps(self.kinds))
        seen = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        forward[0] = seen[0] / seen[0].sum(axis=1, keepdims=True)
        for t in range(1, len(seen)):
            moved = (forward[t - 1] @ step) * seen[t]
            forward[t] = moved / moved.sum(axis=1, keepdims=True)
        for t in range(len(seen) - 1, 0, -1):
            moved = (seen[t] * backward[t]) @ step.T
            backward[t - 1] = moved / moved.sum(axis=1, keepdims=True)
        found = forward * backward
        found /= found.sum(axis=2, keepdims=True)
        tags = step.shape[0]
        left, right = forward[:-1].reshape(-1, tags), (seen * backward)[1:].reshape(-1, tags)
        weight = 1 / ((left @ step) * right).sum(axis=1, keepdims=True)
        return found, (left * weight).T @ right * step

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tag sequence of each window (Viterbi), and the chance of each of its tags."""
        scores, _ = self.read(windows)
        step = self.parameters["steps"] + allowed_steps(self.kinds)
        best, back = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + step[None]
            back[t] = paths.argmax(axis=1)
            best = np.take_along_axis(paths, back[t][:, None].astype(np.int64), 1)[:, 0] + scores[t]
        tags = np.zeros(windows.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = back[t][np.arange(len(tags)), tags[:, t]]
        chances, _ = self.chances(scores)
        return tags, np.take_along_axis(chances.transpose(1, 0, 2), tags[:, :, None], 2)[:, :, 0]

    def slopes(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """How the log-likelihood of the given tags, per window, changes with each parameter."""
        p, size = self.parameters, self.parameters["state"].shape[1]
        scores, (both, states, kept) = self.read(windows)
        chances, moves = self.chances(scores)
        count, length = windows.shape
        wrong = -chances
        wrong[np.arange(length)[:, None], np.arange(count)[None, :], tags.T] += 1
        held = np.zeros_like(moves)
        np.add.at(held, (tags[:, :-1], tags[:, 1:]), 1)
        made = {name: np.zeros_like(value) for name, value in p.items()}
        made["steps"], made["bias"] = held - moves, wrong.sum(axis=(0, 1))
        by_direction = np.stack([wrong, wrong[::-1]], axis=1)
        made["output"] = np.einsum("tdnh,tdnk->dhk", states, by_direction, optimize=True)
        inputs = np.zeros((2, length, count, 4 * size), np.float32)
        to_h, to_c = np.zeros((2, count, size), np.float32), np.zeros((2, count, size), np.float32)
        for t in range(length - 1, -1, -1):
            gates, new, before, h, squashed = kept[t]
            enter, keep, leave = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]
            to_h = to_h + np.matmul(by_direction[t], p["output"].transpose(0, 2, 1))
            to_c = to_c + to_h * leave * (1 - squashed**2)
            pulls = np.concatenate([to_c * new, to_c * before, to_h * squashed], axis=2) * gates * (1 - gates)
            z = np.concatenate([pulls, to_c * enter * (1 - new**2)], axis=2)
            inputs[:, t] = z
            made["state"] += np.matmul(h.transpose(0, 2, 1), z)
            to_h, to_c = np.matmul(z, p["state"].transpose(0, 2, 1)), to_c * keep
        classes = np.arange(made["input"].shape[1])
        for d in range(2):
            which = (both[d].T.reshape(1, -1) == classes[:, None]).astype(np.float32)
            made["input"][d] = which @ inputs[d].reshape(-1, 4 * size)
        return {name: value / count for name, value in made.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64) -> None:
        """Adam steps over random batches, with a rate that falls to a tenth."""
        random = np.random.default_rng(1)
        first = {name: np.zeros_like(value) for name, value in self.parameters.items()}
        second = {name: np.zeros_like(value) for name, value in self.parameters.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(windows), batch)
            rate = 0.02 * (1 - 0.9 * step / steps)
            for name, slope in self.slopes(windows[rows], tags[rows]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
                self.parameters[name] = (self.parameters[name] + rate * move).astype(np.float32)
