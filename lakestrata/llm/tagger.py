"""Character-level sequence tagger: a bidirectional LSTM with conditional random field transitions.

Written in numpy, for short windows of characters. Characters are reduced to classes, in which
only the letters of "at" and "dot" can be told apart, and tags are 0 (outside), 2k + 1 (first character of a span of kind k) and 2k + 2 (the others).
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
STRIDE = WINDOW // 2
HIDDEN = 16
OWN_CLASS = "0@.+-()_%,:;=/\"' \n[]{}adot"
DIGIT, AT, LOWER, UPPER, OTHER = 0, 1, len(OWN_CLASS), len(OWN_CLASS) + 1, len(OWN_CLASS) + 2
CLASSES = OTHER + 1
ONE_HOT = np.eye(CLASSES)


def _class_table() -> np.ndarray:
    table = np.full(128, OTHER, np.uint8)
    for char in map(chr, range(128)):
        own = "0" if char.isdigit() else char.lower()
        table[ord(char)] = OWN_CLASS.index(own) if own in OWN_CLASS else LOWER if char.islower() else (
            UPPER if char.isupper() else OTHER)
    return table


TABLE = _class_table()


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, TABLE[np.minimum(codes, 127)], LOWER).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Tagger:
    """Parameters of the network. `kinds` is the number of span kinds."""

    def __init__(self, kinds: int, seed: int = 3):
        random, self.tags = np.random.default_rng(seed), 2 * kinds + 1

        def normal(*shape: int) -> np.ndarray:
            return random.normal(size=shape) / np.sqrt(shape[0])

        gates = 4 * HIDDEN
        self.params = {"out": normal(2 * HIDDEN, self.tags), "bias": np.zeros(self.tags),
                       "moves": np.zeros((self.tags, self.tags))}
        for way in ("ahead", "back"):
            self.params |= {f"{way}_in": normal(CLASSES, gates) * 2, f"{way}_state": normal(HIDDEN, gates)}
            self.params[f"{way}_in"][:, :HIDDEN] += 1  # remember by default

    def _lstm(self, classes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each character, (windows, characters, HIDDEN), and what the gradient needs."""
        inputs, recurrent = self.params[f"{way}_in"], self.params[f"{way}_state"]
        state = cell = np.zeros((len(classes), HIDDEN))
        states, steps = np.empty((*classes.shape, HIDDEN)), []
        for at in range(classes.shape[1]):
            gates = inputs[classes[:, at]] + state @ recurrent
            keep, write, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, previous = cell, state
            cell = keep * before + write * new
            shown = np.tanh(cell)
            state = show * shown
            states[:, at] = state
            steps.append((keep, write, show, new, before, shown, previous))
        return states, steps

    def _lstm_gradient(self, classes: np.ndarray, way: str, steps: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        recurrent = self.params[f"{way}_state"]
        to_in, to_state = np.zeros_like(self.params[f"{way}_in"]), np.zeros_like(recurrent)
        state = cell = np.zeros((len(classes), HIDDEN))
        for at in reversed(range(classes.shape[1])):
            keep, write, show, new, before, shown, previous = steps[at]
            state = state + wanted[:, at]
            cell = cell + state * show * (1 - shown ** 2)
            gates = np.concatenate([cell * before * keep * (1 - keep), cell * new * write * (1 - write),
                                    state * shown * show * (1 - show), cell * write * (1 - new ** 2)], axis=1)
            to_in += ONE_HOT[classes[:, at]].T @ gates
            to_state += previous.T @ gates
            state, cell = gates @ recurrent.T, cell * keep
        return {f"{way}_in": to_in, f"{way}_state": to_state}

    def emissions(self, classes: np.ndarray) -> np.ndarray:
        """Score of every tag at every character of equally long windows."""
        ahead, back = self._lstm(classes, "ahead")[0], self._lstm(classes[:, ::-1], "back")[0][:, ::-1]
        return np.concatenate([ahead, back], axis=2) @ self.params["out"] + self.params["bias"]

    def gradient(self, classes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tag sequences."""
        ahead, ahead_steps = self._lstm(classes, "ahead")
        back, back_steps = self._lstm(classes[:, ::-1], "back")
        hidden = np.concatenate([ahead, back[:, ::-1]], axis=2)
        scores = hidden @ self.params["out"] + self.params["bias"]
        to_scores, to_moves = self._field_gradient(scores, tags)
        to_scores /= len(classes)
        to_hidden = to_scores @ self.params["out"].T
        flat = to_scores.reshape(-1, self.tags)
        return {"out": hidden.reshape(-1, 2 * HIDDEN).T @ flat, "bias": flat.sum(axis=0), "moves": to_moves / len(classes),
                **self._lstm_gradient(classes, "ahead", ahead_steps, to_hidden[:, :, :HIDDEN]),
                **self._lstm_gradient(classes[:, ::-1], "back", back_steps, to_hidden[:, ::-1, HIDDEN:])}

    def _field_gradient(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus actual tags and tag pairs, by the forward-backward algorithm."""
        windows, length, _ = scores.shape
        moves = np.exp(self.params["moves"])
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        left, right = np.empty_like(local), np.empty_like(local)
        left[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        right[:, -1] = 1.0
        for at in range(1, length):
            step = left[:, at - 1] @ moves * local[:, at]
            left[:, at] = step / step.sum(axis=1, keepdims=True)
        for at in reversed(range(length - 1)):
            step = (right[:, at + 1] * local[:, at + 1]) @ moves.T
            right[:, at] = step / step.sum(axis=1, keepdims=True)
        expected = left * right
        expected /= expected.sum(axis=2, keepdims=True)
        pairs = left[:, :-1, :, None] * moves * (right * local)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        to_moves = pairs.sum(axis=(0, 1))
        np.subtract.at(to_moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        rows, places = np.indices(tags.shape)
        expected[rows, places, tags] -= 1
        return expected, to_moves

    def train(self, classes: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02) -> None:
        """Adam updates on random batches of labelled windows; the rate falls to 0."""
        random = np.random.default_rng(4)
        mean = {name: np.zeros_like(value) for name, value in self.params.items()}
        square = {name: np.zeros_like(value) for name, value in self.params.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(classes), batch)
            gradient = self.gradient(classes[chosen], tags[chosen])
            norm = np.sqrt(sum((g ** 2).sum() for g in gradient.values()))
            for name, value in gradient.items():
                value = value * min(1.0, 5.0 / max(norm, 1e-9))
                mean[name] += 0.1 * (value - mean[name])
                square[name] += 0.01 * (value ** 2 - square[name])
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                self.params[name] -= rate * (1 - step / (steps + 1)) * change

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence for the emissions of one stretch of text."""
        moves, best, origin = self.params["moves"], scores[0], np.zeros(scores.shape, np.int64)
        for at in range(1, len(scores)):
            ways = best[:, None] + moves
            origin[at] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[at]
        tags = np.empty(len(scores), np.int64)
        tags[-1] = best.argmax()
        for at in reversed(range(1, len(scores))):
            tags[at - 1] = origin[at, tags[at]]
        return tags

    def spans(self, texts: list[np.ndarray], at_once: int = 2048,
              places: list[np.ndarray] | None = None) -> list[list[tuple[int, int, int]]]:
        """Spans (start, end, kind) in the character classes of whole texts.

        Only windows around `places` are scored: for each text the positions of signs that every
        span holds one of. Without them, these are its digits and at signs. Windows overlap by half. Where they do, their scores are averaged, weighted by the distance
        from the window's edge, and each covered stretch is decoded as a whole.
        """
        windows = []
        for number, classes in enumerate(texts):
            marks = (np.flatnonzero(classes <= AT) if places is None else places[number]) // STRIDE
            windows += [(number, int(w) * STRIDE) for w in np.unique(np.r_[marks, marks - 1]) if w >= 0]
        taper = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        stretch: list = [None, 0, None, None]  # text, start, summed scores and weights so far

        def decode() -> None:
            number, start, scores, weights = stretch
            if number is not None:
                size = min(len(scores), len(texts[number]) - start)
                found[number] += tagged_spans(self.best_tags((scores / weights)[:size]), start)

        for first in range(0, len(windows), at_once):
            part = windows[first:first + at_once]
            classes = np.full((len(part), WINDOW), OWN_CLASS.index("\n"), np.uint8)
            for row, (number, at) in zip(classes, part):
                text = texts[number][at:at + WINDOW]
                row[:len(text)] = text
            for (number, at), scores in zip(part, self.emissions(classes) * taper):
                end = stretch[1] + len(stretch[2]) if stretch[0] == number else -1
                if at >= end:
                    decode()
                    stretch = [number, at, scores, taper.astype(float)]
                else:
                    overlap = end - at
                    stretch[2][-overlap:] += scores[:overlap]
                    stretch[3][-overlap:] += taper[:overlap]
                    stretch[2] = np.concatenate([stretch[2], scores[overlap:]])
                    stretch[3] = np.concatenate([stretch[3], taper[overlap:]])
        decode()
        return found


def tagged_spans(tags: np.ndarray, offset: int) -> list[tuple[int, int, int]]:
    """Runs of tags of one kind as (start, end, kind); a first-character tag starts a new run."""
    inside = tags > 0
    kinds = (tags - 1) // 2
    starts = inside & ((tags % 2 == 1) | np.r_[True, ~inside[:-1] | (kinds[1:] != kinds[:-1])])
    spans = []
    for start in np.flatnonzero(starts):
        end = start + 1
        while end < len(tags) and inside[end] and not starts[end]:
            end += 1
        spans.append((offset + int(start), offset + int(end), int(kinds[start])))
    return spans
