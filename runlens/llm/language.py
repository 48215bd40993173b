"""Language identification by a linear-chain conditional random field over words.

Every word gets a language label, so a text may switch languages on the way.  Labels
follow from affixes, character n-grams and the word itself, and from learned
transitions between neighbours; forward-backward gives the chance of each label.  A
text's language is the one that most of its words are likely to be in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.words import FOLDED, LETTERS, Words, mix, slices, split_words

#: Most documents with a known language that a model is fitted on, in the order of a hash of their key.
FIT_DOCUMENTS = 1_500
FEATURES = 1 << 16
UNKNOWN = "und"

_ASCII_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_LETTER = _ASCII_LETTER | (np.arange(256) >= 128)
_SENTENCE_END = np.isin(np.arange(256), [ord("."), ord("?")])


def word_features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids of the chosen words one after the other, and where each word's begin.

    They are every run of three bytes (a word's edges count as white space), the first
    and last four bytes, and the whole word.
    """
    padded = np.concatenate([[np.uint64(0)] * 4, FOLDED[words.data], [np.uint64(0)] * 4])
    start, end = words.start[chosen] + 4, words.end[chosen] + 4
    size = end - start
    first = np.cumsum(size + 3) - (size + 3)
    word = np.repeat(np.arange(len(chosen)), size)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + start[word]
    left = np.where(at > start[word], padded[at - 1], np.uint64(1))
    right = np.where(at < end[word] - 1, padded[at + 1], np.uint64(1))
    ids = np.zeros(int((size + 3).sum()), np.uint64)
    own = np.ones(len(ids), bool)
    own[(first[:, None] + np.arange(3)).ravel()] = False
    ids[own] = padded[at] * np.uint64(3) + left * np.uint64(5) + right * np.uint64(7)
    for place, (edge, step, salt) in enumerate(((start, 1, 11), (end - 1, -1, 13))):
        total = np.full(len(chosen), salt, np.uint64)
        for i in range(4):
            inside = size > i
            total = total * np.uint64(31) + np.where(inside, padded[edge + step * np.where(inside, i, 0)], np.uint64(0))
        ids[first + place] = total
    ids[first + 2] = words.hashes(LETTERS)[chosen]
    return (mix(ids) % np.uint64(FEATURES)).astype(np.int64), first


def chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every sentence; a sentence ends with a full stop or its text."""
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = _SENTENCE_END[words.data[words.end - 1]]
    last[:-1] |= words.text[1:] != words.text[:-1]
    last[-1] = True
    stops = np.flatnonzero(last) + 1
    starts = np.concatenate([[0], stops[:-1]])
    return starts, stops - starts


def label_chances(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: the chance of each label, and expected transition counts."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    seen = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    forward, backward = seen / seen.sum(axis=1, keepdims=True), np.ones_like(seen)
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        moved = (forward[at - 1] @ step) * seen[at]
        forward[at] = moved / moved.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        moved = (seen[at] * backward[at]) @ step.T
        backward[at - 1] = moved / moved.sum(axis=1, keepdims=True)
    chances = forward * backward
    chances /= chances.sum(axis=1, keepdims=True)
    follows = np.ones(len(scores), bool)
    follows[starts] = False
    at = np.flatnonzero(follows)
    left, right = forward[at - 1], seen[at] * backward[at]
    weight = 1 / np.einsum("ni,ij,nj->n", left, step, right)
    return chances, (left * weight[:, None]).T @ right * step


@dataclass
class LanguageModel:
    """Weights of the hashed features for each language, and of the transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_chances(self, words: Words) -> np.ndarray:
        """The chance of each language for every word."""
        _, chosen, inverse = np.unique(words.hashes(FOLDED), return_index=True, return_inverse=True)
        ids, first = word_features(words, chosen)
        scores = np.add.reduceat(self.weights[ids], first, axis=0)[inverse]
        return label_chances(scores, self.transitions, *chains(words))[0]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and the mean chance of it over the words with letters."""
        count = len(column)
        words = split_words(column)
        if not self.languages or not len(words.start):
            return [UNKNOWN] * count, np.zeros(count)
        chances = self.word_chances(words)
        lettered = words.counts(_LETTER) > 0
        sums = [np.bincount(words.text, chances[:, k] * lettered, count) for k in range(len(self.languages))]
        share = np.stack(sums, axis=1) / np.maximum(np.bincount(words.text, lettered, count), 1)[:, None]
        best = share.argmax(axis=1)
        known = np.bincount(words.text, words.counts(_ASCII_LETTER), count) > 0
        for i in np.flatnonzero(~known):
            known[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
        return names, np.where(known, share[np.arange(count), best], 0.0).clip(0, 1)

    def passages(self, column: pa.Array) -> list[list[dict]]:
        """For each text its stretches of words of one language, in order, with the mean chance of that language."""
        found: list[list[dict]] = [[] for _ in range(len(column))]
        words = split_words(column)
        if not self.languages or not len(words.start):
            return found
        chances = self.word_chances(words)
        best, place = chances.argmax(axis=1), words.position()
        change = np.flatnonzero((np.diff(best) != 0) | (np.diff(words.text) != 0)) + 1
        cuts = np.concatenate([[0], change, [len(best)]])
        sums = np.add.reduceat(chances.max(axis=1), cuts[:-1])
        for begin, end, total in zip(cuts[:-1], cuts[1:], sums, strict=True):
            part = {"lang": self.languages[best[begin]], "first_word": int(place[begin]), "last_word": int(place[end - 1])}
            found[words.text[begin]].append(part | {"score": float(total / (end - begin))})
        return found


def fit_languages(
    labelled: DataFrame, *, limit: int = FIT_DOCUMENTS, key: str = "doc_id", text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Fit a model on texts of a known language; rows where either is NULL are left out.

    Sentences of different texts are strung together, so that the model learns how
    languages follow one another in mixed text.  At most ``limit`` texts reach the driver.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = usable.select(text, language, F.xxhash64(key).alias("_order")).orderBy("_order", language)
    rows = sample.limit(limit).select(text, language).toArrow()
    if not rows.num_rows:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    names = rows[language].to_pylist()
    languages = sorted(set(names))
    count = len(languages)
    words = split_words(rows[text].combine_chunks())
    truth = np.array([languages.index(name) for name in names])[words.text]
    _, chosen, inverse = np.unique(words.hashes(FOLDED), return_index=True, return_inverse=True)
    ids, first = word_features(words, chosen)
    size = np.diff(np.append(first, len(ids)))
    starts, lengths = chains(words)
    random = np.random.default_rng(0)
    weights = np.zeros((FEATURES, count), np.float32)
    squares = np.full((FEATURES, count), 1e-3, np.float32)
    transitions, transition_squares = np.zeros((count, count)), np.full((count, count), 1e-3)
    for _ in range(2):
        order = random.permutation(len(starts))
        for group in np.array_split(order, max(1, len(order) // 2000)):
            index = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[group], lengths[group], strict=True)])
            used, place = np.unique(inverse[index], return_inverse=True)
            begin = np.cumsum(size[used]) - size[used]
            own = np.arange(size[used].sum()) - np.repeat(begin - first[used], size[used])
            scores = np.add.reduceat(weights[ids[own]], begin, axis=0)[place]
            cuts = np.arange(0, len(index), 40)  # one chain spans several sentences, each from any text
            chances, moves = label_chances(scores, transitions, cuts, np.diff(np.append(cuts, len(index))))
            label = truth[index]
            wrong = -chances
            wrong[np.arange(len(index)), label] += 1
            by_word = np.stack([np.bincount(place, wrong[:, k], len(used)) for k in range(count)], axis=1)
            spread = np.repeat(by_word, size[used], axis=0)
            slope = np.stack([np.bincount(ids[own], spread[:, k], FEATURES) for k in range(count)], axis=1)
            squares += slope.astype(np.float32) ** 2
            weights += (0.1 * slope / np.sqrt(squares)).astype(np.float32)
            inner = np.flatnonzero(np.arange(len(index)) % 40)
            held = np.bincount(label[inner - 1] * count + label[inner], minlength=count**2).reshape(count, count)
            transition_squares += (held - moves) ** 2
            transitions += 0.1 * (held - moves) / np.sqrt(transition_squares)
    return LanguageModel(languages, weights, transitions)


def label_languages(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every row.

    Texts that are NULL or hold no letter get ``und`` and a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            names, scores = shared.value.predict(batch.column(text))
            yield pa.record_batch(
                [batch.column(key), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [key, "lang_pred", "score"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(label, f"`{key}` {kind}, lang_pred string, score double")


def label_passages(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``passages`` for every row: where the text is in which language.

    A passage has the ``lang`` of its words, its ``first_word`` and ``last_word``, counted from
    0, and the mean chance of that language as ``score``.  NULL and blank texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [("lang", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = pa.array(shared.value.passages(batch.column(text)), pa.list_(pa.struct(fields)))
            yield pa.record_batch([batch.column(key), found], [key, "passages"])

    kind = docs.schema[key].dataType.simpleString()
    struct = "struct<lang:string,first_word:bigint,last_word:bigint,score:double>"
    return docs.select(key, text).mapInArrow(label, f"`{key}` {kind}, passages array<{struct}>")
