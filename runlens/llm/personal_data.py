"""Finding personal data: plain patterns, and a learned tagger for what is written otherwise.

Patterns find e-mail and IP addresses, card and phone numbers in their usual form.  A
character-level tagger (:mod:`runlens.llm.tagger`), fitted on spans that the patterns
label and on variants of them, adds numbers and addresses in unusual forms.  It reads
overlapping windows; each span it finds belongs to one window, and spans are settled
over the whole text so that none overlap.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.fitting import fit_in_task, sample_rows
from runlens.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Characters of a window, of which the middle half is its own, and the least chance of an added span's tags.
WINDOW = 64
LEAST_CHANCE = 0.8
#: About how many documents examples for the tagger are taken from at most, chosen by a hash of their key.
FIT_DOCUMENTS = 4_000
#: Most examples from one document, and every how many digits or ``@`` outside of spans one is an example.
FIT_WINDOWS, PLAIN_STEP = 8, 16

_LOCAL_PART = frozenset("._%+-" + string.ascii_letters + string.digits)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile("[0-9@]")


def _luhn(digits: str) -> bool:
    odd, even = map(int, digits[-1::-2]), (int(d) * 2 for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, ``@`` and domain, found from the ``@`` signs."""
    done = 0
    for domain in _DOMAIN.finditer(text):
        at = start = domain.start()
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            done = domain.end()
            yield "email", start, done


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual form as (kind, start, end), ordered by kind and then start.

    Matches of one kind do not overlap, those of different kinds may.  A match whose
    numbers are not valid is dropped as a whole.
    """
    found: list[Span] = list(_emails(text)) if "@" in text else []
    if not re.search("[0-9]", text):
        return found
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _classes(text: str) -> np.ndarray:
    """Character classes: digits alike, letters by vowel, consonant or other, ASCII marks by themselves."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


def _class_of(code: int) -> int:
    character = chr(code)
    if character.isdigit():
        return 1
    if character.isalpha():
        return 2 if character in "abcdefABCDEF" else 3
    return 4 + code if 32 <= code < 128 else 0


_CLASS = np.array([_class_of(code) if code < 128 else 4 for code in range(129)])
_CLASSES = 4 + 128


def _variant(kind: str, value: str, random: np.random.Generator) -> str:
    """The same personal data as people write it otherwise; half of the time it stays as it is."""
    if random.random() < 0.5:
        return value
    if kind == "phone":
        return re.sub(r"^\+[0-9]+[ .-]?", random.choice(["", "0", "00 "]), value)
    if kind == "email":
        return value.replace("@", " @ ") if random.random() < 0.5 else value.replace("@", "(@)")
    if kind == "card":
        digits = re.sub("[^0-9]", "", value)
        return str(random.choice([".", "/", " - "])).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return value.replace(".", random.choice([" . ", "[.]"]))


def _examples(text: str, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of character classes and tags around a text's labelled spans and around other digits."""
    random = np.random.default_rng(seed)
    spans = sorted(pattern_spans(text), key=lambda span: (span[1], -span[2]))
    inside = np.zeros(len(text) + 1, bool)
    for _, start, end in spans:
        inside[start:end] = True
    for kind, start, end in spans:
        value = _variant(kind, text[start:end], random)
        lead = int(random.integers(0, max(1, WINDOW - len(value))))
        left = text[max(0, start - lead) : start]
        whole = (left + value + text[end : end + WINDOW])[:WINDOW]
        near = inside[max(0, start - lead) : start].any() or inside[end : end + WINDOW - len(left) - len(value)].any()
        if near or len(left) + len(value) > WINDOW:
            continue
        tags = np.zeros(WINDOW, np.int8)
        tag = 2 * KINDS.index(kind) + 1
        tags[len(left)] = tag
        tags[len(left) + 1 : len(left) + len(value)] = tag + 1
        yield _padded(whole), tags
    for match in list(_TRIGGER.finditer(text))[::PLAIN_STEP]:
        start = max(0, match.start() - int(random.integers(0, WINDOW)))
        if not inside[start : start + WINDOW].any():
            yield _padded(text[start : start + WINDOW]), np.zeros(WINDOW, np.int8)


def _padded(text: str) -> np.ndarray:
    return np.pad(_classes(text), (0, WINDOW - len(text))).astype(np.uint8)


def fit_tagger(docs: DataFrame, *, limit: int = FIT_DOCUMENTS, key: str = "doc_id", text: str = "text") -> Tagger:
    """Fit the tagger, in one task, on windows from about ``limit`` documents at most that hold digits or ``@``.

    Without any example the tagger finds nothing.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(text).to_pylist(), batch.column("_order").to_pylist(), strict=True)
            made = [pair for value, order in pairs for pair in list(_examples(value, order & 0xFFFFFFFF))[:FIT_WINDOWS]]
            columns = [pa.array([part.tobytes() for part in column], pa.binary()) for column in zip(*made, strict=True)]
            if made:
                yield pa.record_batch(columns, ["classes", "tags"])

    def fit(rows: pa.Table) -> Tagger:
        order = np.lexsort([rows["tags"].to_pylist(), rows["classes"].to_pylist()])
        windows = np.array([np.frombuffer(value, np.uint8) for value in rows["classes"].to_pylist()])[order]
        tags = np.array([np.frombuffer(value, np.int8) for value in rows["tags"].to_pylist()])[order]
        tagger = Tagger.new(_CLASSES, len(KINDS))
        tagger.fit(windows, tags.astype(np.int64))
        return tagger

    usable = docs.where(F.col(text).rlike("[0-9@]"))
    sample = sample_rows(usable, limit, key).select(text, F.xxhash64(key).alias("_order"))
    silent = Tagger.new(_CLASSES, len(KINDS))
    silent.parameters["bias"][0] = 100.0
    return fit_in_task(sample.mapInArrow(examples, "classes binary, tags binary"), fit, silent)


def _window_starts(text: str, spans: Iterable[Span]) -> list[int]:
    """Where windows start whose middle half holds a digit or ``@`` outside the given spans.

    Every added span must hold such a character, so no other window could add one.
    """
    free, at = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        free.append((at, start))
        at = max(at, end)
    free.append((at, len(text)))
    half = WINDOW // 2
    places = {match.start() // half for a, b in free if a < b for match in _TRIGGER.finditer(text, a, b)}
    return sorted({(place + near) * half - half // 2 for place in places for near in (-1, 0, 1)})


def added_spans(tagger: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans that the tagger adds to the known ones of each text.

    A window owns the spans whose middle lies in its own half.  Over the whole text the
    surest spans go first, and a span that overlaps a known or a surer one is dropped.
    """
    places = [(i, start) for i, text in enumerate(texts) for start in _window_starts(text, known[i])]
    proposed: list[list[tuple[float, int, int, str]]] = [[] for _ in texts]
    half, quarter = WINDOW // 2, WINDOW // 4
    padded = {i: np.pad(_classes(texts[i]), (WINDOW, 2 * WINDOW)) for i in {i for i, _ in places}}
    for group in range(0, len(places), 2048):
        part = places[group : group + 2048]
        windows = np.array([padded[i][start + WINDOW : start + 2 * WINDOW] for i, start in part])
        tags, chances = tagger.decode(windows)
        for row, begin in zip(*np.nonzero(tags % 2), strict=True):
            i, offset = part[row]
            tag = tags[row, begin] + 1
            others = np.flatnonzero(tags[row, begin + 1 :] != tag)
            end = begin + 1 + (others[0] if len(others) else WINDOW - begin - 1)
            surest = float(chances[row, begin:end].min())
            if quarter <= (begin + end) // 2 < quarter + half and end < WINDOW and surest >= LEAST_CHANCE:
                proposed[i].append((-surest, int(begin + offset), int(end + offset), KINDS[tag // 2 - 1]))
    result: list[list[Span]] = []
    for text, spans, candidates in zip(texts, known, proposed, strict=True):
        taken, added = [(start, end) for _, start, end in spans], []
        for _, start, end, kind in sorted(candidates):
            start, end = max(start, 0), min(end, len(text))
            if _plausible(kind, text[start:end]) and all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                added.append((kind, start, end))
        result.append(added)
    return result


def _plausible(kind: str, value: str) -> bool:
    """Whether a span holds what its kind cannot do without: an ``@``, or enough digits and no long word."""
    digits = sum("0" <= c <= "9" for c in value)
    if kind == "email":
        return "@" in value and "." in value
    least, most = {"ip": (4, 12), "card": (13, 19), "phone": (7, 15)}[kind]
    return least <= digits <= most and not re.search(r"[^\W\d_]", value)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``base`` and ``spans`` for every row: spans by patterns, and all spans.

    Each is an array of (kind, start, end) with offsets in code points, the end
    exclusive, ordered by kind (e-mail, IP, card, phone) and start.  A NULL or empty text has
    none.  Pattern spans of different kinds may overlap; added ones overlap nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [value or "" for value in part.column(text).to_pylist()]
                base = [pattern_spans(value) for value in texts]
                added = added_spans(shared.value, texts, base)
                both = [sorted([*a, *b], key=_order) for a, b in zip(base, added, strict=True)]
                columns = [pa.array([[_row(x) for x in row] for row in side], _spans_type()) for side in (base, both)]
                yield pa.record_batch([part.column(key), *columns], [key, "base", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    span = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(key, text).mapInArrow(find, f"`{key}` {kind}, base {span}, spans {span}")


def _order(span: Span) -> tuple[int, int]:
    return KINDS.index(span[0]), span[1]


def _row(span: Span) -> dict:
    return dict(zip(("kind", "start", "end"), span, strict=True))


@cache
def _spans_type() -> pa.DataType:
    return pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def mask(text: str, spans: Iterable[Span]) -> str:
    """Put ``<kind>`` in place of every span; of overlapping spans, the first one's kind stands for all."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_documents(docs: DataFrame, tagger: Tagger, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with all personal data in ``text`` masked; NULL texts stay NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            filled = [value or "" for value in texts]
            base = [pattern_spans(value) for value in filled]
            added = added_spans(shared.value, filled, base)
            masked = [value and mask(value, [*a, *b]) for value, a, b in zip(texts, base, added, strict=True)]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(cover, docs.schema)
