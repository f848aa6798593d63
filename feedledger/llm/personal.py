"""Personal data in texts: what plain rules find, and what a model adds.

Rules find emails, IP addresses, card and phone numbers in their usual forms. A
semi-Markov conditional random field then looks for disguised ones, such as
"jo (at) mail dot example dot com" or a phone number without its plus sign. It
scores whole spans of up to MAX_TOKENS tokens, and dynamic programming picks the
spans and their kinds together. It learns from the rules' own matches in the
corpus, as they stand and in disguise.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Put before the kind of a span that only the model found.
LIKELY = "likely_"

# Possessive quantifiers and the look-behind keep the search linear in long runs.
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: An email that begins where another one ended, as in a@b.c_d@e.f.
NEXT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9]+")

#: Tokens of the longest span that the model considers.
MAX_TOKENS = 24
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
AT = re.compile(r"\s?[\[({]\s?at\s?[\])}]\s?|\s?@\s?|\sat\s", re.I)
PART = re.compile(r"[\w%+-]+")
DOT = re.compile(r"\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s|\.", re.I)
#: Where a disguised span may be: an at sign, also a written one before a written dot, seven digits close together,
#: or four short numbers with dots between them.
SEED = re.compile(
    r"@|[\[({]\s?at\s?[\])}]|\bat\b(?=\s[\w-]{1,63}\s?[\[({]?\s?dot\b)|[0-9](?:[ ().,/\[\]-]{0,3}[0-9]){6,}+|"
    r"[0-9]{1,3}(?:[ (\[]?\.[ )\]]?[0-9]{1,3}){3}",
    re.I,
)
#: Characters around a seed that the model reads, and that it learns from.
NEAR, LEARNED_NEAR = 40, 12
#: Characters of the longest excerpt that the model learns from.
LEARNED_CHARS = 120


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit agrees with the others, as on cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = text.find("@")
    found = EMAIL.search(text) if at >= 0 else None
    while found:
        yield found.span()
        found = NEXT_EMAIL.match(text, found.end()) or EMAIL.search(text, found.end())


def _is_octet(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in KINDS) and end of what the rules find, in that order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := "".join(NUMBER.findall(m[0]))) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(len, NUMBER.findall(m[0]))) <= 15]
    return sorted(found)


def _look(char: str) -> str:
    return "none" if not char else "digit" if char.isdigit() else "letter" if char.isalpha() else "space" if char.isspace() else char


def span_features(span: str, before: str, after: str) -> list[str]:
    """What a whole span looks like: its digits and their groups, or its name and domain.

    A span with an at sign that isn't words and dots around it has none.
    """
    found = ["any", f"starts {_look(span[0])}", f"before {_look(before)}", f"after {_look(after[:1])}"]
    if mark := AT.search(span):
        name, domain = DOT.split(span[: mark.start()]), DOT.split(span[mark.end() :])
        if not all(PART.fullmatch(part) for part in (*name, *domain)):
            return []
        more = DOT.match(after)
        found += [f"mark {mark[0].lower()}", f"dots {min(len(domain) - 1, 4)}", f"ending {min(len(domain[-1]), 8)}"]
        return [*found, f"goes on {bool(more) and after[more.end() :][:1].isalnum()}"]
    groups = NUMBER.findall(span)
    digits = "".join(groups)
    found += [f"digits {min(len(digits), 20)}", f"groups {'-'.join(str(len(g)) for g in groups[:6])}"]
    found += [f"between {''.join(sorted(set(NUMBER.sub('', span))))[:4]}"]
    if 13 <= len(digits) <= 19:
        found.append(f"checksum {passes_luhn(digits)}")
    if len(groups) == 4:
        found.append(f"octets {all(map(_is_octet, groups))}")
    return found


def covered(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the parts of a text that ``spans`` cover, overlaps joined."""
    parts: list[tuple[int, int]] = []
    for start, _, end in spans:
        if parts and start < parts[-1][1]:
            parts[-1] = parts[-1][0], max(end, parts[-1][1])
        else:
            parts.append((start, end))
    return parts


def _touches(cover: list[tuple[int, int]], start: int, end: int) -> bool:
    k = bisect_right(cover, start, key=lambda part: part[1])
    return k < len(cover) and cover[k][0] < end


def token_bounds(text: str, start: int, end: int) -> list[int]:
    """Where the tokens of a part of ``text`` begin, and its end."""
    return [m.start() for m in TOKEN.finditer(text, start, end)] + [end]


def candidates(text: str, bounds: list[int], cover: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[str]]]:
    """Spans outside ``cover`` that may be personal data: first token, token after the last, features."""
    for i, at in enumerate(bounds[:-1]):
        if not (text[at].isalnum() or text[at] in "+("):
            continue
        digits, numbers, letters, marked = 0, 0, False, False
        for j in range(i, min(i + MAX_TOKENS, len(bounds) - 1)):
            low, stop = bounds[j], bounds[j + 1]
            token = text[low:stop]
            if "\n" in token or _touches(cover, low, stop):
                break
            if token[0].isdigit():
                digits, numbers = digits + len(token), numbers + 1
            letters |= token[0].isalpha()
            marked |= token == "@" or token.lower() == "at" and j > i
            number = not letters and (digits >= 7 or numbers == 4)
            if token[0].isalnum() and (number or marked and token[0].isalpha() and DOT.search(text, at, stop)):
                features = span_features(text[at:stop], text[max(0, at - 1) : at], text[stop : stop + 9])
                if features:
                    yield i, j + 1, features


def stretches(text: str, cover: list[tuple[int, int]], near: int = NEAR) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of ``text`` with a seed that isn't all in ``cover``."""
    low = high = -1
    for seed in SEED.finditer(text):
        k = bisect_right(cover, seed.start(), key=lambda part: part[1])
        if k < len(cover) and cover[k][0] <= seed.start() and seed.end() <= cover[k][1]:
            continue
        start, end = max(0, seed.start() - near), min(len(text), seed.end() + near)
        if start > high:
            if high >= 0:
                yield low, high
            low = start
        high = end
    if high >= 0:
        yield low, high


@dataclass
class Model:
    """Weights of each feature for each kind, and of each kind after another (0 is plain text)."""

    weights: dict[str, np.ndarray]
    follows: np.ndarray

    def scores(self, features: list[str]) -> np.ndarray:
        return sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(KINDS)))

    def decode(self, bounds: list[int], spans: Iterable[tuple[int, int, list[str]]]) -> list[tuple[int, int, int]]:
        """Start, kind and end of the spans of the best segmentation.

        ``spans`` come in order of their first token and are not kept.
        """
        size, spans = len(bounds) - 1, iter(spans)
        best = np.full((size + 1, len(KINDS) + 1), -np.inf)
        best[0, 0] = 0
        came = np.zeros((size + 1, len(KINDS) + 1, 2), np.int32)  # where the segment began, and the kind before it
        span = next(spans, None)
        for i in range(size):
            through = best[i][:, None] + self.follows
            before, through = through.argmax(axis=0), through.max(axis=0)
            if through[0] > best[i + 1, 0]:
                best[i + 1, 0], came[i + 1, 0] = through[0], (i, before[0])
            while span and span[0] == i:
                total = through[1:] + self.scores(span[2])
                for kind in np.flatnonzero(total > best[span[1], 1:]) + 1:
                    best[span[1], kind], came[span[1], kind] = total[kind - 1], (i, before[kind])
                span = next(spans, None)
        found, j, kind = [], size, int(best[size].argmax())
        while j:
            i, before = came[j, kind].tolist()
            if kind:
                found.append((bounds[i], kind - 1, bounds[j]))
            j, kind = i, before
        return found[::-1]


@dataclass
class Example:
    """A part of a text to learn from: its candidate spans and the kinds of the right ones."""

    tokens: int
    spans: list[tuple[int, int, list[str]]]
    right: dict[tuple[int, int], int]  # tokens of a span: 1 + its place in KINDS


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(values.max(axis=axis, keepdims=True), -1e30)  # all may be -inf
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)


class Likelihood:
    """Log-likelihood of labelled stretches and its gradient, by sums forward and backward.

    All stretches advance together, a token at a time.
    """

    def __init__(self, parts: list[Example]) -> None:
        self.features = {f: k for k, f in enumerate(sorted({f for part in parts for _, _, fs in part.spans for f in fs}))}
        self.sizes = np.array([part.tokens for part in parts], int)
        spans = [(r, i, j, fs, part.right.get((i, j), 0)) for r, part in enumerate(parts) for i, j, fs in part.spans]
        self.row, self.start, self.end = (np.array([s[k] for s in spans], int) for k in range(3))
        self.of_span = np.repeat(np.arange(len(spans)), [len(s[3]) for s in spans])
        self.feature = np.array([self.features[f] for s in spans for f in s[3]], int)
        self.gold = np.array([[s[4] == kind for kind in range(1, len(KINDS) + 1)] for s in spans], float).reshape(-1, len(KINDS))
        self.gold_follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))
        for part in parts:
            at = before = 0
            starts = {i: (j, kind) for (i, j), kind in part.right.items()}
            while at < part.tokens:
                at, kind = starts.get(at, (at + 1, 0))
                self.gold_follows[before, kind] += 1
                before = kind
        self.ending = [np.flatnonzero(self.end == t) for t in range(self.sizes.max(initial=0) + 1)]
        self.starting = [np.flatnonzero(self.start == t) for t in range(self.sizes.max(initial=0) + 1)]

    def __call__(self, weights: np.ndarray, follows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scores = np.zeros(self.gold.shape)
        np.add.at(scores, self.of_span, weights[self.feature])
        rows, longest = len(self.sizes), self.sizes.max(initial=0)
        shape = (longest + 1, rows, len(KINDS) + 1)
        ahead, entering = np.full(shape, -np.inf), np.full(shape, -np.inf)
        ahead[0, :, 0] = 0
        for t in range(longest + 1):
            if t:
                ahead[t, :, 0] = entering[t - 1, :, 0]
                k = self.ending[t]
                np.logaddexp.at(ahead[t, :, 1:], self.row[k], entering[self.start[k], self.row[k], 1:] + scores[k])
            entering[t] = _log_sum(ahead[t][:, :, None] + follows, 1)
        behind, leaving = np.full(shape, -np.inf), np.full(shape, -np.inf)
        for t in range(longest, -1, -1):
            inside = t < self.sizes
            if t < longest:
                leaving[t, inside, 0] = behind[t + 1, inside, 0]
                k = self.starting[t]
                np.logaddexp.at(leaving[t, :, 1:], self.row[k], behind[self.end[k], self.row[k], 1:] + scores[k])
            behind[t] = np.where(inside[:, None], _log_sum(leaving[t][:, None, :] + follows, 2), np.where(t == self.sizes, 0.0, -np.inf)[:, None])
        total = behind[0, :, 0]
        chance = np.exp(entering[self.start, self.row, 1:] + scores + behind[self.end, self.row, 1:] - total[self.row, None])
        pairs = np.exp(ahead[:, :, :, None] + follows + leaving[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        gradient = np.zeros_like(weights)
        np.add.at(gradient, self.feature, (self.gold - chance)[self.of_span])
        value = (scores * self.gold).sum() + (follows * self.gold_follows).sum() - total.sum()
        return float(value), gradient, self.gold_follows - pairs


def fit(parts: list[Example], steps: int = 60, decay: float = 0.02) -> Model:
    """Weights of the greatest likelihood, less a penalty on large ones, by adaptive steps."""
    likelihood = Likelihood(parts)
    shapes = [(len(likelihood.features), len(KINDS)), (len(KINDS) + 1, len(KINDS) + 1)]
    values, pace, spread = ([np.zeros(s) for s in shapes] for _ in range(3))
    for step in range(1, steps + 1):
        _, *gradients = likelihood(*values)
        for k, gradient in enumerate(gradients):
            gradient = gradient - decay * values[k]
            pace[k] = 0.9 * pace[k] + 0.1 * gradient
            spread[k] = 0.99 * spread[k] + 0.01 * gradient**2
            values[k] = values[k] + 0.2 * (pace[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return Model({f: values[0][k] for f, k in likelihood.features.items()}, values[1])


def disguised(kind: int, span: str, rng: random.Random) -> str:
    """The span in another form that people write and the rules miss."""
    if kind == 0:
        name, _, domain = span.partition("@")
        return name + rng.choice((" at ", " (at) ", "(at)", " [at] ", " @ ")) + domain.replace(".", rng.choice((" dot ", "(dot)", " [dot] ")))
    if kind == 1:
        return span.replace(".", rng.choice(("[.]", " . ", "(.)", "-")))
    digits = "".join(NUMBER.findall(span))
    if kind == 2:
        return rng.choice((".", "/", "  ", " - ")).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice((f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{digits[:-10]} {area} {office} {line}".strip()))


def decoy(kind: int, span: str, rng: random.Random) -> str:
    """Something like the span that is no personal data: a wrong check digit, a version, a date."""
    if kind == 2:
        digits = "".join(NUMBER.findall(span))
        return rng.choice(("", " ", ".")).join((digits[:4], digits[4:8], digits[8:-1], str((int(digits[-1]) + rng.randint(1, 9)) % 10)))
    if kind == 1:
        return span.replace(".", ".9", 1) + rng.choice(("99", ".7.1"))
    return f"{rng.randint(1, 28):02}{rng.choice('./-')}{rng.randint(1, 12):02}/{rng.randint(1950, 2040)} {rng.randint(0, 23):02}:{rng.randint(0, 59):02}"


def example(text: str, right: list[tuple[int, int, int]]) -> Example:
    """``text`` with the spans that are personal data."""
    bounds = token_bounds(text, 0, len(text))
    spans = list(candidates(text, bounds, []))
    place = {at: k for k, at in enumerate(bounds)}
    known = {(i, j) for i, j, _ in spans}
    tokens = {(place.get(start), place.get(end)): kind + 1 for start, kind, end in right}
    return Example(len(bounds) - 1, spans, {span: kind for span, kind in tokens.items() if span in known})


def examples(text: str, seed: int) -> Iterator[Example]:
    """``text`` as it is, and each of the rules' spans in disguise and replaced by a decoy."""
    rng, spans = random.Random(seed), rule_spans(text)
    if len(covered(spans)) == len(spans):  # overlapping kinds leave it open which is right
        yield example(text, spans)
    for start, kind, end in spans:
        before, after = text[max(0, start - LEARNED_NEAR) : start], text[end : end + LEARNED_NEAR]
        if not rule_spans(before) and not rule_spans(after):
            made = disguised(kind, text[start:end], rng)
            yield example(before + made + after, [(len(before), kind, len(before) + len(made))])
            yield example(before + decoy(kind, text[start:end], rng) + after, [])


def excerpts(text: str) -> list[str]:
    """Short parts of ``text``: one around each match of the rules and each other seed."""
    rules = rule_spans(text)
    places = [(max(0, start - LEARNED_NEAR), end + LEARNED_NEAR) for start, _, end in rules]
    places += stretches(text, covered(rules), LEARNED_NEAR)
    return [text[start:end] for start, end in places if end - start <= LEARNED_CHARS]


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [part for text in batch.column("text") for part in excerpts(text.as_py() or "")]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["part"])


def learn(docs: DataFrame, sample_rows: int = 300) -> Model:
    """Fit the model on ``sample_rows`` excerpts of at most LEARNED_CHARS characters, picked by hash."""
    parts = docs.select("text").mapInArrow(_excerpts, "part string").distinct()
    picked = parts.orderBy(F.xxhash64("part"), "part").limit(sample_rows).collect()
    made = [part for k, row in enumerate(picked) for part in examples(row["part"], k)]
    return fit([part for part in made if part.spans])


def personal_spans(text: str, model: Model) -> list[tuple[int, int, str]]:
    """Start, end and kind of all spans; the model's never overlap the rules'."""
    rules = rule_spans(text)
    found = [(start, end, kind, "") for start, kind, end in rules]
    cover = covered(rules)
    for low, high in stretches(text, cover):
        bounds = token_bounds(text, low, high)
        found += [(start, end, kind, LIKELY) for start, kind, end in model.decode(bounds, candidates(text, bounds, cover))]
    return [(start, end, prefix + KINDS[kind]) for start, end, kind, prefix in sorted(found, key=lambda s: (s[0], s[2]))]


def find_personal_data(docs: DataFrame, sample_rows: int = 300) -> DataFrame:
    """Find personal data in the texts of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id and spans, an array of start, end (code
    points, end exclusive) and kind, by start. Kinds email, ip, card and phone come
    from the rules; those with "likely_" in front are added by the model and never
    overlap the others. Null and empty texts have no spans. Where the rules match
    nothing in the whole corpus, the model has nothing to learn from and adds none.
    """
    model = learn(docs, sample_rows)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [dict(zip(("start", "end", "kind"), s, strict=True)) for s in personal_spans(text.as_py() or "", model)]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans array<struct<start: long, end: long, kind: string>>")
