"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find data in its usual form.  A semi-Markov conditional random field finds
forms that they miss: ``jo (at) example (dot) org``, ``10[.]0[.]0[.]7``, numbers with unusual
separators or without a country mark.  It scores whole candidate spans of up to ``MAX_TOKENS``
tokens by what only the whole span shows (number of digits, check digit, grouping, what
stands before and after).  A dynamic programme picks the best set of spans and kinds together.

Only text near digits or at signs can hold personal data, so only these places are scored;
everything else is decided by one pass of the patterns, whose time grows with the text's length.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# The longest span that the random field considers, in tokens (words and single signs).
MAX_TOKENS = 16
# Documents whose text serves as surroundings of training examples.
TRAINING_DOCUMENTS = 1000

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

_AT = r"[(\[{] ?at ?[)\]}]"
# Starts with one set of characters, which the search skips to quickly.
_TRIGGER = re.compile(r"[0-9@(\[{](?:(?<=@)|(?<=[0-9])[0-9.]|(?<=[(\[{]) ?[Aa][Tt] ?[)\]}])")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_LETTER = re.compile(r"[^\W\d_]")
_INSIDE = "@.()[]{}+-_/%"
_AT_SIGN = re.compile(rf"@|{_AT}", re.I)
# Characters around a trigger that are looked at.
_REACH = 80

_FEATURES = 1 << 14


def check_digit_fits(digits: str) -> bool:
    """Luhn's test of a card number."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > end and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < at:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data in its usual form: (kind as an index of ``KINDS``, start, end), by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = "".join(_DIGITS.findall(m[0]))
        if 16 <= len(digits) <= 19 and check_digit_fits(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
            found.append((3, *m.span()))
    return found


# ---------------------------------------------------------------- candidate spans


def places(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text near digits, at signs or their written forms."""
    start = end = -1
    for m in _TRIGGER.finditer(text):
        if m.start() - _REACH > end:
            if end > 0:
                yield start, end
            start = max(m.start() - _REACH, 0)
        end = min(m.end() + _REACH, len(text))
    if end > 0:
        yield start, end


def _traits(text: str, start: int, end: int, before: str, digits: str) -> list[int]:
    """Hashed features of one candidate span."""
    span = text[start:end]
    groups = _DIGITS.findall(span)
    shape = re.sub(r"[^\W\d_]+", "a", _DIGITS.sub(lambda m: str(min(len(m[0]), 9)), span))
    after = text[end:end + 1]
    last = re.split(r"[^\w]", span)[-1]
    traits = [
        "any", f"digits {len(digits)}", f"groups {len(groups)}", f"signs {''.join(sorted(set(re.sub(r'[^\W_]', '', span))))}",
        f"shape {shape}" if len(shape) < 24 else "long shape", f"first {span[0] if not span[0].isalnum() else 'a' if span[0].isalpha() else '0'}",
        f"at {len(_AT_SIGN.findall(span))}", f"ending {last.isalpha() and 2 <= len(last) <= 6}",
        f"letters {bool(re.search(r'[^\W\d_]', _AT_SIGN.sub('', span)))} {len(digits) > 0}",
        f"check digit {13 <= len(digits) <= 19 and check_digit_fits(digits)}",
        f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
        f"touches {start > 0 and not text[start - 1].isspace() and text[start - 1]}",
        f"touched {bool(after) and not after.isspace() and (after if text[end + 1:end + 2].strip() else 'end')}",
        f"before {before.lower()}",
    ]
    return [zlib.crc32(t.encode()) % _FEATURES for t in traits]


def candidates(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, list[int]]]]:
    """Tokens of a stretch of text, and the spans of tokens that may be personal data, with their features."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    spans = []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        before = text[slice(*tokens[i - 1])] if i else ""
        words = False
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            start, b = tokens[j]
            # Words with letters need a sign between them, and few signs occur inside personal data.
            word = text[start:b].isalpha()
            if (word and words) or not (text[start].isalnum() or text[start] in _INSIDE):
                break
            words = word
            if not text[b - 1].isalnum():
                continue
            digits = "".join(_DIGITS.findall(text, a, b))
            if len(digits) > 19:
                break
            if _AT_SIGN.search(text, a, b) or (len(digits) >= 4 and not _LETTER.search(text, a, b)):
                spans.append((i, j + 1, _traits(text, a, b, before, digits)))
    return tokens, spans


# ---------------------------------------------------------------- the random field


@dataclass
class SpanModel:
    """Weights of the features for each kind; a token outside of any span scores 0."""

    weights: np.ndarray

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """The best set of spans that do not overlap, with their kinds."""
        found = []
        for start, end in places(text):
            tokens, spans = candidates(text, start, end)
            if not spans:
                continue
            scores = self.weights[:, np.array([traits for _, _, traits in spans])].sum(axis=2)
            kinds, scores = scores.argmax(axis=0), scores.max(axis=0)
            ending: dict[int, list[int]] = {}
            for s in np.flatnonzero(scores > 0):
                ending.setdefault(spans[s][1], []).append(s)
            best, choice = [0.0] * (len(tokens) + 1), [-1] * (len(tokens) + 1)
            for j in range(1, len(tokens) + 1):
                best[j] = best[j - 1]
                for s in ending.get(j, ()):
                    if best[spans[s][0]] + scores[s] > best[j]:
                        best[j], choice[j] = best[spans[s][0]] + scores[s], s
            j = len(tokens)
            while j > 0:
                if choice[j] < 0:
                    j -= 1
                    continue
                i = spans[choice[j]][0]
                found.append((int(kinds[choice[j]]), tokens[i][0], tokens[j - 1][1]))
                j = i
        return found


def fit_spans(examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 60, decay: float = 1e-3) -> SpanModel:
    """Maximise the likelihood of the marked spans (kind, start, end) of example texts.

    Forward and backward sums run over all ways to cut an example into spans and single
    tokens, for all examples at once, one token position after another.
    """
    text_of, first, last, traits, gold, length = [], [], [], [], [], []
    for text, marked in examples:
        tokens, spans = candidates(text, 0, len(text))
        wanted = {(a, b): kind for kind, a, b in marked}
        for i, j, features in spans:
            text_of.append(len(length)), first.append(i), last.append(j), traits.append(features)
            gold.append(wanted.get((tokens[i][0], tokens[j - 1][1]), -1))
        length.append(len(tokens))
    weights = np.zeros((len(KINDS), _FEATURES))
    if not traits:
        return SpanModel(weights)
    text_of, first, last, traits, gold, length = map(np.array, (text_of, first, last, traits, gold, length))
    truth = (gold == np.arange(len(KINDS))[:, None]).astype(float)
    longest, rows = int(length.max()), np.arange(len(length))
    ending = [np.flatnonzero(last == j) for j in range(longest + 1)]
    starting = [np.flatnonzero(first == i) for i in range(longest + 1)]
    squares = np.full_like(weights, 1e-8)
    for _ in range(steps):
        scores = weights[:, traits].sum(axis=2)
        either = np.logaddexp.reduce(scores, axis=0)
        forward, backward = np.zeros((2, len(length), longest + 1))
        for j in range(1, longest + 1):
            s = ending[j]
            forward[:, j] = forward[:, j - 1]
            np.logaddexp.at(forward[:, j], text_of[s], forward[text_of[s], first[s]] + either[s])
        for i in range(longest - 1, -1, -1):
            s = starting[i]
            backward[:, i] = backward[:, i + 1]
            np.logaddexp.at(backward[:, i], text_of[s], backward[text_of[s], last[s]] + either[s])
        total = forward[rows, longest]
        chance = np.exp(forward[text_of, first] + scores + backward[text_of, last] - total[text_of])
        for kind in range(len(KINDS)):
            slope = np.repeat(truth[kind] - chance[kind], traits.shape[1])
            gradient = np.bincount(traits.ravel(), slope, minlength=_FEATURES) - decay * len(length) * weights[kind]
            squares[kind] += gradient**2
            weights[kind] += 0.5 * gradient / np.sqrt(squares[kind])
    return SpanModel(weights)


# ---------------------------------------------------------------- training examples


def _made_value(kind: int, draw: random.Random) -> str:
    """A random value of one kind, in its usual form or disguised."""
    def digits(n: int) -> str:
        return "".join(draw.choices("0123456789", k=n))

    if kind == 0:
        word = ["".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(3)]
        local = draw.choice([word[0], f"{word[0]}.{word[1]}", f"{word[0]}{digits(2)}", f"{word[0]}_{word[1]}"])
        at, dot = draw.choice([("@", "."), (" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] "), (" @ ", "."), ("[at]", "[dot]")])
        return local + at + dot.join([word[2], draw.choice(["com", "org", "net", "de", "info"])])
    if kind == 1:
        return draw.choice([".", ".", "[.]", "(.)", " . "]).join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == 2:
        number = digits(15)
        number += next(d for d in "0123456789" if check_digit_fits(number + d))
        return draw.choice(["", " ", "-", ".", "/", "_", " - "]).join(number[i:i + 4] for i in range(0, 16, 4))
    area, middle, end = digits(3), digits(3), digits(4)
    return draw.choice([
        f"+{draw.randint(1, 99)} ({area}) {middle}-{end}", f"+{draw.randint(1, 99)} {area} {middle} {end}", f"({area}) {middle}-{end}",
        f"{area}-{middle}-{end}", f"{area}.{middle}.{end}", f"00{draw.randint(1, 99)} {area} {middle}{end}", f"0{area}/{middle}{end}"])


def _made_other(draw: random.Random) -> str:
    """A random text with digits that is no personal data."""
    n = draw.randint
    sixteen = "".join(draw.choices("0123456789", k=16))
    wrong = sixteen if not check_digit_fits(sixteen) else sixteen[:-1] + str((int(sixteen[-1]) + 1) % 10)
    return draw.choice([
        f"{n(1900, 2100)}-{n(10, 12)}-{n(10, 28)}", f"{n(1, 28)}.{n(1, 12)}.{n(1900, 2100)}", f"{n(0, 23)}:{n(10, 59)}:{n(10, 59)}",
        f"{n(1, 99)}.{n(0, 20)}.{n(0, 20)}", f"{n(1, 999)},{n(100, 999)}.{n(10, 99)}", f"{n(1000, 10**9)}", f"{n(1000, 2100)}-{n(1000, 2100)}",
        "%032x" % draw.getrandbits(128), "%040x" % draw.getrandbits(160), wrong, f"{n(300, 999)}.{n(300, 999)}.{n(300, 999)}.{n(300, 999)}",
        f"ISBN 978-{n(0, 9)}-{n(100, 999)}-{n(10000, 99999)}-{n(0, 9)}", " ".join(str(n(1, 9999)) for _ in range(n(2, 7))), f"@{wrong[:4]}", "you @ home"])


def training_examples(surroundings: list[str], count: int = 2400, seed: int = 1) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up values, personal or not, placed into the given pieces of text."""
    draw = random.Random(seed)
    examples = []
    for n in range(count):
        words = draw.choice(surroundings).split() if surroundings else []
        at = draw.randint(0, len(words))
        left, right = " ".join(words[:at][-3:]), " ".join(words[at:][:3])
        kind = n % (2 * len(KINDS))
        value = _made_value(kind, draw) if kind < len(KINDS) else _made_other(draw)
        start = len(left) + 1 if left else 0
        text = " ".join(filter(None, [left, value + draw.choice(["", "", ".", ",", "!!"]), right]))
        examples.append((text, [(kind, start, start + len(value))] if kind < len(KINDS) else []))
    return examples


def fit_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = TRAINING_DOCUMENTS) -> SpanModel:
    """Fit the random field on made-up values amid words of at most ``max_docs`` documents.

    The documents are picked by a hash of their id.  Of each, a piece of up to 120
    characters without digits or at signs serves as surroundings; without any, the
    values stand alone.
    """
    picked = docs.select(F.col(id_col).alias("id")).na.drop().orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(F.broadcast(picked.distinct()), "id")
    piece = F.regexp_extract("body", r"[^0-9@]{20,120}", 0)
    rows = texts.select(piece.alias("piece")).where("piece <> ''").distinct().orderBy(F.xxhash64("piece"), "piece").limit(max_docs).collect()
    return fit_spans(training_examples([row.piece for row in rows]))


# ---------------------------------------------------------------- the operator


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``.

    A span has ``kind``, ``start`` and ``end`` (characters, end exclusive) and ``usual``: whether
    a pattern found it.  All spans of the patterns stay, and the model's are added where they
    overlap none of these.  Spans are ordered by kind (as in ``KINDS``) and start.  Null and
    empty texts have none.  Rows are independent, so repeated rows give repeated results.
    """
    def find(text: str) -> list[tuple[int, int, int, bool]]:
        usual = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in usual)
        starts, ends = np.array([a for a, _ in taken]), np.maximum.accumulate([b for _, b in taken] or [0])

        def free(start: int, end: int) -> bool:
            before = np.searchsorted(starts, end)  # spans that start before this one ends
            return not before or ends[before - 1] <= start

        added = [(kind, a, b) for kind, a, b in model.spans(text) if free(a, b)]
        return sorted([(*span, True) for span in usual] + [(*span, False) for span in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find(text.as_py() or "") for text in batch.column(1)]
            flat = [span for row in rows for span in row]
            spans = pa.StructArray.from_arrays([
                pa.array([KINDS[s[0]] for s in flat], pa.string()), pa.array([s[1] for s in flat], pa.int64()),
                pa.array([s[2] for s in flat], pa.int64()), pa.array([s[3] for s in flat], pa.bool_())], ["kind", "start", "end", "usual"])
            offsets = pa.array(np.cumsum([0] + [len(row) for row in rows]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, spans)], names=["doc_id", "spans"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"))
    return texts.mapInArrow(
        run, f"doc_id {dict(texts.dtypes)['doc_id']}, spans array<struct<kind:string,start:bigint,end:bigint,usual:boolean>>")
