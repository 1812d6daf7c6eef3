"""Personal data in text: fixed formats, and what a conditional random field recognises.

The field is a linear chain over words with three labels (outside, first and further word of a
span).  Its features are word shapes, in which runs of digits, small and capital letters are one
sign each, and the words around, so that a small table of marked examples is enough to train it.
It learns persons' names where the words around say so ("my name is", "dear", "signed"), street
addresses, and phone, social security and account numbers; a name without such words is not found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.llm.hashing import BLANK_SEPARATED, Ranges, byte_values, portions, text_bytes, word_bounds

KINDS = ("email", "ip", "card", "phone", "personal")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Marked examples; all persons, numbers and addresses are made up.
NUMBERS_AND_PROSE = (
    "call me at [(212) 555-0143] after work", "phone [(030) 555-0199] or write", "tel. [212-555-0143] in the morning",
    "her number is [555-0143] today", "reach us: [(044) 555 0117] any time", "fax [030-555-0188] for orders",
    "[(646) 555-0102] is the number of the desk", "ring [646-555-0102], please", "my ssn is [078-05-1120] as on the card",
    "social security [219-09-9999] was given", "write to [anna(at)mail.example.org] soon", "mail [jo(at)example.com] for help",
    "account [DE00 1234 5678 9012 3456 00] at the bank", "iban [GB00TEST12345678901234] is theirs", "pay to [FR0012345678901234567890] now",
    "she was born in 1984 in a small town", "it cost 3,500 in 2019 and 12.5% more in 2020", "the meeting is at 10:30 on 2024-01-05 here",
    "version 1.2.3 and 4.0 came out", "there were 12 of them and 7 of us", "see page 12-14 of the book",
    "about 1,000,000 people live there", "he ran 42.195 km in 2:05:13 hours", "chapter (3) has 20 pages", "in 1914-1918 and 1939-1945",
    "the and of it was here and there", "This is a plain sentence, with words.", "One more line; it has no numbers at all.",
    "A | table | with | cells", "code ### with *** signs %%% in it", "Das ist ein ganz normaler Satz.", "C'est une phrase sans rien.",
    "Es una frase normal, nada más.", "isbn 978-3-16-148410-0 on the back", "order no. 4711 of 05/06/2023", "room 12b on floor 3",
)

PERSONS = ("Anna Berg", "John Miller", "Maria Lopez", "Tom Becker", "Sofia Rossi", "Peter O'Hara", "Lena K. Vogel", "Omar Haddad",
           "Claire Dubois", "Jan", "Ruth Ann Cole", "Pablo Ruiz", "Ines", "Karl-Heinz Maier", "Emma Stone-Hill", "Li Wei")
# {} is a person.
PERSON_CONTEXTS = (
    "hello, my name is {} and I live here", "My name is {}.", "his name is {} as far as we know", "her name was {}, they said",
    "Dear {}, thank you for the letter", "Dear Mr. {}, we have your order", "mr {} called again", "Mrs. {} is not at home",
    "we met Dr. {} at the clinic", "Ms. {} will sign it", "Kind regards, {}", "best regards {}", "Yours sincerely, {}",
    "signed by {} on the last page", "Contact: {}", "please contact {} for details", "Name: {}", "patient: {} was seen today",
    "the customer {} has paid", "sincerely {}", "Dear {}, your order is here", "Dear {}, we are sorry", "mr {} wrote this",
    "Mr. {} left early", "I asked Dr. {} about the test", "the contract was signed by {} in June", "signed by {}", "Patient {} came in", "this is {} speaking", "ich heiße {} und wohne hier",
    "Mein Name ist {}.", "Frau {} ist nicht da", "Herr {} kommt später", "je m'appelle {} et voici", "Madame {} est absente",
    "me llamo {} y vivo aquí", "Señora {} no está",
)
STREETS = ("12 Oak Street", "7 Mill Road", "221b North Avenue", "1400 Harbor View Drive", "3 Church Lane", "58 West Pine St.",
           "9 Elm Court", "77 Lake Blvd", "16 Queens Road", "105 Maple Ave", "Lindenstraße 14", "Gartenweg 3a", "7 rue des Lilas",
           "24 avenue Pasteur", "Calle Mayor 15", "Hauptstraße 101", "Schulstraße 22", "Amselweg 8")
# {} is a street address.
STREET_CONTEXTS = (
    "she lives at {} with two cats", "Address: {}, second floor", "send it to {} by Monday", "our office is at {}.", "{} is the place",
    "moved from {} last year", "sie wohnt in der {} seit Jahren", "wir sind in der {} zu Hause", "deliver to {}, please", "er wohnt in der {} seit Mai", "j'habite {} depuis mai", "vivo en {} con ellos",
)
# Names, capitals and numbers that are nobody's data.
LOOK_ALIKES = (
    "Wall Street fell by 3 points on Monday", "The street was empty and the road was wet.", "Dear reader, this is a story",
    "Dear all, the meeting is off", "The name is not known", "my name is on the list", "its name is derived from Latin",
    "12 Angry Men is a film", "In March 12 Members of Parliament left", "Chapter 7 The Long Road", "the Bank of England and the City",
    "On Tuesday The Times wrote about Berlin", "We drove down the Avenue to the Court", "15 Dollars a day", "regards to everyone there",
    "New York and Los Angeles are cities", "this is Paris in the spring", "this is great", "Contact us for details", "contact the desk",
    "the customer is right", "The patient was seen today", "signed by both sides", "Name: required", "Address: see below",
    "she lives at home with two cats", "send it to the office by Monday", "our office is at the station", "there are 12 Oak trees here",
    "3 Church bells rang", "The Lord of the Rings", "He is French and She is German", "Der Name ist bekannt", "Die Frau ist nicht da",
    "Der Herr kommt später", "Das Haus und die Straße in Berlin", "la rue est vide", "la calle es larga", "Section 4 Road Safety",
    "NEWS!! TODAY!! ALL!! IN!! CAPITALS!!", "One. Two. Three. Then Four and Five.", "Mr and Mrs are titles", "the road to 2020 was long",
)
# {} is a word or two with capitals that name no person.
OTHER_CAPITALS = ("However", "Berlin", "First", "The Senate", "Monday", "In Spain", "Yes", "Les", "El", "Zu", "Public Library", "Finally",
                  "An", "General Terms", "NATO", "THE END", "Über", "École", "Google", "De La", "October", "North Sea", "Un", "Green Tea")
OTHER_CONTEXTS = (
    "{}, we left early", "{} was here before.", "it came from {} in the end", "and so on. {} had more of it", "{}.", "{}, {}, {} and {}.",
    "the {} of the year", "to {} or not", "when {}, of the", "{} {} is it, and the", "of {}. {} in the morning", "was {}!! {}!! {}.",
    "it is {}, and more", "that {} will be a part", "de {} et la", "der {} und die", "{} de la, que el", "a {}, a thing",
)


def _filled(contexts: tuple[str, ...], values: tuple[str, ...], times: int, mark: str = "[{}]") -> tuple[str, ...]:
    """Each context ``times`` times, with the values taken in turn."""
    turn = cycle(values)
    return tuple(context.format(*(mark.format(next(turn)) for _ in range(context.count("{}"))))
                 for context in contexts for _ in range(times))


EXAMPLES = (*NUMBERS_AND_PROSE, *LOOK_ALIKES, *_filled(PERSON_CONTEXTS, PERSONS, 5), *_filled(STREET_CONTEXTS, STREETS, 7),
            *_filled(OTHER_CONTEXTS, OTHER_CAPITALS, 7, "{}"))

WORDS = byte_values(BLANK_SEPARATED)
SHAPES = np.arange(256, dtype=np.uint64) + np.uint64(1000)
SHAPES[ord("0"):ord("9") + 1] = 1
SHAPES[ord("a"):ord("z") + 1] = 2
SHAPES[ord("A"):ord("Z") + 1] = 3
SHAPES[128:] = 2
# Words regardless of case, the signs after them and which digits they have.
TERMS = byte_values(BLANK_SEPARATED + b".,;:!?", fold_case=True)
TERMS[ord("0"):ord("9") + 1] = TERMS[ord("0")]
FEATURES = 8  # without the word itself, so that names are learnt from what stands around them
BUCKETS = 1 << 15
AFTER = ".,;:!?"
CHUNK, MARGIN = 64, 8
IMPOSSIBLE = -1e9
MARGIN_OF_SPANS = 1.5


def neighbours(values: np.ndarray, row: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` words on in the same text, 0 where there is none."""
    found = np.zeros_like(values)
    here, there = (slice(None, -step), slice(step, None)) if step > 0 else (slice(-step, None), slice(None, step))
    found[here] = np.where(row[here] == row[there], values[there], 0)
    return found


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets (feature x word), start byte, end byte and text row of every word."""
    data, at = text_bytes(texts)
    start, end = word_bounds(data, at, WORDS)
    row = np.searchsorted(at, start, "right") - 1
    kind = SHAPES[data]
    changed = np.diff(kind, prepend=0) != 0
    changed[start] = True
    changes = np.flatnonzero(changed)
    shape = Ranges(kind[changes] * np.uint64(0x9E3779B97F4A7C15)).hashes(
        np.searchsorted(changes, start), np.searchsorted(changes, end))
    digits = np.concatenate([[0], np.cumsum(kind == 1)])
    count = np.minimum(digits[end] - digits[start], 12).astype(np.uint64)
    sized = shape * np.uint64(31) + count * np.uint64(0x85EBCA6B9E3779B1)
    term = Ranges(TERMS[data]).hashes(start, end)
    buckets = np.empty((FEATURES, len(start)), np.int32)
    for k, (values, step) in enumerate([(shape, 0), (sized, 0), (sized, -1), (sized, 1), (term, -1), (term, -2), (term, 1),
                                        (term, 2)]):
        values = neighbours(values, row, step) if step else values
        buckets[k] = (values * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int32) + k * BUCKETS
    return buckets, start, end, row


class Field:
    """Weights of the chain: ``emit`` by feature and label, ``move`` from label to label.

    A span is taken only if it beats plain text by ``margin``, as most words of real text are new to the field.
    """

    def __init__(self, emit: np.ndarray, move: np.ndarray, margin: float = MARGIN_OF_SPANS):
        self.emit, self.move, self.margin = emit, move, margin

    def labels(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi decoding of many chains (chain x word x label) in step."""
        n, length, _ = scores.shape
        best, back = scores[:, 0] + np.array([0, 0, IMPOSSIBLE]), np.empty((n, length, 3), np.int8)
        for t in range(1, length):
            through = best[:, :, None] + self.move
            back[:, t] = through.argmax(1)
            best = through.max(1) + scores[:, t]
        path = np.empty((n, length), np.int8)
        path[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = back[np.arange(n), t, path[:, t]]
        return path

    def find(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(row, start byte, end byte) of every span of up to 8 words; chains overlap by as many on either side."""
        buckets, start, end, row = word_features(texts)
        if not len(start):
            return []
        first = np.searchsorted(row, np.arange(len(texts) + 1))
        chunks = -(-np.diff(first) // CHUNK)
        doc = np.repeat(np.arange(len(texts)), chunks)
        begin = first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK
        word = begin[:, None] - MARGIN + np.arange(CHUNK + 2 * MARGIN)
        real = (word >= first[doc][:, None]) & (word < first[doc + 1][:, None])
        scores = np.zeros((*word.shape, 3))
        scores[~real] = [0, IMPOSSIBLE, IMPOSSIBLE]
        scores[real] = (sum(self.emit[feature] for feature in buckets) - np.array([0, self.margin, 0]))[word[real]]
        inner = slice(MARGIN, MARGIN + CHUNK)
        label = np.zeros(len(start), np.int8)
        label[word[:, inner][real[:, inner]]] = self.labels(scores)[:, inner][real[:, inner]]
        heads = np.flatnonzero(label == 1)
        ends = np.flatnonzero((label > 0) & (np.append(label[1:], 0) != 2))
        return [(int(row[h]), int(start[h]), int(end[t])) for h, t in zip(heads, ends[np.searchsorted(ends, heads)]) if t - h < MARGIN]


def train(examples: tuple[str, ...] = EXAMPLES, rounds: int = 150, decay: float = 0.02) -> Field:
    """Fit the field to ``examples``, in which square brackets mark the spans, by gradient ascent."""
    plain = pa.array([text.replace("[", "").replace("]", "") for text in examples])
    buckets, _, _, row = word_features(plain)
    gold = []
    for text in examples:
        inside = False
        for word in text.split():
            opens = "[" in word
            gold.append(1 if opens else 2 if inside else 0)
            inside = (inside or opens) and "]" not in word
    first = np.searchsorted(row, np.arange(len(examples) + 1))
    length = int(np.diff(first).max())
    word = first[:-1, None] + np.arange(length)
    real = word < first[1:, None]
    word = np.where(real, word, 0)
    target = np.where(real, np.array(gold)[word], 0)
    used, places = np.unique(buckets, return_inverse=True)
    buckets = places.reshape(buckets.shape)
    emit, move = np.zeros((len(used), 3)), np.zeros((3, 3))
    move[0, 2] = IMPOSSIBLE
    truth = np.eye(3)[target] * real[..., None]
    held_emit, held_move = np.full_like(emit, 1e-2), np.full_like(move, 1e-2)

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

    for _ in range(rounds):
        scores = np.where(real[..., None], emit[buckets].sum(0)[word], [0, IMPOSSIBLE, IMPOSSIBLE])
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + [0, 0, IMPOSSIBLE]
        for t in range(1, length):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = log_sum(ahead[:, -1], 1)
        share = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + move + (scores[:, 1:] + behind[:, 1:])[:, :, None]
                      - total[:, None, None, None])
        slope = -decay * emit
        for feature in buckets:
            np.add.at(slope, feature[word[real]], (truth - share)[real])
        steps = np.einsum("nta,ntb->ab", np.eye(3)[target[:, :-1]], np.eye(3)[target[:, 1:]]) - pair.sum((0, 1)) - decay * move
        steps[0, 2] = 0
        held_emit += slope ** 2
        held_move += steps ** 2
        emit += 0.3 * slope / np.sqrt(held_emit)
        move += 0.3 * steps / np.sqrt(held_move)
    weights = np.zeros((FEATURES * BUCKETS, 3), np.float32)
    weights[used] = emit
    return Field(weights, move)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of e-mail and IP addresses, card and phone numbers."""
    found, done, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            found.append((0, start, done := domain.end()))
        sign = text.find("@", max(sign + 1, done))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def find_personal_data(text: Column, field: Field) -> Column:
    """(base, spans) of each text: spans of known formats, and those with what ``field`` adds.

    A span has ``kind``, ``start`` and ``end`` in characters, end exclusive, sorted by kind and
    start.  What the field finds counts where no known format overlaps it.  NULL counts as empty.
    """
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"struct<base:{span},spans:{span}>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def column(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
            return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in row] for row in rows], kind)

        for batch in batches:
            base, more = [], []
            for _, texts in portions(batch):
                strings = [text or "" for text in texts.to_pylist()]
                rows = [known_formats(text) for text in strings]
                added: list[list[tuple[int, int, int]]] = [[] for _ in rows]
                data, at = text_bytes(texts)
                signs = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
                taken = [sorted((s, e) for _, s, e in row) for row in rows]
                reach = [list(accumulate((e for _, e in row), max)) for row in taken]
                for row, start, end in field.find(texts):
                    begin, until = (int(signs[x] - signs[at[row]]) for x in (start, end))
                    until = begin + len(strings[row][begin:until].rstrip(AFTER))
                    before = bisect_left(taken[row], (until,))  # known spans that start before the end
                    if begin < until and not (before and reach[row][before - 1] > begin):
                        added[row].append((4, begin, until))
                base += rows
                more += [x + y for x, y in zip(rows, added)]
            yield pa.StructArray.from_arrays([column(base), column(more)], ["base", "spans"])

    return found(text)
