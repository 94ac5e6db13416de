"""Secrets in texts: known formats, and passwords judged by how hard they are to guess.

Keys of known formats are found by pattern.  Beyond those, whatever stands where a
credential is named (``pwd: ...``) is split into words, dates, repeats, keyboard
walks and single characters so that the fewest guesses would find it.  Values that
still take many guesses are reported as passwords; placeholders are not, and neither
is prose (``the password is required``): the more texts hold a word, the sooner it is
guessed.  Only words that could decide about a value are looked up, so no word list
has to fit into memory.

Spans are places in code points with an exclusive end.  Null and empty texts have
none.  A text is scanned whole, and rows that repeat give equal results.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Callable, Iterator
from itertools import takewhile
from math import inf, log2
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from newsroute.llm.storage import stored

#: Guesses, as a power of two, from which a value counts as a password.
MIN_BITS = 30.0
#: Patterns of known formats, the group that is measured, and its least length.
KNOWN = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
PASSWORD = "password"
KINDS = [*KNOWN, PASSWORD]
#: Parts of names under which credentials are written, one of which any match of the patterns holds.
NAMES = ("pass", "pwd", "secret", "token", "api", "credential", "auth")
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|credentials?|auth)["']?"""
    r"""\s{0,3}(?:[:=]|=>|:=|\bis\b)\s{0,3}(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"'<>,;]{6,}))""",
    re.A | re.I,
)
#: Values that say where a credential is kept: addresses that name no user, calls and variables.
REFERENCE = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^@]*|[A-Za-z_][A-Za-z_.]*(?:\([^()]*\)?|\[[^\[\]]*\]?)|\$\{[^{}]*\}")
#: Words that people build passwords and placeholders from, likeliest first.
COMMON = """
password pass admin root user test example sample demo default changeme change secret token key login welcome
letmein qwerty hello master guest dummy placeholder your here none null true false xxxx todo insert value string
love baby monkey dragon sunshine princess football baseball soccer hockey batman superman shadow hunter ranger
summer winter spring autumn monday friday january april june july august october december
michael jennifer jordan charlie daniel thomas robert andrew jessica ashley nicole
computer internet server database office company private public access system service account config
""".split()
#: The fewest texts that make a word of what they hold.
MIN_TEXTS = 3
WORD = re.compile(r"""(?<![^\s"'(])[^\W\d_]{3,24}(?![^\s"').,:;!?])""")
WORD_SIZES = range(3, 25)
WALKS = ["qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujm"]
#: A year, and the rest of a date if there is one, at any place.
DATE = re.compile(r"(?=((?:19|20)\d\d)(([-/._]?)(?:0[1-9]|1[0-2])\3(?:0[1-9]|[12]\d|3[01]))?)", re.A)
YEAR_BITS, DATE_BITS = log2(120), log2(120 * 365)
MAX_UNIT = 16
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
LOOKALIKES = str.maketrans("@4301!5$7", "aaeoiisst")

COMMON_BITS = {word: log2(rank) + 1 for rank, word in enumerate(COMMON, 1)}
WALK_BITS = {
    row[start:end]: log2(len(WALKS) * 20) + log2(end - start)
    for walk in WALKS
    for row in (walk, walk[::-1])
    for start in range(len(row))
    for end in range(start + 3, len(row) + 1)
}
_PIECE = max(WORD_SIZES[-1], *map(len, WALK_BITS), *map(len, COMMON))
_REACH = max(_PIECE, 2 * MAX_UNIT)


def _character_bits(character: str) -> float:
    if character.isdigit():
        return log2(10)
    return log2(26) if character.isalpha() and character.isascii() else log2(33) if character.isascii() else log2(1000)


def guess_bits(value: str, word_bits: Callable[[str], float | None] = COMMON_BITS.get, enough: float = inf) -> float:
    """Binary logarithm of the guesses that find a value by its cheapest segmentation.

    ``word_bits`` gives that of a word, or None for what isn't one.  A piece that is
    repeated costs its characters once and the choice of a number of copies.  Once no
    segmentation can stay below ``enough``, some number from there on is returned.
    """
    plain = value.translate(LOWER)
    letters = plain.translate(LOOKALIKES)
    dates = {}
    for found in DATE.finditer(value):
        dates[found.start(), found.end(1)] = YEAR_BITS
        if found[2]:
            dates[found.start(), found.end(2)] = DATE_BITS
    units = range(1, MAX_UNIT + 1)
    copies = {unit: [inf] * unit for unit in units}  # least bits up to each of the last ends, by end modulo unit
    least, spelled, low = [0.0], [0.0], 0
    for end in range(1, len(value) + 1):
        spelled.append(spelled[-1] + _character_bits(value[end - 1]) + (value[end - 1] != plain[end - 1]))
        best = least[-1] + spelled[-1] - spelled[-2]
        for start in range(max(0, end - _PIECE), end - 2):
            bits = min(WALK_BITS.get(plain[start:end], inf), dates.get((start, end), inf))
            word = word_bits(letters[start:end])
            if word is not None:
                bits = min(bits, word + 2 * (letters[start:end] != plain[start:end]) + (value[start:end] != plain[start:end]))
            best = min(best, least[start] + bits)
        for unit in units[: end // 2]:
            again, first = inf, end - 2 * unit
            if plain[end - 1] == plain[end - 1 - unit] and plain[end - unit : end] == plain[first : end - unit]:
                once = spelled[end - unit] - spelled[first] + log2(len(value) // unit)
                again = min(copies[unit][end % unit], least[first] + once)
            copies[unit][end % unit] = again
            best = min(best, again)
        least.append(best)
        if best < enough:
            low = end
        elif end - low > _REACH:
            break
    return least[-1]


def _any_word(letters: str) -> float | None:
    return 1.0 if letters.isalpha() else None


def find_secrets(text: str) -> list[tuple[str, int, int, str | None]]:
    """Spans of kind, start and end, by start and then by kind.

    Passwords that may prove easy to guess, depending on which words are common,
    come with their value.
    """
    lowered, found = text.lower(), []
    named = any(name in lowered for name in NAMES)
    for kind, (pattern, group, least) in KNOWN.items():
        if named or kind != "assign":
            found += [(kind, *m.span(), None) for m in pattern.finditer(text) if len(m[group]) >= least]
    if named:
        taken = deque(sorted((start, end) for _, start, end, _ in found))
        for match in CONTEXT.finditer(text):
            start, end = match.span(match.lastindex)
            value = text[start:end]
            while taken and taken[0][1] <= start:
                taken.popleft()
            known = any(start < b for _, b in takewhile(lambda span: span[0] < end, taken))
            if known or REFERENCE.fullmatch(value) or guess_bits(value, enough=MIN_BITS) < MIN_BITS:
                continue
            open_case = guess_bits(value, _any_word, MIN_BITS) < MIN_BITS
            found.append((PASSWORD, start, end, value if open_case else None))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


SPAN = StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()).add("value", StringType())


@F.arrow_udf(ArrayType(SPAN))
def _spans(texts: pa.Array) -> pa.Array:
    found = [[dict(zip(SPAN.names, span)) for span in find_secrets(text.as_py() or "")] for text in texts]
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
    return pa.array(found, pa.list_(kind))


@F.arrow_udf(ArrayType(StringType()))
def _possible_words(values: pa.Array) -> pa.Array:
    """Whatever could be a word in each value."""
    found = []
    for value in values:
        letters = value.as_py().translate(LOWER).translate(LOOKALIKES)
        pieces = {letters[start : start + size] for size in WORD_SIZES for start in range(len(letters) - size + 1)}
        found.append([piece for piece in pieces if piece.isalpha()])
    return pa.array(found, pa.list_(pa.string()))


@F.arrow_udf(BooleanType())
def _easily_guessed(values: pa.Array, words: pa.Array) -> pa.Array:
    """Whether few guesses find each value, given the words in it and their bits."""
    found = []
    for value, known in zip(values, words):
        bits = {word["word"]: word["bits"] for word in known.as_py()}
        both = {word: min(bits.get(word, inf), COMMON_BITS.get(word, inf)) for word in {*bits, *COMMON_BITS}}
        found.append(guess_bits(value.as_py(), both.get, MIN_BITS) < MIN_BITS)
    return pa.array(found, pa.bool_())


def _held_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts that hold each word."""
    for batch in batches:
        held = Counter()
        for text in batch.column(0):
            text = text.as_py() or ""
            lowered = text.lower()
            if any(name in lowered for name in NAMES):
                lowered = CONTEXT.sub(" ", text).lower()
            held.update(set(WORD.findall(lowered)))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "texts"])


def common_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words and the number of texts that hold them.

    What stands where a credential is named does not count, so that no password
    becomes a word by being copied.
    """
    held = docs.select(text).mapInArrow(_held_words, "word string, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    return held.where(F.col("texts") >= MIN_TEXTS)


def secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every row of ``docs``: its ``id``, and ``found``, an array of kind, start and end.

    Passwords that hinge on their words are few and short beside the texts.  They are
    judged once each, by the words of all texts, wherever they stand.
    """
    row = F.monotonically_increasing_id().alias("row")
    scanned = stored(docs.select(F.col(id).alias("id"), row, _spans(text).alias("found")), "secrets")
    open_cases = scanned.select("row", F.explode("found").alias("span")).select("row", "span.start", "span.value").where("value is not null")

    bits = (F.log2(F.lit(float(scanned.count() or 1)) / F.col("texts")) + 1).alias("bits")
    possible = open_cases.select("value").distinct().select("value", F.explode(_possible_words("value")).alias("word"))
    words = possible.join(common_words(docs, text), "word").groupBy("value").agg(F.collect_list(F.struct("word", bits)).alias("words"))
    easy = words.where(_easily_guessed("value", "words")).select("value")

    dropped = open_cases.join(easy, "value").groupBy("row").agg(F.collect_list("start").alias("dropped"))
    stays = F.filter("found", lambda s: s.value.isNull() | ~F.array_contains(F.coalesce("dropped", F.array().cast("array<bigint>")), s.start))
    spans = F.transform(stays, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return scanned.join(dropped, "row", "left").select("id", spans.alias("found"))
