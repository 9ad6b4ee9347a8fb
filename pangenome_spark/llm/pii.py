"""Replaces personal data and secrets in texts with surrogates of the same kind and format.

Found are e-mail addresses, IPv4 and IPv6 addresses, phone numbers, card and bank account numbers with valid
check digits, social security numbers, keys and passwords, dates of birth and street addresses, and names after a
title such as ``Mrs`` or a phrase such as ``my name is``, with every other mention of their words in the same text. A
name that nothing announces is not found. A surrogate has the original's length, punctuation, letter case and
script; only a date may change its length. Numbers keep leading zeros, a phone number its country code, card and account
numbers valid check digits, an access key its prefix, a street its kind, an e-mail address its top-level domain, a
name its title, particles such as ``van der`` and, in scripts with letter case, the last letter of each word, and so its gender.

Each word of a name is replaced on its own, so ``Mrs Maria Petrova``, ``Mrs Petrova`` and ``Petrova`` keep a common
surname. A shorter name counts as the person whose fuller name stands nearest before it in the text, or else after it.

Surrogates come from a keyed permutation of all strings of one format. One entity therefore has the same
surrogate everywhere, however it is spaced or capitalised, two entities never share one, and none is its
own surrogate, without a table of entities that would grow with the corpus. ``replace_private_data``
checks this over all entities of a run.

Null and empty texts stay as they are, and so does every text without such data. Repeated rows get equal
results. All columns are kept, apart from an old ``private_entities``; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Iterator
from datetime import date
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from pangenome_spark.llm.storage import save
from pangenome_spark.sources.tables import read_table

TITLES = ("Mr", "Mrs", "Ms", "Mx", "Miss", "Mister", "Dr", "Doctor", "Prof", "Professor", "Herr", "Frau", "Monsieur", "Madame", "Mme",
          "Mlle", "Señor", "Señora", "Señorita", "Sr", "Sra", "Srta", "Dra", "Doña", "г-н", "г-жа", "Господин", "Госпожа", "Доктор",
          "Профессор", "Κύριος", "Κυρία", "Δρ")
PARTICLES = ("van", "von", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le", "ter", "ten", "zu", "bin", "ibn", "al")
#: What announces a name that has no title.
CUES = ("my name is", "name", "patient", "customer", "employee", "attn", "signed by", "contact person", "kind regards", "best regards", "sincerely")
BIRTH = ("born on", "born", "date of birth", "dob", "birthday", "geboren am", "né le", "née le", "nacido el", "nacida el")
STREETS = ("Street", "St", "Road", "Rd", "Avenue", "Ave", "Lane", "Ln", "Drive", "Boulevard", "Blvd", "Court", "Place", "Square", "Terrace", "Way")
#: Access keys of well-known services: a fixed prefix and a random rest.
KEYS = r"(?:A[KS]IA(?=[A-Z0-9]{16}(?!\w))|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-(?:proj-|live_)?|AIza)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBERS = re.compile("|".join((
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+)",
    rf"(?P<secret>(?<!\w)(?:[0-9a-fA-F]{{32,}}|{KEYS}(?=[\w-]*\d)[\w-]{{16,}})(?!\w))",
    r"""(?i:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?(?P<assigned>(?=[^\s"']*\d)[^\s"']{8,})""",
    rf"(?P<address>(?<![\w.])(?<!ersion )(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d))",
    r"(?P<address6>(?<![\w:.])(?=[^\s]*\d)[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:]))",
    rf"(?i:(?<!\w)(?:{'|'.join(BIRTH)})[:,]? {{0,2}}(?P<birth>\d{{4}}-\d\d-\d\d|\d\d?(?P<dot>[./-])\d\d?(?P=dot)\d{{4}}))(?!\w)",
    r"(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))",
    r"(?P<account>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))",
    rf"(?P<street>(?<!\w)\d{{1,5}}[a-zA-Z]? (?:[A-Z][^\W\d_]+ ){{1,3}}(?:{'|'.join(STREETS)})(?!\w))",
    r"(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\w)|(?<!\w)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)|(?<![\w.])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?![\w.]))",
    r"(?P<card>(?<![\w.])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))",
)))
_TITLE = rf"(?:{'|'.join(t for title in TITLES for t in (title, title.upper()))})\.?\s"
_CAPITAL = r"[^\W\d_a-zà-ÿа-яα-ω]"
#: Chinese characters and Korean syllables: a name has few, and no space need follow it.
_SYLLABLE = "[\u3400-\u9fff\uac00-\ud7a3]"
_NAME = rf"(?:{_SYLLABLE}{{1,4}}|(?:{_CAPITAL}\. ?)*(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+)"
_PARTICLE = rf"(?:(?:{'|'.join(PARTICLES)}) )*"
_NAMES = re.compile(rf"(?<!\w)(?:(?:{_TITLE})+(?P<name>{_PARTICLE}{_NAME}(?:[ -]{_PARTICLE}{_NAME})*)"
                    rf"|(?i:{'|'.join(CUES)})[:,]?\s{{1,2}}(?P<announced>{_NAME}(?:[ -]{_PARTICLE}{_NAME})+)"
                    r"|(?:mr|mrs|ms|dr|prof)\. (?!(?:and|or|the|on|at|in|to|is|was|of|for|with|by|from|has|had|will)\b)(?P<small>[a-zà-ÿ]{2,} [a-zà-ÿ]{2,}))")
_TITLES_SEEN = (*TITLES, *(t.upper() for t in TITLES), "mr.", "mrs.", "ms.", "dr.", "prof.")
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 47_482
_WORD = re.compile(r"[^\W\d_]+")
_KINDS = tuple(k for k in _NUMBERS.groupindex if k not in ("gap", "dot"))
_HAS_NUMBER = re.compile(r"[@\d]")

#: Letters are replaced within their group, so that names stay pronounceable and keep their script.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñß", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω",
             "βγδζθκλμνξπρστφχψ")
_LETTERS = {c: letters for letters in ALPHABETS for c in letters}
#: Ranges of code points whose letters replace each other; other letters stay within their 128 neighbours.
_WIDE = ((0x4E00, 0xA000), (0xAC00, 0xD7A4))
ENTITIES = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("surrogate", StringType())
                     .add("entity", LongType()).add("original", LongType()))


def _script(c: str) -> str:
    return unicodedata.name(c, "").split(" ")[0]


@functools.cache
def _other_letters(low: int, high: int, script: str) -> str:
    """The letters of a script in a range that are in none of ``ALPHABETS`` and survive a change of case."""
    return "".join(c for c in map(chr, range(low, high)) if c.isalpha() and c not in _LETTERS and _script(c) == script
                   and c.lower() == c and len(c.upper()) == 1 and c.upper().lower() == c)


def _letters(c: str) -> str:
    """What a lower-case letter may turn into; empty for anything else."""
    if c in _LETTERS or c.isascii() or not c.isalpha():
        return _LETTERS.get(c, "")
    block = ord(c) & ~127
    found = _other_letters(*next((x for x in _WIDE if x[0] <= ord(c) < x[1]), (block, block + 128)), _script(c))
    return found if c in found else ""


class Surrogates:
    """Surrogates of private strings under one secret key."""

    def __init__(self, key: bytes) -> None:
        self.key = key

    def _number(self, below: int, *parts: object) -> int:
        size = below.bit_length() // 8 + 9
        return int.from_bytes(hashlib.shake_256(repr((self.key, *parts)).encode()).digest(size)) % below

    def _moved(self, value: int, low: int, high: int, form: str) -> int:
        """Another value below ``low * high``: a keyed shuffle of all values, one step on, and the shuffle undone."""
        a, b = divmod(value, low)
        for turn in range(4):
            a = (a + self._number(high, form, turn, "a", b)) % high
            b = (b + self._number(low, form, turn, "b", a)) % low
        a, b = divmod((a * low + b + 1) % (low * high), low)
        for turn in reversed(range(4)):
            b = (b - self._number(low, form, turn, "b", a)) % low
            a = (a - self._number(high, form, turn, "a", b)) % high
        return a * low + b

    def _replaced(self, symbols: list[tuple[int, int]], form: str) -> list[int]:
        """New digits for a number given as (digit, base) pairs."""
        half = len(symbols) // 2
        low, high = (prod(base for _, base in part) for part in (symbols[half:], symbols[:half]))
        value, out = 0, []
        for digit, base in symbols:
            value = value * base + digit
        value = self._moved(value, low, high, form)
        for _, base in reversed(symbols):
            value, digit = divmod(value, base)
            out.append(digit)
        return out[::-1]

    def entity(self, kind: str, text: str) -> int:
        """A keyed number for what a string names, whatever its letter case and a number's spacing."""
        if kind == "birth":
            return self._number(1 << 63, kind, _day(text)[0])
        plain = re.sub(r"\D", "", text) if kind in ("phone", "card", "ssn") else re.sub(" ", "", text.lower()) if kind == "account" else text.lower()
        return self._number(1 << 63, kind, plain)

    def surrogate(self, kind: str, text: str) -> str:
        if kind == "name":
            return _WORD.sub(lambda word: word[0] if word[0] in PARTICLES else self._surrogate(kind, word[0], _form(kind, word[0])), text)
        if kind == "birth":
            day, form = _day(text)
            while True:  # the new date must read as a date of the same format
                day = _FIRST_DAY + self._moved(day - _FIRST_DAY, 2, _DAYS // 2, kind)
                if _day(new := date.fromordinal(day).strftime(form)) == (day, form):
                    return new
        # a string of another form, such as one of hexadecimal digits only, has surrogates of its own; where the shuffle
        # leads there, it goes on until it is back, which keeps surrogates distinct
        form = _form(kind, text)
        new = self._surrogate(kind, text, form)
        while _form(kind, new) != form:
            new = self._surrogate(kind, new, form)
        return new

    def _surrogate(self, kind: str, text: str, form: tuple[bool, set[int]]) -> str:
        if kind == "address":
            octets = text.split(".")
            least = [(0, 10, 100)[len(x) - 1] for x in octets]
            bases = [(10, 90, 156)[len(x) - 1] for x in octets]
            new = self._replaced([(int(x) - y, b) for x, y, b in zip(octets, least, bases, strict=True)], f"address {bases}")
            return ".".join(str(x + y) for x, y in zip(new, least, strict=True))
        chars, lower = list(text), "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        places, tables = [], []
        hexadecimal, kept = form
        for k, c in enumerate(lower):
            first = not places and kind in ("phone", "card")
            if k in kept:
                continue
            if c.isascii() and c.isdigit():
                table = "0123456789abcdef" if hexadecimal else "0" if first and c == "0" else "123456789" if first else "0123456789"
            else:
                table = "0123456789abcdef" * (c.isalnum()) if hexadecimal else _letters(c)
            if table:
                places.append(k)
                tables.append(table)
        fixed = "".join(c for k, c in enumerate(lower) if k not in set(places))
        if kind in ("phone", "card"):
            fixed = len(places)
        elif kind == "account":  # the check digits follow from the rest, spaces don't matter
            fixed = fixed[:2]
        check = _luhn([int(c) for c in lower if c.isdigit()]) if kind == "card" else 0
        new = self._replaced([(t.index(lower[k]), len(t)) for k, t in zip(places, tables, strict=True)],
                             f"{kind} {fixed} {check} {''.join(t[0] for t in tables)}")
        for k, table, digit in zip(places, tables, new, strict=True):
            chars[k] = table[digit].upper().replace("SS", "ẞ") if text[k] != lower[k] else table[digit]
        if kind == "card":
            last = max(k for k, c in enumerate(chars) if c.isdigit())
            chars[last] = "0"
            chars[last] = str((check - _luhn([int(c) for c in chars if c.isdigit()])) % 10)
        if kind == "account":
            chars[2:4] = "00"
            chars[2:4] = f"{98 - _remainder(''.join(chars)):02d}"
        return "".join(chars)


def _luhn(digits: list[int]) -> int:
    """The check sum of a card number modulo 10; 0 for a valid one."""
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10


def _remainder(account: str) -> int:
    """A bank account number modulo 97 as its check digits count it; 1 for a valid one."""
    plain = account.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _day(text: str) -> tuple[int, str]:
    """A date's ordinal and its format; with a month above 12, the month is taken to stand first."""
    if text[4] == "-" and text[:4].isdigit():
        return date.fromisoformat(text).toordinal(), "%Y-%m-%d"
    mark = next(c for c in text if not c.isdigit())
    a, b, year = map(int, text.split(mark))
    month_first = b > 12
    return date(year, *((a, b) if month_first else (b, a))).toordinal(), mark.join(("%m", "%d", "%Y") if month_first else ("%d", "%m", "%Y"))


def _is_hexadecimal(kind: str, text: str) -> bool:
    return kind == "address6" or kind == "secret" and re.fullmatch("[0-9a-fA-F]+", text) is not None


def _form(kind: str, text: str) -> tuple[bool, set[int]]:
    """What a surrogate must share with its original, so that strings treated differently never meet."""
    return _is_hexadecimal(kind, text), _kept_positions(kind, text)


def _is_valid(kind: str, text: str) -> bool:
    """Whether a string that looks like a private one can be one: check digits and existing days."""
    try:
        if kind == "card":
            return _luhn([int(c) for c in text if c.isdigit()]) == 0
        if kind == "account":
            return _remainder(text) == 1
        if kind == "address6":
            return len(text) > 4 and ipaddress.IPv6Address(text) is not None
        if kind == "birth":
            return 0 <= _day(text)[0] - _FIRST_DAY < _DAYS
    except ValueError:
        return False
    return True


def _kept_positions(kind: str, text: str) -> set[int]:
    """Positions that a surrogate takes over from the original."""
    if kind == "secret" and (prefix := re.match(KEYS, text)):
        return set(range(prefix.end()))
    if kind == "account":
        return set(range(4))
    if kind == "street":
        return set(range(text.rindex(" "), len(text)))
    if kind == "phone" and text[0] == "+":
        return set(range(re.match(r"\+(?:1|7|[2-9]\d)", text + "00").end()))
    if kind == "card":
        return {max(k for k, c in enumerate(text) if c.isdigit())}
    if kind == "email":
        reserved = re.search(r"(?:(?<=[@.])example)?\.\w+$", text, re.IGNORECASE)
        return set(range(reserved.start(), len(text)))
    if kind == "name":
        return {len(text) - 1} if len(text) > 1 and text[-1].lower() != text[-1].upper() else set()
    return set()


def find_private(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the private strings of a text, in order and without overlap."""
    found = []
    if _HAS_NUMBER.search(text):
        for m in _NUMBERS.finditer(text):
            kind = next(k for k in _KINDS if m[k] is not None)
            if _is_valid(kind, m[kind]):
                found.append(("secret" if kind == "assigned" else kind, *m.span(kind)))
    # most texts announce no name, and looking for plain strings is much faster than the pattern
    lowered = text.lower()
    if any(title in text for title in _TITLES_SEEN) or any(cue in lowered for cue in CUES):
        found += [("name", *m.span(m.lastgroup)) for m in _NAMES.finditer(text)]
    out: list[tuple[str, int, int]] = []
    for item in sorted(found, key=lambda x: x[1:]):
        if not out or item[1] >= out[-1][2]:
            out.append(item)
    if names := [text[start:end] for kind, start, end in out if kind == "name"]:
        out = sorted(out + _other_mentions(text, names, out), key=lambda x: x[1])
    return out


def _other_mentions(text: str, names: list[str], found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Where words of ``names`` stand outside the places ``found``; neighbouring words are one mention."""
    # after an initial's full stop may stand the next sentence, whose first word the text also has in lower case
    common = set(_WORD.findall(text)) if any("." in name for name in names) else set()
    words = {word for name in names for stop, word in re.findall(r"(\. ?)?([^\W\d_]+)", name)
             if len(word) > 1 and not word[0].islower() and not (stop and word.lower() in common)}
    unspaced = sorted((word for word in words if re.match(_SYLLABLE, word)), key=len, reverse=True)
    words |= {word.upper() for word in words}
    pattern = re.compile("|".join([*unspaced, _SYLLABLE, _WORD.pattern]))
    out: list[tuple[str, int, int]] = []
    for low, high in zip([0, *(end for _, _, end in found)], [*(start for _, start, _ in found), len(text)], strict=True):
        joined = False
        for m in pattern.finditer(text, low, high):
            if m[0] not in words:
                joined = False
            elif joined and text[out[-1][2]:m.start()] in (" ", "-"):
                out[-1] = ("name", out[-1][1], m.end())
            else:
                out.append(("name", *m.span()))
                joined = True
    return out


def full_names(names: list[str]) -> list[str]:
    """For each name of a text, in order, the fullest name of the same person, in lower case."""
    split = [tuple(_WORD.findall(name.lower())) for name in names]
    person = {word: name for name in sorted(reversed(split), key=len) for word in name}
    out = []
    for name in split:
        if not set(name) <= set(person[name[-1]]):
            person |= dict.fromkeys(name, name)
        out.append(" ".join(person[name[-1]]))
    return out


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with private strings replaced, and ``private_entities``: kind, start, surrogate, and keyed
    numbers of the entity and of the string replaced."""
    kept = docs.drop("private_entities")
    at, kind = kept.columns.index("text"), pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("surrogate", pa.string()),
                                                               ("entity", pa.int64()), ("original", pa.int64())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            texts, entities = batch.column(at).to_pylist(), []
            for row, text in enumerate(texts):
                found, parts, end = [], [], 0
                private = find_private(text or "")
                people = iter(full_names([text[start:stop] for what, start, stop in private if what == "name"]))
                for what, start, stop in private:
                    old = text[start:stop]
                    new, original = surrogates.surrogate(what, old), surrogates.entity(what, old)
                    entity = surrogates.entity(what, next(people)) if what == "name" else original
                    found.append({"kind": what, "start": start, "surrogate": new, "entity": entity, "original": original})
                    parts += [text[end:start], new]
                    end = stop
                if found:
                    texts[row] = "".join([*parts, text[end:]])
                entities.append(found)
            columns = [*batch.columns, pa.array(entities, kind)]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "private_entities"])

    return kept.mapInArrow(replace, StructType([*kept.schema.fields]).add("private_entities", ENTITIES))


def shared_surrogates(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original string; there should be none."""
    entities = replaced.select(F.explode("private_entities").alias("e")).select("e.kind", F.lower("e.surrogate").alias("surrogate"), "e.original")
    return (entities.groupBy("kind", "surrogate").agg(F.min("original").alias("low"), F.max("original").alias("high"))
            .filter("low < high").select("kind", "surrogate"))


def replace_private_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``with_surrogates`` as a saved table whose surrogates have been checked to be distinct."""
    replaced = save(with_surrogates(docs, key), "surrogates")
    if shared := shared_surrogates(replaced).head(5):
        raise ValueError(f"surrogates that stand for several originals: {shared}")
    return replaced


def documents_without_private_data(spark: SparkSession, data_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """Every document with surrogates in place of private data; pass a key of your own and keep it secret."""
    return replace_private_data(read_table(spark, data_dir, "documents"), key)
