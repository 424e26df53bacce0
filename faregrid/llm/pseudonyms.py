"""Replace personal data by pseudonyms of the same format.

Card, account, phone and social security numbers, IP addresses, dates, e-mail addresses and passwords are found by
pattern and validated (check digits, calendar, number ranges), so that other numbers stay as they are.  Each
value is a number within its format, and a keyed Feistel network permutes the numbers of that format.  So a
pseudonym is valid too, different values get different pseudonyms, and one value gets the same pseudonym in
every document; only who has the key can trace it back.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Permutation:
    """Keyed permutations of the numbers below any limit."""

    def __init__(self, key: bytes):
        self.key = key

    def number(self, value: int, left: int, right: int, use: str) -> int:
        """Permute ``value`` below ``left * right``; each round adds a keyed hash of one half to the other."""
        a, b = divmod(value, right)
        for turn in range(10):
            half, limit = (b, left) if turn % 2 == 0 else (a, right)
            mixed = int.from_bytes(blake2b(f"{use}:{left}:{right}:{turn}:{half}".encode(), key=self.key).digest(), "big") % limit
            a, b = ((a + mixed) % left, b) if turn % 2 == 0 else (a, (b + mixed) % right)
        return a * right + b

    def text(self, value: str, use: str, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Permute the ASCII letters and digits of ``value``, each within its kind, until the result is valid."""
        kinds = [next((a for a in _ALPHABETS if c in a), c) for c in value]
        half = len(kinds) // 2
        left, right = math.prod(map(len, kinds[:half])), math.prod(map(len, kinds[half:]))
        while True:
            number = 0
            for kind, c in zip(kinds, value):
                number = number * len(kind) + kind.index(c)
            number, out = self.number(number, left, right, use), []
            for kind in reversed(kinds):
                number, at = divmod(number, len(kind))
                out.append(kind[at])
            value = "".join(reversed(out))
            if valid(value):
                return value


def _luhn(digits: str) -> int:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10


def _fill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), shape)


def _readings(found: str, marks: str) -> list[tuple[str, str]]:
    """What ``found`` starts with, up to its end or any of the ``marks`` that separate its groups, the longest first:
    each as it stands and without marks."""
    ends = [len(found), *(i for i in range(len(found) - 1, 0, -1) if found[i] in marks)]
    return [(found[:i], re.sub(f"[{marks}]", "", found[:i])) for i in ends]


def _card(found: str, p: Permutation, inside: bool) -> tuple[str, int] | None:
    for shape, digits in _readings(found, " -"):
        grouped = all(len(g) >= 4 for g in re.split("[ -]", shape)[:-1])
        if grouped and _ISSUED.fullmatch(digits) and not _luhn(digits):
            body = p.text(digits[:-1], "card", lambda s: bool(_ISSUED.fullmatch(s + "0")))
            return _fill(shape, body + str(-_luhn(body + "0") % 10)), len(shape)
    return None


def _account(found: str, p: Permutation, inside: bool) -> tuple[str, int] | None:
    rest = lambda s: int("".join(str(int(c, 36)) for c in s)) % 97
    readings = _readings(found, " ")
    fixed = [x for x in readings if len(x[1]) == _ACCOUNT_SIZES.get(found[:2])]
    for shape, plain in fixed if inside else [*fixed, *readings[:1]]:
        if rest(plain[4:] + plain[:4]) == 1:
            body = p.text(plain[4:], "account")
            new = iter(f"{plain[:2]}{98 - rest(body + plain[:2] + '00'):02d}{body}")
            return "".join(c if c == " " else next(new) for c in shape), len(shape)
    return None


def _phone(found: str, p: Permutation) -> str:
    """Permute the digits after the country code and the leading 0, so that a number has one pseudonym however it is
    written.  The first of them keeps its kind (0, 1-5 or 6-9), so that the number stays one of its country."""
    digits = re.sub(r"[^0-9]", "", found)
    kept = 0
    if re.match(r"\+|00[1-9]", found):
        kept = _COUNTRY_CODE.match(digits).end()
    elif digits[0] == "1" and len(digits) == 11:
        kept = 1
    kept += digits[kept] == "0"
    kind = lambda s: (s[0] > "0") + (s[0] > "5")
    return _fill(found, digits[:kept] + p.text(digits[kept:], "phone", lambda s: kind(s) == kind(digits[kept:])))


def _international(found: str, p: Permutation, inside: bool) -> tuple[str, int] | None:
    readings = [(shape, digits.lstrip("+")) for shape, digits in _readings(found, " ()./-")]
    code = _COUNTRY_CODE.match(readings[0][1])[0]
    size = _PHONE_SIZES.get(code.removeprefix("00"))
    shape = next((shape for shape, digits in readings if len(digits[len(code):].removeprefix("0")) == size), found)
    return _phone(shape, p), len(shape)


def _national(found: str, p: Permutation, inside: bool) -> tuple[str, int] | None:
    shape = next((shape for shape, digits in _readings(found, " ()/-") if 9 <= len(digits) <= 12), None)
    return shape and (_phone(shape, p), len(shape))


def _social(found: str, p: Permutation) -> str | None:
    valid = lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[-6:-4].strip("0-") != "" and s[-4:] != "0000"
    return p.text(found, "social", valid) if valid(found) else None


def _address(found: str, p: Permutation) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255 or parts[0] == 0:
        return None
    value = int.from_bytes(bytes(parts), "big")
    while True:
        value = p.number(value, 1 << 16, 1 << 16, "ip")
        if value >> 24:
            return ".".join(map(str, value.to_bytes(4, "big")))


def _date(found: str, p: Permutation) -> str | None:
    for form in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%d-%m-%Y"):
        try:
            day = dt.datetime.strptime(found, form).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < _DAYS:
            return None
        # Days and months keep their number of digits, so that dates without leading zeros keep their form.
        digits = lambda day: (dt.date.fromordinal(_FIRST_DAY + day).day > 9, dt.date.fromordinal(_FIRST_DAY + day).month > 9)
        kept = digits(day)
        while (day := p.number(day, 271, 270, "date")) >= _DAYS or digits(day) != kept:
            pass
        sizes = iter(map(len, re.findall("[0-9]+", found)))
        return re.sub("[0-9]+", lambda m: m[0][-next(sizes):], dt.date.fromordinal(_FIRST_DAY + day).strftime(form))
    return None


#: Card numbers as issuers give them out: their first digits and lengths.
_ISSUED = re.compile(r"4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|(?:5[1-5]|2[2-7])[0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12}|(?:35|5[06-9]|6[0-9])[0-9]{11,17}")
#: Length of an account number (IBAN) by country.
_ACCOUNT_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}

_COUNTRY_CODE = re.compile(r"(?:00)?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")
#: Digits of a phone number after the country code and the leading 0, for countries where all have as many.
_PHONE_SIZES = {"1": 10, "7": 10, "31": 9, "33": 9, "34": 9, "41": 9, "44": 10, "48": 9, "52": 10, "57": 10, "91": 10, "351": 9}

#: Numbers that other words or numbers may follow within the pattern.  Their functions also return how much of what was
#: found they replaced, and are told if the search stands inside a run that holds no value from its start.
_RUNS: list[tuple[str, str, Callable[[str, Permutation, bool], tuple[str, int] | None]]] = [
    ("account", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _account),
    # After a plus, up to 15 digits are a phone number.
    ("card", r"(?=[0-9]{4})(?:(?<!\+)|(?=(?:[ -]?[0-9]){16}))[0-9](?:[ -]?[0-9]){12,18}(?![0-9])", _card),
    ("phone", r"(?:\+|00(?=[1-9][0-9]{0,2}[ .-]))[1-9](?:[ ()./-]{0,2}[0-9]){7,14}(?![0-9])", _international),
    # A German or British number: area code, then groups of any length; no social security number, no list such as 010 020 030.
    ("phone", r"(?![0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])|[0-9]{3} 0[0-9]{2} 0[0-9]{2}(?![0-9]))\(?0[1-9][0-9]{1,4}(?:\) ?| ?[/-] ?| )[0-9]{2,9}(?:[ -][0-9]{2,5}){0,4}(?![0-9])", _national),
]
_KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "phone": (r"(?:(?:\+[0-9]{1,3}[ .-]?|1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"  # American
              r"|0[1-9]([ .-])[0-9]{2}(?:\1[0-9]{2}){3}"  # French
              r"|(?<!ISBN )(?<!ISBN: )(?<![0-9],)0[1-9][0-9]{8,10}"  # French, German or British, in one piece
              r"|[6-9][0-9]{2}([ .-])[0-9]{2}\2[0-9]{2}\2[0-9]{2}|[89][0-9] [0-9]{3} [0-9]{2} [0-9]{2}"  # Spanish
              r"|(?<![0-9] )[6-9][0-9]{2}([ -])[0-9]{3}\3[0-9]{3}(?![ .,-][0-9]{3}(?![0-9])))(?![0-9])", _phone),
    "social": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", _social),
    "ip": (r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _address),
    "date": (r"(?:[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}|[0-9]{1,2}([-./])[0-9]{1,2}\2[0-9]{4})(?![0-9])", _date),
}
_BEFORE = r"(?<![A-Za-z0-9\0])(?<![0-9][.-])"
_NUMBERS = [(kind, re.compile(_BEFORE + pattern), change) for kind, (pattern, change) in _KINDS.items()]
_LONG_NUMBERS = [(kind, re.compile(_BEFORE + pattern), change) for kind, pattern, change in _RUNS]
_HAS_NUMBER = re.compile(r"[0-9][0-9 ()./-]{2,}[0-9]|[0-9]/[0-9]")
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)*[A-Za-z0-9-]{1,63})(?=\.[A-Za-z]{2,})")
#: Ordinary words, as in "password: required", have no digit and no capital within.
_PASSWORD = re.compile(r"(?<![A-Za-z])((?i:password|passwd|pwd|secret|api[_-]?key|token)[ ]?[=:][ ]?[\x22\x27]?)(?=[A-Za-z+/_-]*(?:[0-9]|[a-z][A-Z]))([A-Za-z0-9+/_-]{6,})")


def pseudonymize(text: str, p: Permutation) -> tuple[str, Counter]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts: Counter = Counter()

    def by(kind: str, change: Callable[[str, Permutation], str | None]) -> Callable[[re.Match], str]:
        def replace(m: re.Match) -> str:
            new = change(m[0], p)
            if new is None:
                return m[0]
            return keep(kind, new)

        return replace

    def keep(kind: str, new: str) -> str:
        counts[kind] += 1
        done.append(new)
        return f"\0{len(done) - 1}\0"

    def replace_in_runs(text: str, kind: str, pattern: re.Pattern, change: Callable[[str, Permutation, bool], tuple[str, int] | None]) -> str:
        parts, copied, start, failed = [], 0, 0, 0
        while m := pattern.search(text, start):
            if hit := change(m[0], p, m.start() < failed):
                parts += [text[copied : m.start()], keep(kind, hit[0])]
                copied = start = failed = m.start() + hit[1]
            else:
                start, failed = m.start() + 1, failed if m.start() < failed else m.end()
        return "".join([*parts, text[copied:]])

    done: list[str] = []  # pseudonyms wait here, so that none is taken for another kind of value
    if "\0" in text:
        parts = [pseudonymize(x, p) for x in text.split("\0")]
        return "\0".join(t for t, _ in parts), sum((c for _, c in parts), Counter())
    if "@" in text:
        text = _EMAIL.sub(by("email", lambda s, p: p.text(s, "email")), text)
    if "=" in text or ":" in text:
        text = _PASSWORD.sub(lambda m: m[1] + by("password", lambda _, p: p.text(m[2], "password"))(m), text)
    if _HAS_NUMBER.search(text):
        for kind, pattern, change in _LONG_NUMBERS:
            text = replace_in_runs(text, kind, pattern, change)
        for kind, pattern, change in _NUMBERS:
            text = pattern.sub(by(kind, change), text)
    return (re.sub("\0([0-9]+)\0", lambda m: done[int(m[1])], text) if done else text), +counts


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, replaced) per row: the text with pseudonyms and a map from kind to number of values.

    ``key`` (up to 64 bytes) decides the pseudonyms; keep it to link later documents, lose it to cut all
    links.  A null text stays null; other columns are ignored; an empty table gives an empty result."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = Permutation(key)
        for batch in batches:
            out = [(None, {}) if t is None else pseudonymize(t, p) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([t for t, _ in out], pa.string()),
                                   pa.array([list(c.items()) for _, c in out], pa.map_(pa.string(), pa.int32()))], names=["doc_id", "text", "replaced"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, text string, replaced map<string, int>")
