"""Pseudonyms keep format and validity, and link equal values.  All personal data here is made up."""

from __future__ import annotations

import re
import time

import pytest

from faregrid.llm.pseudonyms import _ISSUED, Permutation, _luhn, pseudonymize, pseudonymize_documents

P = Permutation(b"a key for tests")


@pytest.mark.parametrize("left,right", [(1, 1), (1, 7), (5, 8), (271, 270)])
def test_numbers_are_permuted(left, right):
    assert sorted(P.number(x, left, right, "t") for x in range(left * right)) == list(range(left * right))


@pytest.mark.parametrize("kind,value,shape", [
    ("card", "4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"), ("card", "4539578763621486", r"\d{16}"),
    ("account", "GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
    ("phone", "+1 (555) 123-4567", r"\+1 \(\d{3}\) \d{3}-\d{4}"), ("social", "123-45-6789", r"\d{3}-\d\d-\d{4}"),
    ("ip", "192.168.10.7", r"\d+\.\d+\.\d+\.\d+"), ("date", "1987-02-28", r"\d{4}-\d\d-\d\d"), ("date", "31.12.1999", r"\d\d\.\d\d\.\d{4}"),
    ("email", "jane.doe7@mail.example.org", r"[a-z]{4}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.org"), ("password", "password=ab12cd34", r"password=[a-z]{2}\d\d[a-z]{2}\d\d"),
    ("password", 'token = "0a1b2c3d"', r'token = "\d[a-z]\d[a-z]\d[a-z]\d[a-z]"'),
])
def test_each_kind(kind, value, shape):
    text, counts = pseudonymize(f"On {value}, then {value}.", P)
    first, second = re.fullmatch(r"On (.*), then (.*)\.", text).groups()
    assert first == second != value and re.fullmatch(shape, first) and counts == {kind: 2}
    assert pseudonymize(first, P)[1] == {kind: 1}, "a pseudonym is valid itself"


@pytest.mark.parametrize("kind,value", [
    ("card", "4111 1111 1111 1111"), ("card", "4111-1111-1111-1111"), ("card", "5500000000000004"), ("card", "3782 822463 10005"),
    ("account", "DE89370400440532013000"), ("account", "DE89 3704 0044 0532 0130 00"), ("account", "GB82 WEST 1234 5698 7654 32"),
])
def test_numbers_beside_other_words_and_numbers(kind, value):
    alone = pseudonymize(value, P)[0]
    for before, after in [("", " 124"), ("", " 12/27"), ("", " 7 3"), ("", " BIC COBADEFFXXX"), ("", " EUR"), ("NR12 ", " OK"), ("No. 12345678 ", ""), ("", f" {value}")]:
        text, counts = pseudonymize(before + value + after, P)
        assert text == before + alone + after.replace(value, alone) and counts == {kind: 1 + (value in after)}


@pytest.mark.parametrize("forms", [
    ["+15551234567", "+1 555 123 4567", "(555) 123-4567", "1-555-123-4567"], ["+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "0033 1 23 45 67 89", "01.23.45.67.89", "0123456789"],
    ["06 12 34 56 78", "+33612345678"], ["+44 20 7946 0958", "020 7946 0958", "(020) 7946 0958"], ["+49 30 12345678", "030/12345678", "030 1234 5678", "(030) 12345678"],
    ["0171 1234567", "+491711234567", "01711234567", "0171-123 45 67"], ["612 345 678", "612 34 56 78", "+34 612 345 678"], ["91 234 56 78", "+34912345678"], ["+358 40 1234567"],
])
def test_phone_numbers(forms):
    hidden = set()
    for value in forms:
        for after in ("", ", 12", " or"):
            text, counts = pseudonymize(f"Call {value}{after}", P)
            new = text.removeprefix("Call ").removesuffix(after)
            assert counts == {"phone": 1} and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", value) and pseudonymize(new, P)[1] == {"phone": 1}
            hidden.add(re.sub("[^0-9]", "", new)[-8:])
    assert len(hidden) == 1, "one pseudonym however the number is written"
    assert pseudonymize("+33 1 23 45 67 89 2024", P)[0].endswith(" 2024")


def test_other_numbers_stay():
    text = "010 020 030, 1 612 345 678, 612,345,678, ISBN 0306406157, 0.0123456789, 0,0123456789, 1999 2000 2001, Order 4111111111111112, 0810992847249404, 3417310086869215, 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1, token: classification, secret: everything, password: Required, version 1.2.3.4.5, 300.1.1.1, 2023-13-45, 000-12-3456, 12 monkeys, a@b, x=1\0 3.14159265358979"
    assert pseudonymize(text, P) == (text, {})


@pytest.mark.parametrize("date", ["1.2.2013", "1.12.2013", "15.2.2013", "1/2/2013", "01.02.2013", "28.11.1999"])
def test_dates_keep_their_form(date):
    new = pseudonymize(date, P)[0]
    assert new != date and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", date) and pseudonymize(new, P)[1] == {"date": 1}
    day, month, year = pseudonymize("1.2.2013", P)[0].split(".")
    assert pseudonymize("2013-02-01", P)[0] == f"{year}-0{month}-0{day}", "one pseudonym however a date is written"


def test_cards_stay_issued_numbers():
    for k in range(200):
        body = f"4{k:014d}"
        new = pseudonymize(body + str(-_luhn(body + "0") % 10), P)[0]
        assert _ISSUED.fullmatch(new) and not _luhn(new)


def test_tables_of_numbers_are_read_quickly():
    began = time.process_time()
    assert pseudonymize("1 2 3 4 5 6 7 8 " * 5000, P)[1] == {}
    assert time.process_time() - began < 1


def test_documents(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "call 555-123-4567 " * 3000, "x")], "doc_id long, text string, replaced string")
    out = [(r.doc_id, r.replaced) for r in pseudonymize_documents(docs, b"k").collect()]
    assert out == [(1, {}), (2, {}), (2, {"phone": 3000})]
    assert pseudonymize_documents(docs.limit(0), b"k").count() == 0
