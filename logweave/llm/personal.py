"""Personal data in texts: e-mail, IP and web addresses, card, phone and account numbers.

An Aho-Corasick automaton finds anchors in one pass: at-signs, address schemes and
words that announce an account. From each anchor a small parser expands to the
boundaries of the address or number and validates it. Numbers with a form of their
own (IP addresses, cards, phones) are parsed where a run of digits starts.

Defined cases: null and empty texts hold nothing. Positions count code points, the
end is exclusive. Texts of any length take time in proportion to their length.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrays import struct_lists

# Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "address", "account"]
SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

# Schemes whose address names a person or a device, and those that may carry a user name.
PERSONAL_SCHEMES = ["tel:", "sip:", "skype:", "xmpp:"]
USER_SCHEMES = ["://"]
ACCOUNT_CUES = ["iban", "account", "acct", "konto", "compte", "cuenta", "passport", "ssn"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS_REST = re.compile(r"\+?[A-Za-z0-9][A-Za-z0-9.@_-]{3,}+")
USER_AND_HOST = re.compile(r"[^\s/@:\"'<>]++(?::[^\s/@\"'<>]*+)?@[A-Za-z0-9.-]++")
GAP = re.compile(r"\W{0,3}")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
ACCOUNT = re.compile(r"\W{0,3}(?:(?:no|nr|num|number)\b\W{0,3})?([0-9](?:[ -]?[0-9]){5,19}+)(?!\w)",
                     re.IGNORECASE)


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", "@"))
    for kind, words in (("scheme", PERSONAL_SCHEMES), ("user", USER_SCHEMES),
                        ("cue", ACCOUNT_CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, form))
    found.make_automaton()
    return found


def _local_start(text: str, at: int, limit: int) -> int:
    """Where the local part before the at-sign at ``at`` starts, not before ``limit``."""
    while at > limit and text[at - 1] in LOCAL_PART:
        at -= 1
    return at


def luhn_valid(digits: str) -> bool:
    """The checksum of card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban_valid(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, in order."""
    if not text:
        return []
    spans = []
    last_email = 0
    for end, (kind, anchor) in _anchors().iter(text):
        start, end = end + 1 - len(anchor), end + 1
        if kind == "email":
            first = _local_start(text, start, last_email)
            if first < start and (domain := DOMAIN.match(text, start)):
                last_email = domain.end()
                spans.append(("email", first, last_email))
        elif kind == "scheme":
            if (not start or not text[start - 1].isalnum()) and (
                    rest := ADDRESS_REST.match(text, end)):
                spans.append(("address", start, rest.end()))
        elif kind == "user":
            if rest := USER_AND_HOST.match(text, end):
                spans.append(("address", end, rest.end()))
        elif not start or not text[start - 1].isalnum():
            after = GAP.match(text, end).end()
            if (iban := IBAN.match(text, after)) and _iban_valid(iban[0]):
                spans.append(("account", after, iban.end()))
            elif number := ACCOUNT.match(text, end):
                spans.append(("account", *number.span(1)))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 12 and 12 <= len(digits := _digits(found[0])) <= 19 \
                and luhn_valid(digits):
            spans.append(("card", *found.span()))
    for found in PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def with_personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_spans``: kind, start and end of all personal data in each text."""
    @F.arrow_udf(SPAN_TYPE)
    def spans(text: pa.Array) -> pa.Array:
        return struct_lists(map(personal_spans, text.to_pylist()), SPAN_FIELDS)

    return docs.withColumn("personal_spans", spans("text"))
