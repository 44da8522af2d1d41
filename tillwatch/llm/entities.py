"""PII detection: email and IP addresses, account and phone numbers, and person names."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillwatch.llm.names import GIVEN_NAME_GROUPS, KOREAN_FAMILY_NAMES, TITLES

EMAIL = "email"
IBAN = "iban"
CARD = "card"
SSN = "ssn"
IPV6 = "ipv6"
IPV4 = "ipv4"
PHONE = "phone"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
KOREAN_NAME = "korean_name"


class Mention(NamedTuple):
    """A PII span in code point offsets. `kind` and `value` identify the entity, regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def luhn_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits for a country code and account number."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02}"


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _normalise_card(written: str) -> str | None:
    digits = _extract_digits(written)
    # Accept 16-digit numbers even if the Luhn check fails: a mistyped card number is still sensitive.
    is_valid = digits[0] in "23456" and luhn_digit(digits[:-1]) == digits[-1]
    return digits if is_valid or len(digits) == 16 else None


def _normalise_iban(written: str) -> str | None:
    iban = written.replace(" ", "")
    return (
        iban
        if len(iban) >= 15 and iban_check_digits(iban[:2], iban[4:]) == iban[2:4]
        else None
    )


def _normalise_ipv4(written: str) -> str | None:
    octets = [int(octet) for octet in written.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _normalise_ipv6(written: str) -> str | None:
    try:
        return (
            ipaddress.IPv6Address(written).compressed
            if len(_extract_digits(written)) > 2
            else None
        )
    except ValueError:
        return None


def _normalise_phone(written: str) -> str | None:
    """Return the digits with a country code, defaulting to 1 as only North American numbers match without one."""
    digits = _extract_digits(written)
    if not written.startswith("+"):
        return f"1{digits}"
    return digits if 8 <= len(digits) <= 15 else None


class _Detector(NamedTuple):
    """`hint` is a cheap Arrow prefilter that every match must pass. `value` normalises a match or rejects it."""

    kind: str
    hint: str
    pattern: str
    value: Callable[[str], str | None]


_NANP_PHONE_PATTERN = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
# Limited to space-delimited scripts, otherwise an email match would include the surrounding sentence.
_LETTERS = r"\p{Latin}\p{Cyrillic}\p{Greek}"
_EMAIL_PATTERN = rf"(?<![{_LETTERS}0-9_.%+-])[{_LETTERS}0-9_.%+-]++@(?:[{_LETTERS}0-9-]++\.){{1,20}}[{_LETTERS}]{{2,}}"
_DETECTORS = (
    _Detector(EMAIL, "@", _EMAIL_PATTERN, str.lower),
    _Detector(
        IBAN,
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _normalise_iban,
    ),
    _Detector(
        CARD,
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![^\W_])(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?![^\W_])",
        _normalise_card,
    ),
    _Detector(
        SSN,
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _extract_digits,
    ),
    _Detector(
        IPV6,
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?!:?\w)",
        _normalise_ipv6,
    ),
    _Detector(
        IPV4,
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9]\.?)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
        _normalise_ipv4,
    ),
    _Detector(
        PHONE,
        r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        rf"(?<![0-9A-Za-z])(?:(?:\+1[ .-]?)?{_NANP_PHONE_PATTERN}|\+[1-9](?:[ .()-]{{0,2}}[0-9]){{7,14}})(?![0-9])",
        _normalise_phone,
    ),
    _Detector(
        KOREAN_NAME,
        "[씨님]",
        rf"(?<!\w)[{KOREAN_FAMILY_NAMES}][가-힣]{{2}}(?= ?[씨님])",
        str,
    ),
)
_NAME_HINT_PATTERN = (
    rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(GIVEN_NAME_GROUPS)}) \p{{Lu}}"
)
_NAME_WORD_PATTERN = (
    r"(?:\p{Lu}['’])?\p{Lu}[\p{Ll}\p{M}]+(?:['’-]?\p{Lu}[\p{Ll}\p{M}]+){0,2}(?!\w)"
)
_NAME_PATTERN = (
    rf"(?<!\w)(?:(?:(?<title>{'|'.join(TITLES)})\.? ){{1,3}}+|(?<word>{'|'.join(GIVEN_NAME_GROUPS)}) )"
    rf"(?:\p{{Lu}}\. ){{0,2}}(?<word>{_NAME_WORD_PATTERN})(?: (?<word>{_NAME_WORD_PATTERN}))?"
)


def find_mentions(texts: pa.Array) -> Iterator[list[Mention]]:
    """Yield each text's mentions in order. Overlaps resolve to the earliest mention, then the longest."""
    hint_masks = [
        pc.match_substring_regex(texts, hint).to_pylist()
        for hint in (_NAME_HINT_PATTERN, *(d.hint for d in _DETECTORS))
    ]
    patterns = [regex.compile(detector.pattern) for detector in _DETECTORS]
    for scalar, has_name_hint, *hint_flags in zip(texts, *hint_masks):
        if not (has_name_hint or any(hint_flags)):
            yield []
            continue
        text = scalar.as_py()
        mentions = list(_find_name_mentions(text)) if has_name_hint else []
        for detector, pattern, has_hint in zip(_DETECTORS, patterns, hint_flags):
            for match in pattern.finditer(text) if has_hint else ():
                if value := detector.value(match[0]):
                    mentions.append(Mention(*match.span(), detector.kind, value))
        yield _remove_overlaps(mentions)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names that follow a title or start with a known given name, and yield every occurrence of their parts."""
    entities_by_word: dict[str, tuple[str, str]] = {}
    for match in regex.finditer(_NAME_PATTERN, text):
        words = match.captures("word")
        titles = match.captures("title")
        gender = TITLES[titles[0]] if titles else GIVEN_NAME_GROUPS[words[0]][1]
        for word in words[:-1]:
            name_group = GIVEN_NAME_GROUPS.get(word)
            entities_by_word.setdefault(
                word, (GIVEN_NAME, f"{name_group[1] if name_group else gender} {word}")
            )
        entities_by_word.setdefault(words[-1], (FAMILY_NAME, words[-1]))
    entities_by_word |= {
        word.upper(): entity for word, entity in entities_by_word.items()
    }
    for match in (
        regex.finditer(rf"(?<!\w)(?:{_NAME_WORD_PATTERN}|\p{{Lu}}{{2,}}(?!\w))", text)
        if entities_by_word
        else ()
    ):
        if match[0] in entities_by_word:
            yield Mention(*match.span(), *entities_by_word[match[0]])


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    non_overlapping = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or non_overlapping[-1].end <= mention.start:
            non_overlapping.append(mention)
    return non_overlapping
