"""Generate format-preserving surrogates for entities and format them to match each mention.

A surrogate depends only on the secret key, the entity and the attempt number. It preserves the entity's type and,
where applicable, its gender, script, length, separators, country and check digit validity.
"""

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

from tillwatch.llm import entities, names

# A format can run out of unused values. From this attempt on, the surrogate may be longer than the original.
RELAX_FORMAT_FROM_ATTEMPT = 64

# Country calling codes with one or two digits. All others have three.
_ONE_DIGIT_COUNTRY_CODES = ("1", "7")
_TWO_DIGIT_COUNTRY_CODES = tuple(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
    "81 82 84 86 90 91 92 93 94 95 98".split()
)


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output cannot be predicted or reversed without the key."""

    def __init__(self, key: bytes, message: str, extra_length: int):
        self.extra_length = extra_length
        blocks = (
            hmac.digest(key, f"{counter}:{message}".encode(), "sha512")
            for counter in count()
        )
        self._numbers = (
            int.from_bytes(block[i : i + 4])
            for block in blocks
            for i in range(0, len(block), 4)
        )

    def pick(self, choices: Sequence):
        return choices[next(self._numbers) % len(choices)]

    def digits(self, length: int) -> str:
        return "".join(self.pick(string.digits) for _ in range(length))

    def like(self, original: str) -> str:
        """Randomise the letters and digits of `original`, preserving case, script and vowel positions."""
        return "".join(map(self._other, original))

    def _other(self, char: str) -> str:
        if char.isdigit():
            return self.pick(string.digits)
        if not char.isalpha():
            return char
        if script := _detect_script(char):
            consonants, vowels = names.LETTERS_BY_SCRIPT[script]
            letter = self.pick(
                vowels
                if unicodedata.normalize("NFD", char.lower())[0] in vowels
                else consonants
            )
            return letter.upper() if char.isupper() else letter
        category = unicodedata.category(char)
        nearby_code_points = range(ord(char) & ~63, (ord(char) | 63) + 1)
        return self.pick(
            [
                letter
                for letter in map(chr, nearby_code_points)
                if unicodedata.category(letter) == category
            ]
        )

    def stem(self, original: str) -> str:
        """Pad `original` with `extra_length` copies of its last two characters, then randomise it with `like`."""
        return self.like(original + original[-2:].lower() * self.extra_length)


def _detect_script(word: str) -> str | None:
    script = unicodedata.name(word[0], "").partition(" ")[0].lower()
    return script if script in names.LETTERS_BY_SCRIPT else None


def _generate_email(value: str, draws: _KeyedRandom) -> str:
    local_part, _, host = value.rpartition("@")
    domain, _, tld = host.rpartition(".")
    return f"{draws.like(local_part)}{draws.digits(draws.extra_length)}@{draws.like(domain)}.{tld}"


def _generate_iban(value: str, draws: _KeyedRandom) -> str:
    account = draws.like(value[4:])
    return value[:2] + entities.iban_check_digits(value[:2], account) + account


def _generate_card_number(value: str, draws: _KeyedRandom) -> str:
    # Preserve the first two digits, which identify the card network.
    digits = value[:2] + draws.digits(len(value) - 3)
    return digits + entities.luhn_digit(digits)


def _generate_ssn(value: str, draws: _KeyedRandom) -> str:
    if draws.extra_length:
        return draws.digits(len(value))
    return f"{draws.pick(range(1, 666)):03}{draws.pick(range(1, 100)):02}{draws.pick(range(1, 10_000)):04}"


def _generate_ipv4(value: str, draws: _KeyedRandom) -> str:
    ranges_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    octet_ranges = (
        range(256) if draws.extra_length else ranges_by_length[len(octet)]
        for octet in value.split(".")
    )
    return ".".join(str(draws.pick(octet_range)) for octet_range in octet_ranges)


def _generate_ipv6(value: str, draws: _KeyedRandom) -> str:
    lengths = (
        4 if group and draws.extra_length else len(group) for group in value.split(":")
    )
    groups = (
        f"{draws.pick(range(16 ** (length - 1), 16**length)):x}" if length else ""
        for length in lengths
    )
    return ipaddress.IPv6Address(":".join(groups)).compressed


def _generate_phone_number(value: str, draws: _KeyedRandom) -> str:
    prefix_len = (
        1
        if value.startswith(_ONE_DIGIT_COUNTRY_CODES)
        else 2 if value.startswith(_TWO_DIGIT_COUNTRY_CODES) else 3
    )
    national_number = list(draws.digits(len(value) - prefix_len))
    if not draws.extra_length:
        # Area codes and exchanges don't begin with 0 or 1.
        national_number[0], national_number[3] = draws.pick("23456789"), draws.pick(
            "23456789"
        )
    return value[:prefix_len] + "".join(national_number)


def _generate_given_name(value: str, draws: _KeyedRandom) -> str:
    gender, name = value.split(" ")
    suffix = names.GIVEN_NAME_ENDINGS.get((_detect_script(name), gender))
    if not suffix:
        return draws.stem(name)
    consonants, vowels = names.LETTERS_BY_SCRIPT[_detect_script(name)]
    n_syllables = max(2, len(name) // 2 - 1) + draws.extra_length
    syllables = (
        draws.pick(consonants) + draws.pick(vowels) for _ in range(n_syllables)
    )
    return ("".join(syllables) + draws.pick(consonants) + suffix).capitalize()


def _generate_family_name(value: str, draws: _KeyedRandom) -> str:
    suffix = next(
        (suffix for suffix in names.FAMILY_NAME_ENDINGS if value[2:].endswith(suffix)),
        "",
    )
    return draws.stem(value.removesuffix(suffix)) + suffix


def _generate_korean_name(value: str, draws: _KeyedRandom) -> str:
    neutral = names.KOREAN_SYLLABLES[names.UNKNOWN]
    last_choices = next(
        (
            syllables
            for syllables in names.KOREAN_SYLLABLES.values()
            if value[-1] in syllables
        ),
        neutral,
    )
    middle = "".join(draws.pick(neutral) for _ in range(1 + draws.extra_length))
    return draws.pick(names.KOREAN_FAMILY_NAMES) + middle + draws.pick(last_choices)


_GENERATORS = {
    entities.EMAIL: _generate_email,
    entities.IBAN: _generate_iban,
    entities.CARD: _generate_card_number,
    entities.SSN: _generate_ssn,
    entities.IPV4: _generate_ipv4,
    entities.IPV6: _generate_ipv6,
    entities.PHONE: _generate_phone_number,
    entities.GIVEN_NAME: _generate_given_name,
    entities.FAMILY_NAME: _generate_family_name,
    entities.KOREAN_NAME: _generate_korean_name,
}


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for an entity.

    For a known given name, the first attempts sample from known names of the same gender.
    """
    draws = _KeyedRandom(
        key, f"{attempt}:{kind}:{value}", attempt // RELAX_FORMAT_FROM_ATTEMPT
    )
    name_group = (
        names.GIVEN_NAME_GROUPS.get(value.partition(" ")[2])
        if kind == entities.GIVEN_NAME
        else None
    )
    if name_group and attempt < RELAX_FORMAT_FROM_ATTEMPT // 8:
        return draws.pick(names.GIVEN_NAMES[name_group])
    return _GENERATORS[kind](value, draws)


def match_mention_format(kind: str, replacement: str, mention: str) -> str:
    """Format a surrogate to match the separators and case of `mention`."""
    if kind in (entities.IBAN, entities.CARD, entities.SSN, entities.PHONE):
        # Fill from the right, since a mention may omit the country code.
        replacement_chars = list(replacement)
        return "".join(
            [
                replacement_chars.pop() if char.isalnum() else char
                for char in mention[::-1]
            ][::-1]
        )
    if mention.isupper():
        return replacement.upper()
    if kind == entities.EMAIL and len(mention) == len(replacement):
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(mention, replacement)
        )
    return replacement
