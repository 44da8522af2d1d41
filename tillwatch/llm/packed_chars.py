"""SQL builders that pack characters into longs, to slice and compare short substrings with a few bitwise operations.

A character's code is the top byte of its CRC-32, XORed with that of a space so that padding is zero. The low and high
nibbles of the codes are stored in two planes. A plane is an array of longs, with the first character in the least
significant bits.
"""

from zlib import crc32

WORD_CHARS = 16

_BYTE_ONES = 0x0101010101010101
_LOW_NIBBLE_MASK = 0x0F * _BYTE_ONES
_PACKED_SPACES = int.from_bytes(
    bytes([crc32(" ".encode("utf-32-be")) >> 24]) * 8, signed=True
)
# Maximum number of characters a bigram can be shifted by edits and still match.
_MAX_SHIFT = 3


def code_columns(chars: str, num_words: int) -> list[str]:
    """Build two SQL columns per word of UTF-32 `chars`, holding the character codes at even and odd positions."""

    def pack_codes_sql(word: int, parity: int) -> str:
        chunk = f"substr({chars}, {4 * WORD_CHARS * word + 1}, {4 * WORD_CHARS})"
        checksums = (
            f"crc32(substr({chunk}, {4 * position + 1}, 4))"
            for position in range(parity, WORD_CHARS, 2)
        )
        return " | ".join(
            f"shiftleft(shiftright({checksum}, 24), {8 * byte})"
            for byte, checksum in enumerate(checksums)
        )

    return [
        f"({pack_codes_sql(word, parity)}) ^ {_PACKED_SPACES}L AS codes_{word}_{parity}"
        for word in range(num_words)
        for parity in range(2)
    ]


def nibble_plane_sql(nibble: int, num_words: int) -> str:
    """Build SQL that packs the low (0) or high (1) `nibble` of each code from `code_columns` into a plane."""

    def nibbles_sql(word: int, parity: int) -> str:
        return f"shiftrightunsigned(codes_{word}_{parity}, {4 * nibble}) & {_LOW_NIBBLE_MASK}L"

    packed = (
        f"coalesce(({nibbles_sql(word, 0)}) | shiftleft({nibbles_sql(word, 1)}, 4), 0L)"
        for word in range(num_words)
    )
    return f"array({', '.join(packed)})"


def window(plane: str, position: str) -> str:
    """Build SQL that reads one word from `plane`, starting at any 0-based character `position`."""
    index = f"shiftright({position}, 4)"
    shift = f"shiftleft({position}, 2)"
    head = f"get({plane}, {index})"
    tail = f"get({plane}, {index} + 1)"
    return f"(shiftrightunsigned({head}, {shift}) | shiftleft(shiftleft({tail}, 1), ~{shift}))"


def spaced_seed_mask(seed: str) -> int:
    """Return the bitmask that selects the window positions marked `x` in a spaced seed."""
    return sum(0xF << 4 * position for position, char in enumerate(seed) if char == "x")


def missing_bigram_count_sql(word: str, missing_from: str | None = None) -> str:
    """Build SQL that counts how many of a word's eight non-overlapping bigrams are not padding.

    If `missing_from` is given, bigrams found at or near the same position in that word are excluded.
    """
    differences = [word]
    if missing_from:
        shifts = [
            (shift_fn, 4 * chars)
            for shift_fn in ("shiftleft", "shiftrightunsigned")
            for chars in range(1, _MAX_SHIFT + 1)
        ]
        shifted_words = [
            missing_from,
            *(f"{shift_fn}({missing_from}, {bits})" for shift_fn, bits in shifts),
        ]
        differences += [f"({word} ^ {other})" for other in shifted_words]
    # The addition carries into the fifth bit of every non-zero byte.
    carries = (
        f"((({diff} | shiftrightunsigned({diff}, 4)) & {_LOW_NIBBLE_MASK}L) + {_LOW_NIBBLE_MASK}L)"
        for diff in differences
    )
    return f"bit_count({' & '.join(carries)} & {0x10 * _BYTE_ONES}L)"
