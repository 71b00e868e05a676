"""Statistical tests of whether a string is uniformly random over its encoding's alphabet."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase, digits

_BASE62 = ascii_uppercase + ascii_lowercase + digits

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}


def infer_encoding(token: str) -> str:
    """Return the smallest encoding that covers `token`. Letter-only tokens count as mixed case."""
    characters = set(token) if not token.isalpha() else set(token + "aA")
    return next(
        name for name, alphabet in ENCODINGS.items() if characters.issubset(alphabet)
    )


def randomness_p_value(token: str) -> float:
    """Return the Simes-combined p-value for the null hypothesis that `token` is random."""
    alphabet = ENCODINGS[infer_encoding(token)]
    values = [alphabet.index(character) for character in token]
    p_values = [
        symbol_uniformity_test(values, len(alphabet)),
        class_uniformity_test(token, alphabet),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values, len(alphabet)),
    ]
    return min(
        p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), start=1)
    )


def symbol_uniformity_test(values: Sequence[int], alphabet_size: int) -> float:
    """Run a chi-squared test on symbol counts, scaled to the exact variance as most are zero."""
    n = len(values)
    statistic = (
        alphabet_size / n * sum(count**2 for count in Counter(values).values()) - n
    )
    scale = n / (n - 1)
    return _chi_squared_p_value(statistic * scale, (alphabet_size - 1) * scale)


def class_uniformity_test(token: str, alphabet: str) -> float:
    """Run a chi-squared test on character class counts to detect natural-language words.

    The classes are vowels, uppercase consonants, lowercase consonants and all other characters.
    """
    observed = Counter(map(_character_class, token))
    class_sizes = Counter(map(_character_class, alphabet))
    expected = {
        name: len(token) * size / len(alphabet) for name, size in class_sizes.items()
    }
    statistic = sum(
        (observed[name] - count) ** 2 / count for name, count in expected.items()
    )
    return _chi_squared_p_value(statistic, len(expected) - 1)


def runs_test(values: Sequence[int], alphabet_size: int) -> float:
    """Test whether consecutive values switch between the alphabet's halves with probability 0.5."""
    transitions = (
        sum(1 for _ in groupby(2 * value < alphabet_size for value in values)) - 1
    )
    trials = len(values) - 1
    return _two_sided_p_value(
        max(abs(2 * transitions - trials) - 1, 0) / math.sqrt(trials)
    )


def serial_correlation_test(values: Sequence[int], alphabet_size: int) -> float:
    """Test for lag-1 autocorrelation."""
    centred = [value - (alphabet_size - 1) / 2 for value in values]
    correlation = sum(a * b for a, b in pairwise(centred)) / sum(a * a for a in centred)
    return _two_sided_p_value(correlation * len(values) / math.sqrt(len(values) - 1))


def _character_class(character: str) -> str:
    if character in "aeiouAEIOU":
        return "vowel"
    return (
        "upper" if character.isupper() else "lower" if character.islower() else "other"
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_p_value(statistic: float, dof: float) -> float:
    """Return the upper-tail p-value using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    z = ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2
