"""Synthetic findings for bootstrapping a detector when no reviewed findings are available.

The secrets are random strings in widely published credential formats; none is real.
"""

import string
from random import Random
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meteoseries.llm.secret_detector import FINDINGS_SCHEMA

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits

# Credential formats as (prefix, alphabet, min length, max length). Lengths exclude the prefix.
_SECRET_FORMATS = (
    ("", _LETTERS_AND_DIGITS, 16, 48),
    ("", _LETTERS_AND_DIGITS + "+/", 24, 88),
    ("", _LETTERS_AND_DIGITS + "-_", 20, 64),
    ("", string.ascii_lowercase + string.digits, 24, 40),
    ("", string.digits + "abcdef", 32, 64),
    ("", string.digits + "ABCDEF", 32, 64),
    ("AIza", _LETTERS_AND_DIGITS + "-_", 35, 35),
    ("ASIA", string.ascii_uppercase + string.digits, 16, 16),
    ("eyJ", _LETTERS_AND_DIGITS + "-_.", 60, 120),
    ("ghp_", _LETTERS_AND_DIGITS, 36, 36),
    ("glpat-", _LETTERS_AND_DIGITS + "-_", 20, 20),
    ("sk_live_", _LETTERS_AND_DIGITS, 24, 32),
    ("xoxb-", _LETTERS_AND_DIGITS + "-", 40, 50),
)
# Common words from source code and documentation, used to generate identifiers and surrounding text.
_WORDS = (
    "account adapter and archive backup buffer build cache client config connection content default document "
    "download element event example factory file for format from get handler image index internal item library "
    "list load manager message model network number object of output package parser product query reader release "
    "report request response sample server service session set static stream string table test the to update user "
    "value version view window with worker"
).split()
# The (prefix, suffix) pairs that immediately surround a value.
_SECRET_CONTEXTS = (
    ("Bearer ", "\n"),
    ("key: ", "\n"),
    ('auth = "', '"'),
    ("--credential ", " "),
    ("signed with ", " "),
)
_BENIGN_CONTEXTS = (
    ("import ", "\n"),
    ("version ", " "),
    ('name = "', '"'),
    ("order ", " "),
    ("@", " "),
    ("id: ", "\n"),
)
_NEUTRAL_CONTEXTS = (
    ("", " "),
    ("", " "),
    ("\n", "\n"),
    ('"', '"'),
    ("(", ")"),
    ("", ", "),
)
_ASSIGNMENT_CONTEXTS = (
    (' = "', '"'),
    ("='", "' "),
    ('": "', '", '),
    (": ", "\n"),
    (": ", " "),
    ("=", " "),
    (' "', '" '),
)
_LEET_SUBSTITUTIONS = dict(zip("aeiost", ("4@", "3", "1!", "0", "5$", "7")))
# Fraction of findings that are passwords, or short benign values that appear in similar contexts.
_SHORT_VALUE_FRACTION = 0.4


def generate_synthetic_findings(
    spark: SparkSession, per_label: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate `per_label` secrets and `per_label` benign values, such as identifiers, paths, versions and numbers."""
    rng, rows = Random(seed), []
    for is_secret in (True, False):
        for _ in range(per_label):
            if rng.random() < _SHORT_VALUE_FRACTION:
                prefix, suffix = _generate_assignment_context(rng, is_secret)
                value = (
                    _generate_password(rng)
                    if is_secret
                    else _generate_config_value(rng)
                )
            else:
                prefix, suffix = rng.choice(
                    (_SECRET_CONTEXTS if is_secret else _BENIGN_CONTEXTS)
                    + 2 * _NEUTRAL_CONTEXTS
                )
                value = (
                    _generate_secret(rng) if is_secret else _generate_benign_value(rng)
                )
            before = f"{_generate_prose(rng)} {prefix}".lstrip(" ")
            after = suffix + _generate_prose(rng)
            rows.append(
                {
                    "before": before,
                    "value": value,
                    "after": after.rstrip(" "),
                    "is_secret": is_secret,
                }
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows), FINDINGS_SCHEMA)


def _generate_secret(rng: Random) -> str:
    prefix, alphabet, min_length, max_length = rng.choice(_SECRET_FORMATS)
    return prefix + "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length))
    )


def _generate_assignment_context(rng: Random, is_secret: bool) -> tuple[str, str]:
    if is_secret and rng.random() < 0.3:
        return (
            f"{rng.choice(('postgres', 'mysql', 'redis', 'amqp', 'https', 'ftp'))}://{_generate_word(rng)}:",
            "@",
        )
    key_names = (
        ("password", "passwd", "pwd", "DB_PASS", "secret")
        if is_secret and rng.random() < 0.7
        else ()
    )
    prefix, suffix = rng.choice(_ASSIGNMENT_CONTEXTS)
    return (
        rng.choice(key_names or (_generate_word(rng), _generate_word(rng).capitalize()))
        + prefix,
        suffix,
    )


def _generate_password(rng: Random) -> str:
    """Generate a password from random characters, or from words with leetspeak substitutions."""
    length, alphabet = rng.randint(8, 18), _LETTERS_AND_DIGITS + rng.choice(
        ("", "!#$%&*?^~")
    )
    if rng.random() < 0.7:
        return "".join(rng.choices(alphabet, k=length))
    letters = "".join(_generate_word(rng).capitalize() for _ in range(8))[: length - 2]
    leet_chars = (
        rng.choice(_LEET_SUBSTITUTIONS.get(char, char)) if rng.random() < 0.7 else char
        for char in letters
    )
    return "".join([*leet_chars, *rng.choices(alphabet, k=2)])


def _generate_config_value(rng: Random) -> str:
    """Generate a short benign value typical of string literals and assignments."""
    word1, word2, word3 = (_generate_word(rng) for _ in range(3))
    numbers = [str(rng.randint(0, 10 ** rng.randint(1, 4))) for _ in range(4)]
    pseudoword = "".join(
        rng.choice("bcdfghjklmnpqrstvwxyz") + rng.choice("aeiouyé") for _ in range(5)
    )
    variants = (
        rng.choice((str.lower, str.capitalize, str.upper))(word1 + word2)
        + rng.choice(("", "", *"!?:).,")),
        rng.choice((pseudoword, pseudoword.capitalize(), "é" * rng.randint(8, 30))),
        word1 + rng.choice(("_", "-", ".", "/")) + word2,
        rng.choice((word1, word1.capitalize())) + word2.capitalize(),
        f"{word1}{rng.choice(('.', '_', ''))}{pseudoword[:6]}{rng.choice(('', numbers[0]))}@{word3}.example",
        rng.choice(("", "", "+")) + rng.choice((".", "-", ":", ",", "")).join(numbers),
        f"{rng.choice((word1, word1.capitalize(), word1[:3].upper()))}-{numbers[0][0]}.{numbers[1][0]}",
        rng.choice(
            (
                f"{word1}({word2})",
                f"{word1}.{word2}()",
                f"{word1}[{numbers[0]}]",
                f"${{{word1}_{word2}}}".upper(),
            )
        ),
    )
    return rng.choice(variants)


def _generate_word(rng: Random) -> str:
    """Return a vocabulary word or a splice of two, so that the network can't memorise the word list."""
    word1, word2 = rng.choices(_WORDS, k=2)
    return (
        word1
        if rng.random() < 0.5
        else word1[: rng.randint(1, 4)] + word2[rng.randint(0, 2) :]
    )


def _generate_prose(rng: Random) -> str:
    text = " ".join(
        _generate_word(rng) + rng.choice(("", "", "", ",", ".", "é"))
        for _ in range(rng.randint(0, 5))
    )
    return rng.choice((text, text, text, text.capitalize(), text.upper()))


def _generate_benign_value(rng: Random) -> str:
    words = [_generate_word(rng) for _ in range(rng.randint(3, 5))]
    number = str(rng.randint(0, 10 ** rng.randint(1, 4)))
    iso_date = (
        f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    )
    variants = (
        words[0] + "".join(map(str.capitalize, words[1:])) + rng.choice(("", number)),
        "".join(map(str.capitalize, words)) + rng.choice(("", number)),
        rng.choice("_-.").join(rng.sample([*words, number], len(words) + 1)),
        rng.choice(("/", "//", ""))
        + "/".join([*words, number])
        + rng.choice(("", ".html", ".txt")),
        f"{words[0]}{number}.{words[1]}.{rng.choice(('com', 'org', 'net'))}",
        "".join(words) + rng.choice((".", "", "_")) + number,
        f"{words[0]}-{words[1]}-{'.'.join(number)}.tar.gz",
        rng.choice(
            (f"{words[0]}_{iso_date}.csv", f"{iso_date}T{rng.randint(10, 23)}-00-00")
        ),
        f"{words[0]}_{words[1]}={number}",
        str(UUID(int=rng.getrandbits(128), version=4)),
    )
    value = rng.choice(variants)
    return value.upper() if rng.random() < 0.15 else value
