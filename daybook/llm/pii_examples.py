"""Synthetic annotated sentences for training the span model when no labelled corpus is available.

Every value is randomly generated from a format template, so none is real personal data. PII values and
hard negatives are surrounded by filler words, with and without preceding context keywords.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

# In a value format, each placeholder is replaced by one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": "234578",
    "?": string.ascii_lowercase,
    "!": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "serial ",
    "part number ",
    "ticket ",
    "total: ",
    "timestamp=",
)
_SECRET_PREFIXES = (
    "password=",
    "password: ",
    'token = "',
    "api_key='",
    "secret: ",
    "PWD=",
)

# Each entry is (kind, prefixes, value formats). A kind of None marks non-PII examples.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("", "write to "),
        (
            "?????[at]??????[dot]com",
            "??.????? (at) ?????.org",
            "?????? at ????? dot net",
        ),
    ),
    (
        "ip",
        ("", "client "),
        ("2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%", "fe80::%%%%:%%%%", "2001:db8::%%%"),
    ),
    (
        "card",
        ("", "card ", "2024 ", "0042 "),
        ("4##############", "5### #### #### ###", "4###.####.####.###"),
    ),
    ("card", ("", "amex ", "7 "), ("37## ###### ####", "^###-####-####-###")),
    (
        "phone",
        ("", "call ", "10.0.0.7 "),
        ("(^##) 555-####", "^##-555-####", "^##.555.####", "+1 (^##) 555-####"),
    ),
    ("phone", ("phone: ", "tel. ", "mobile "), ("^##555####", "^## 555 ####")),
    ("ssn", ("", "SSN "), ("^##-^#-^###",)),
    ("ssn", ("SSN: ", "social security number "), ("^##^#^###", "^## ^# ^###")),
    (
        "iban",
        ("", "IBAN ", "transfer to "),
        ("DE00 #### #### #### #### ##", "GB00TEST##############"),
    ),
    (
        "secret",
        ("", "key ", "use "),
        ("AKIA" + "!" * 16, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
    ),
    (
        "secret",
        (*_SECRET_PREFIXES, "Bearer "),
        ("#a" + "%" * 38, "#a" + "%" * 16, "#A" + "!" * 38, "#?" + "*" * 22),
    ),
    ("secret", _SECRET_PREFIXES, ("??????##", "?#********", "!???#???")),
    (
        None,
        ("", *_NON_PII_PREFIXES),
        ("^########", "1#########", "^###############", "^###########", "^## ### ####"),
    ),
    (None, _NON_PII_PREFIXES, ("^##-###-####", "^##-^#-^###", "AB## #### #### ####")),
    (
        None,
        ("", "on ", "from "),
        (
            "20##-0^-1#",
            "1#:^#:0#",
            "19##",
            "##",
            "19##-20##",
            "### ###",
            "0.^#########",
        ),
    ),
    (
        None,
        ("", "version ", "ISBN "),
        ("#.#.^###.###", "##.#.#", "978-#-###-#####-#", "%%:%%:%%:%%:%%:%%"),
    ),
    (
        None,
        ("", "commit ", "sha256: ", "checksum="),
        ("%" * 40, "%" * 32, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    ),
    (
        None,
        ("", "file: ", "name=", "see: ", "mode = "),
        ("?" * 8, "???????-20##-?????", "????_?????_v#_???", "???###"),
    ),
    (
        None,
        ("password: ", "the key: ", "token = "),
        ("????????", "??????", "???????????"),
    ),
)
_SUFFIXES = ("", ".", ", ", " ", " ", " ", "\n")


def generate_annotated_examples(
    examples_per_template: int = 120, seed: int = 0
) -> Iterator[dict]:
    """Yield rows with a ``text`` and its PII ``spans``, each with a ``kind``, ``start`` and ``end``."""
    rng = Random(seed)

    def fill_placeholders(value_format: str) -> str:
        return "".join(
            rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in value_format
        )

    def generate_filler() -> str:
        return "".join(
            fill_placeholders("?" * rng.randint(2, 8)) + " "
            for _ in range(rng.randint(0, 3))
        )

    for kind, prefixes, value_formats in _EXAMPLE_TEMPLATES:
        for _ in range(examples_per_template):
            prefix = generate_filler() + rng.choice(prefixes)
            value = _with_check_digits(
                kind, fill_placeholders(rng.choice(value_formats))
            )
            if prefix.endswith(("'", '"')):
                suffix = prefix[-1] + " "
            elif kind in ("card", "phone") and rng.random() < 0.5:
                suffix = fill_placeholders(rng.choice((" ^#.##.##.## ", " ^####### ")))
            else:
                suffix = " " if kind == "secret" else rng.choice(_SUFFIXES)
            text = (
                prefix
                + value
                + suffix
                + (generate_filler() if suffix[-1:].isspace() else "")
            )
            spans = (
                [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
                if kind
                else []
            )
            yield {"text": text, "spans": spans}


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        return value + str(
            -(
                sum(digits[1::2])
                + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
            )
            % 10
        )
    if kind == "iban":
        number = int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    return value
