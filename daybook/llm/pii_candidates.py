"""Generate candidate PII spans and extract format and context features for each.

The patterns use possessive quantifiers and never restart inside a run they have already tried, so
they run in linear time and constant stack space, regardless of text or run length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    conv,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from daybook.llm.columns import evaluate_once, prefix_scan

CONTEXT_CHARS = 32

# Each kind of PII, and the context keywords that typically precede it.
KIND_KEYWORDS = {
    "email": "mail|write|contact|reach",
    "ip": r"\bip|host|address|client|server",
    "card": r"card|visa|amex|\bpay",
    "phone": r"phone|\btel|\bcall|mobile|\bcell|\bfax",
    "ssn": r"\bssn|social security|taxpayer",
    "iban": r"\biban|account|bank|transfer",
    "secret": r"passw|\bpwd|secret|token|key\b|bearer",
}
KINDS = tuple(KIND_KEYWORDS)
# Context keywords that typically precede a number or code that is not PII.
_NON_PII_KEYWORDS = r"\b(?:order|invoice|serial|part|ticket|isbn|version|build|commit|checksum|sha\w*|md5|total|timestamp)\b"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    ``hint`` is a cheap prefilter regex that every match satisfies, so texts that fail it are skipped.
    If ``is_certain`` is set, well-formed matches are treated as PII regardless of the model score.
    """

    kind: str
    pattern: str
    hint: str
    well_formed: Callable[[Column], Column]
    is_certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        number = digit.cast("int")
        return (
            when(index % 2 == 0, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return when(
        length(_extract_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_mod97) == 1
    )


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
        is_certain=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ipv4,
        is_certain=True,
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card, is_certain=True
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda value: length(_extract_digits(value)).between(9, 15),
        is_certain=True,
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
        r"| at [\w-]++(?: dot [\w-]++)++)",
        r"at[\])]| dot ",
        _make_regex_validator(r"\W[A-Za-z]{2,6}$"),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){1,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        ":",
        _make_regex_validator(r"^(?=.*[0-9])(?:.*::|(?:\w+:){7})"),
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9A-Za-z])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9A-Za-z])",
        "[0-9]",
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?!\w)",
        "[0-9]",
        _make_regex_validator(r"^\+|\)|[.-][0-9]{3}[.-]"),
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        "[0-9]",
        _make_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        "[0-9]",
        _is_iban,
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        "[0-9]|AKIA",
        _make_regex_validator(r"^(?:AKIA[A-Z0-9]{16}$|gh[pos]_|sk[_-]|xox[bp]-)"),
    ),
    CandidateGenerator(
        "secret",
        r"""(?=[^\s"'=])(?<=\w ?[=:] ?["']?)[^\s"']{6,}+""",
        "[=:]",
        _make_regex_validator(r"^(?=\D*+[0-9])(?=\P{L}*+\p{L})"),
    ),
)

# Character classes counted per candidate: any character, digits, letters, uppercase letters and separators.
_CHAR_CLASS_PATTERNS = (".", "[0-9]", "[A-Za-z]", "[A-Z]", "[ ().:-]")
_MAX_CHAR_COUNT = 48
FEATURE_COUNT = len(GENERATORS) + len(_CHAR_CLASS_PATTERNS) + 5


def find_candidate_spans(text: Column) -> Column:
    """Return the candidates from all generators as ``start``, ``kind``, ``end``, ``is_certain``, ``features``.

    Spans may overlap. Offsets are in code points, with ``end`` exclusive; ``kind`` is an index into ``KINDS``.
    """
    hints = list(dict.fromkeys(generator.hint for generator in GENERATORS))

    def run_generators(hint_matches: Column) -> Column:
        matches = (
            when(
                hint_matches[hints.index(generator.hint)],
                _find_matches(text, generator),
            )
            for generator in GENERATORS
        )
        return flatten(array_compact(array(*matches)))

    return transform(
        evaluate_once(array(*(text.rlike(hint) for hint in hints)), run_generators),
        _featurize_match,
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches. Spark doesn't expose match offsets, so sum the match and gap lengths instead."""

    def build_matches(values: Column, gaps: Column, ends: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            left_context = lower(right(gaps[index], lit(CONTEXT_CHARS)))
            return struct(
                lit(GENERATORS.index(generator)).alias("generator"),
                value.alias("value"),
                ends[index].alias("end"),
                left_context.alias("before"),
                left(gaps[index + 1], lit(2)).alias("after"),
                generator.well_formed(value).alias("well_formed"),
                left_context.rlike(KIND_KEYWORDS[generator.kind]).alias("announced"),
            )

        return transform(values, build_match)

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return evaluate_once(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda ends: build_matches(values, gaps, ends),
        )

    def locate_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            evaluate_once(
                split(text, generator.pattern),
                lambda gaps: locate_matches(values, gaps),
            ),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(generator.pattern), 0), locate_if_nonempty
    )


def _featurize_match(proposal: Column) -> Column:
    generator_index = proposal["generator"]
    value = proposal["value"]
    left_context = proposal["before"]
    features = (
        *(generator_index == index for index in range(len(GENERATORS))),
        *(
            least(regexp_count(value, lit(pattern)), lit(_MAX_CHAR_COUNT))
            for pattern in _CHAR_CLASS_PATTERNS
        ),
        proposal["well_formed"],
        proposal["announced"],
        left_context.rlike(_NON_PII_KEYWORDS),
        left_context.rlike("""[=:] ?["']?$"""),
        left_context.rlike("[0-9][.,/-]$") | proposal["after"].rlike("[.,/-][0-9]"),
    )
    return struct(
        (proposal["end"] - length(value)).alias("start"),
        lit([KINDS.index(generator.kind) for generator in GENERATORS])[
            generator_index
        ].alias("kind"),
        proposal["end"].alias("end"),
        (
            lit([generator.is_certain for generator in GENERATORS])[generator_index]
            & proposal["well_formed"]
        ).alias("is_certain"),
        array(*(feature.cast("int") for feature in features)).alias("features"),
    )
