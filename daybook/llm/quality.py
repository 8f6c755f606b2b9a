"""Quality filtering with weak supervision, using only Spark's built-in functions.

Each rule votes a document good or bad, or abstains. Expectation-maximisation estimates each rule's
accuracy on good and on bad documents without any labels (Dawid and Skene, 1979). Documents are then
classified by their posterior probability of being good, so a single unreliable rule cannot reject
one. Fitting needs only the document count for each vote pattern.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from daybook.session import checkpoint_to_shared_dir

GOOD, ABSTAIN, BAD = 1, 0, -1
REPEAT_WINDOW = 8
# Limits the vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12
# Smoothing prior: each rule's assumed accuracy, and its weight as a per-class document pseudo-count.
_PRIOR_ACCURACY, _PRIOR_DOCUMENTS = 0.8, 5
_MAX_EM_ITERATIONS = 200

# Matches a word's suffix from the first character that is not a lowercase or caseless letter or a mark.
# Character counts scan only these tails, which contain every counted character in a fraction of the text.
_WORD_TAIL_PATTERN = r"[^a-z\s\p{Ll}\p{Lo}\p{M}]\S*"
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": "!",
    "n_non_letters": r"[^\x20\x09-\x0D\p{L}\p{M}]",
    "n_sentence_ends": r"[.?](?!\S)|[。？]",
}


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the signals. ``bad`` takes precedence; if neither holds, the rule abstains."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", bad="n_symbols > 0.2 * n_words", good="n_symbols < 0.05 * n_words"),
    Rule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    Rule(
        "exclamations",
        bad="n_exclamations > 0.2 * n_words",
        good="n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "letters",
        bad="n_non_letters > 0.25 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "bare_words",
        bad="n_bare_words < 0.55 * n_words",
        good="n_bare_words > 0.7 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_words > 100 * n_sentence_ends + 60",
        good="n_words < 40 * n_sentence_ends",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
        good="word_chars < 8 * n_words",
    ),
    Rule(
        "stutter", bad="n_stutters > 0.2 * n_words", good="n_stutters < 0.05 * n_words"
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "repeated_passages",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad ones, excluding abstentions."""

    good_share: float
    accuracies: Sequence[tuple[float, float]]

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good to bad) of each possible vote, per rule."""
        return [
            {
                GOOD: math.log(good_acc / (1 - bad_acc)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_acc) / bad_acc),
            }
            for good_acc, bad_acc in self.accuracies
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        terms = (
            when(votes[i] == GOOD, log_ratios[GOOD])
            .when(votes[i] == BAD, log_ratios[BAD])
            .otherwise(0.0)
            for i, log_ratios in enumerate(self.evidence())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    keep_text: bool = False,
) -> DataFrame:
    """Add the ``with_quality_signals`` columns, ``votes``, ``good_probability``, ``base_failed`` and ``kept``.

    Documents that are too short or too repetitive are flagged ``base_failed`` and never kept; the rest
    are kept if ``good_probability`` is at least ``min_probability``. The label model is fitted on all
    rows. The signals are checkpointed for fitting, so ``text`` is dropped unless ``keep_text`` is set.

    Null or empty text has no words and fails; long texts are not truncated. Duplicate rows and rows
    with a null id are each counted and scored. Empty input returns an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules")
    signals_df = with_quality_signals(docs)
    signals_df = checkpoint_to_shared_dir(
        signals_df if keep_text else signals_df.drop("text")
    )
    votes_df = signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    n_words = col("n_words")
    return votes_df.withColumns(
        {
            "good_probability": model.probability(col("votes")),
            "base_failed": (n_words < min_words)
            | (100 * col("n_repeat_words") > max_repeat_percent * n_words),
        }
    ).withColumn(
        "kept", ~col("base_failed") & (col("good_probability") >= min_probability)
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count for each vote pattern.

    A document is initialised as good if no rule votes it bad. Rules are assumed to be no worse
    than chance, which prevents label switching.
    """
    patterns = sorted(pattern_counts.items())
    posteriors = [float(BAD not in votes) for votes, _ in patterns]
    for _ in range(_MAX_EM_ITERATIONS):
        good_weights = [
            (votes, count * p_good)
            for (votes, count), p_good in zip(patterns, posteriors)
        ]
        bad_weights = [
            (votes, count * (1 - p_good))
            for (votes, count), p_good in zip(patterns, posteriors)
        ]
        good_accs = [
            _estimate_rule_accuracy(good_weights, i, GOOD) for i in range(n_rules)
        ]
        bad_accs = [
            max(_estimate_rule_accuracy(bad_weights, i, BAD), 1 - good_accs[i])
            for i in range(n_rules)
        ]
        good_share = (sum(weight for _, weight in good_weights) + 1) / (
            sum(pattern_counts.values()) + 2
        )
        model = LabelModel(good_share, list(zip(good_accs, bad_accs)))

        evidence = model.evidence()
        log_odds = (
            model.prior_log_odds() + sum(map(dict.get, evidence, votes))
            for votes, _ in patterns
        )
        prev_posteriors, posteriors = posteriors, [
            1 / (1 + math.exp(-value)) for value in log_odds
        ]
        if all(abs(old - new) < 1e-6 for old, new in zip(prev_posteriors, posteriors)):
            break
    return model


def _estimate_rule_accuracy(
    pattern_weights: Sequence[tuple[tuple[int, ...], float]],
    rule_index: int,
    label: int,
) -> float:
    correct_weight = sum(
        weight for votes, weight in pattern_weights if votes[rule_index] == label
    )
    total_weight = sum(
        weight for votes, weight in pattern_weights if votes[rule_index] != ABSTAIN
    )
    return (correct_weight + _PRIOR_ACCURACY * _PRIOR_DOCUMENTS) / (
        total_weight + _PRIOR_DOCUMENTS
    )


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules.

    ``word_chars`` counts code points in words, ``n_bare_words`` the purely alphabetic words, and
    ``n_stutters`` the words equal to the previous word. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    windows that occur more than once in the text.
    """
    text = text_or_empty()

    def compute_signals(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        tails = parts["tails"]
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_bare_words": size(words)
            - regexp_count(tails, lit(_SIGNAL_PATTERNS["n_non_letters"] + r"\S*")),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: regexp_count(tails, lit(pattern))
                for name, pattern in _SIGNAL_PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        array_join(regexp_extract_all(text, lit(_WORD_TAIL_PATTERN), 0), " ").alias(
            "tails"
        ),
    )
    return with_struct_fields(docs, evaluate_once(parts, compute_signals))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, prefiltering on a hash of sampled words before comparing in full."""

    def pack_hash_and_start(start: Column) -> Column:
        sampled_words = (
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW, 3)),
        )
        return shiftleft(xxhash64(*sampled_words), 32).bitwiseOR(start)

    def extract_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    all_starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = _find_duplicate_entries(
        transform(all_starts, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    repeated = _find_duplicate_entries(
        transform(candidates, extract_window), lambda x: x["window"]
    )
    return when(
        size(words) > REPEAT_WINDOW,
        evaluate_once(sort_array(repeated["start"]), count_covered),
    ).otherwise(0)


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return evaluate_once(sort_array(entries), filter_duplicates)
