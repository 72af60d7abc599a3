"""Text quality filtering with weak supervision, using only DataFrame operations.

Heuristic rules (labeling functions) vote good or bad on each text, or abstain. No rule has a veto.
Expectation-maximization (EM) estimates each rule's behavior on good and bad texts from rule agreement across the
corpus (Dawid and Skene, 1979), and a text is kept if it is more likely good than bad. No labeled data is required.

Words are split on ASCII whitespace, and lines on LF.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, tanh, when

from ledgermill.llm.corpus import sanitize_text
from ledgermill.llm.stages import stored

GOOD, ABSTAIN, BAD = VOTES = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Counts per vote pattern are collected to the driver, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
# Priors, as pseudo-counts: most texts are good, and rules are mostly correct.
PRIOR_TEXTS = {GOOD: 8.0, BAD: 2.0}
PRIOR_VOTES = {
    GOOD: {GOOD: 5.0, ABSTAIN: 4.8, BAD: 0.2},
    BAD: {GOOD: 2.0, ABSTAIN: 4.0, BAD: 4.0},
}


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL predicates on `compute_text_signals` columns. `bad` takes precedence."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        vote_expr = (
            when(col("n_words") == 0, ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
        )
        return vote_expr.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("odd_words", "n_odd_words > 0.3 * n_words", "n_odd_words < 0.1 * n_words"),
    Rule("capitals", "n_capital_words > 0.3 * n_words"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words"),
    Rule(
        "variety",
        "n_distinct_words < 3 * sqrt(n_words) AND n_words >= 30",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "line_ends",
        "n_ended_lines < 0.3 * n_lines AND n_lines >= 3",
        "n_ended_lines > 0.7 * n_lines",
    ),
)

_CLOSING_PUNCTUATION = r'[.,;:!?")…»”。！？]'
_PLAIN_WORD = rf"^\p{{P}}?\p{{L}}[\p{{L}}\p{{M}}\x27’-]*+[.,]?{_CLOSING_PUNCTUATION}?$"
# Each projection adds arrays that later ones reference more than once, so Spark computes each array once per text.
_ARRAY_EXPRS = (
    {
        "words": r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
    },
    {
        "windows": "sort_array(transform(slice(words, 3, size(words)),"
        " (third, start) -> struct(concat_ws(' ', words[start], words[start + 1], third) AS phrase, start)))"
    },
    {
        "repeats": "filter(windows, (window, place) -> window.phrase = get(windows, place - 1).phrase"
        " OR window.phrase = get(windows, place + 1).phrase).start"
    },
)
_SIGNAL_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": "size(array_distinct(flatten(transform(repeats, start -> array(start, start + 1, start + 2)))))",
    "n_lines": "size(lines)",
    "n_ended_lines": rf"size(filter(lines, line -> right(rtrim(' \t\r', line), 1) RLIKE r'{_CLOSING_PUNCTUATION}'))",
    "n_letters": r"length(regexp_replace(text, r'[^\p{L}\p{M}]+', ''))",
    "n_odd_words": f"size(filter(words, word -> word NOT RLIKE r'{_PLAIN_WORD}'))",
    "n_capital_words": r"regexp_count(text, r'\p{Lu}{2,}')",
    "n_distinct_words": "size(array_distinct(words))",
    "n_stutters": "size(filter(words, (word, place) -> word = get(words, place - 1)))",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the following full-text counts for each row of `docs`. All are 0 for null or blank text.

    - `n_words`, `word_chars` (characters in words), `n_letters` and `n_symbols` (characters in `#*$%&|<>`);
    - `n_lines` (non-blank), `n_dup_lines` (equal to an earlier line), `n_ended_lines` (ending in closing punctuation);
    - `n_repeat_words` (words covered by a repeated trigram);
    - `n_distinct_words`, `n_stutters` (words equal to the previous word), `n_capital_words` (uppercase letter runs);
    - `n_odd_words` (words that are not just letters with ordinary punctuation).
    """
    df = docs.select("doc_id", sanitize_text())
    for projection in _ARRAY_EXPRS:
        df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in projection.items())
        )
    return df.selectExpr(
        "doc_id", *(f"bigint({expr}) AS {name}" for name, expr in _SIGNAL_EXPRS.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and each rule's conditional vote probabilities, `chances[rule][label][vote]`."""

    good_share: float
    chances: list[dict[int, dict[int, float]]]

    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule: int, vote: int) -> float:
        """Return the vote's log-likelihood ratio, its contribution to the log odds that a text is good."""
        return math.log(self.chances[rule][GOOD][vote] / self.chances[rule][BAD][vote])

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = self.prior_odds() + sum(
            self.evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2)

    def accuracy(self, rule: int) -> float:
        """Return the rule's estimated accuracy, excluding abstentions."""
        good_probs = self.chances[rule][GOOD]
        bad_probs = self.chances[rule][BAD]
        p_correct = (
            self.good_share * good_probs[GOOD] + (1 - self.good_share) * bad_probs[BAD]
        )
        return p_correct / (
            p_correct
            + self.good_share * good_probs[BAD]
            + (1 - self.good_share) * bad_probs[GOOD]
        )


def _maximization_step(
    patterns: Mapping[tuple, int], posteriors: Sequence[float], num_rules: int
) -> LabelModel:
    class_counts = dict(PRIOR_TEXTS)
    vote_counts = [
        {label: dict(counts) for label, counts in PRIOR_VOTES.items()}
        for _ in range(num_rules)
    ]
    for (pattern, count), posterior in zip(patterns.items(), posteriors):
        for label, weight in (
            (GOOD, count * posterior),
            (BAD, count * (1 - posterior)),
        ):
            class_counts[label] += weight
            for rule_counts, vote in zip(vote_counts, pattern):
                rule_counts[label][vote] += weight

    def normalize(counts: dict[int, float]) -> dict[int, float]:
        return {key: count / sum(counts.values()) for key, count in counts.items()}

    return LabelModel(
        normalize(class_counts)[GOOD],
        [
            {label: normalize(rule_counts[label]) for label in class_counts}
            for rule_counts in vote_counts
        ],
    )


def fit_label_model(
    votes_df: DataFrame, num_rules: int, max_steps: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Fit a label model with EM on all rows of `votes_df`, whose `votes` array has `num_rules` entries.

    The likelihood depends only on the count of each vote pattern, so one aggregation serves every iteration.
    A text's initial probability of being good is halved for each bad vote.
    """
    if num_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    patterns = dict(
        sorted(
            (tuple(votes), count)
            for votes, count in votes_df.groupBy("votes").count().collect()
        )
    )
    posteriors = [0.5 ** pattern.count(BAD) for pattern in patterns]
    for _ in range(max_steps):
        model, prev_posteriors = (
            _maximization_step(patterns, posteriors, num_rules),
            posteriors,
        )
        posteriors = [model.posterior(pattern) for pattern in patterns]
        if all(
            abs(new - old) < tolerance for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return the scored rows and the fitted model. Each row has the `compute_text_signals` columns plus:

    - `votes`: one per rule (all abstain on a text with no words); `quality`: the probability that the text is good;
    - `base_failed`: fewer than 50 words, or more than half of the words in repeated trigrams;
    - `kept`: not `base_failed`, and `quality` is at least `threshold`.

    Duplicate rows are counted once per occurrence.
    """
    votes_df = stored(compute_text_signals(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(votes_df, len(rules))
    log_odds = lit(model.prior_odds())
    for rule in range(len(rules)):
        log_odds += lit([model.evidence(rule, vote) for vote in VOTES])[
            GOOD - col("votes")[rule]
        ]
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored_df = votes_df.withColumns(
        {"quality": 0.5 + 0.5 * tanh(log_odds / 2), "base_failed": base_failed}
    )
    return (
        scored_df.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= threshold)
        ),
        model,
    )
