"""Score document quality with voting rules whose accuracies are learned from the corpus (Dawid and Skene, 1979).

Each rule votes good, votes bad or abstains. Rule weights need no manual tuning: expectation-maximisation estimates
each rule's accuracy from the agreement between rules, and documents are filtered on their posterior probability of
being good. A single false positive therefore does not reject a document, as it would if all rules had to pass.

All text processing uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import DataFrame

from payladder.functions.expressions import (
    Sql,
    case_when,
    literal,
    with_columns,
    with_columns_no_pushdown,
)
from payladder.llm.corpus import TEXT, WORD_PATTERN, write_checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1

# The model is fitted to the distinct vote patterns; this limit caps their number at 3^12 = 531,441.
MAX_RULES = 12

_WINDOW_WORDS = 8
_PLAIN_TEXT_PATTERN = literal(r"[a-z\s]+")

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = (
    "the be to of and that have with a in is it for "
    "der die das und den von zu mit ist nicht ein "
    "le la les de des et un une du est que "
    "el los las y en del se por con"
).split()


@dataclass(frozen=True)
class QualityRule:
    """SQL predicates on the output of ``compute_text_signals``. ``bad`` takes precedence; if neither holds, it abstains."""

    name: str
    bad: Sql
    good: Sql = "false"


DEFAULT_RULES = (
    QualityRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.02 * n_words"
    ),
    QualityRule(
        "capitals",
        bad="n_capitals > 0.5 * n_letters",
        good="n_capitals < 0.2 * n_letters",
    ),
    QualityRule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    QualityRule(
        "plain_words",
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.8 * n_words",
    ),
    QualityRule(
        "sentences",
        bad="n_sentences > 0.5 * n_words",
        good="n_sentences BETWEEN 0.02 * n_words AND 0.3 * n_words",
    ),
    QualityRule(
        "stop_words", bad="n_stop_words < 2 AND n_words >= 50", good="n_stop_words >= 4"
    ),
    QualityRule(
        "vocabulary",
        bad="n_distinct_words < 2 * sqrt(n_words)",
        good="n_distinct_words > 0.4 * n_words",
    ),
    QualityRule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars < 7 * n_words",
    ),
    QualityRule(
        "repetition",
        bad="n_repeat_words > 0.3 * n_words OR n_dup_lines > 0.5 * n_lines",
        good="n_repeat_words = 0",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's accuracy on good and on bad documents, excluding abstentions."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        num_rules: int,
        iterations: int = 100,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given the document count of each vote pattern."""
        model = cls(0.5, (0.9,) * num_rules, (0.7,) * num_rules)
        for _ in range(iterations):
            good_counts = {
                votes: count * model.probability(votes)
                for votes, count in pattern_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            }
            model = cls(
                (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
                tuple(
                    _smoothed_accuracy(good_counts, rule_idx, GOOD, expected=0.9)
                    for rule_idx in range(num_rules)
                ),
                tuple(
                    _smoothed_accuracy(bad_counts, rule_idx, BAD, expected=0.7)
                    for rule_idx in range(num_rules)
                ),
            )
        return model

    def evidence(self, rule_idx: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio of good to bad. Rules no better than chance contribute zero."""
        sensitivity = self.right_on_good[rule_idx]
        specificity = self.right_on_bad[rule_idx]
        if vote == ABSTAIN or sensitivity + specificity <= 1:
            return 0.0
        return (
            log(sensitivity / (1 - specificity))
            if vote == GOOD
            else log((1 - sensitivity) / specificity)
        )

    def probability(self, votes: Sequence[int]) -> float:
        return 1 / (
            1
            + exp(
                -self._prior
                - sum(
                    self.evidence(rule_idx, vote) for rule_idx, vote in enumerate(votes)
                )
            )
        )

    def probability_sql(self, votes: Sql) -> Sql:
        terms = [
            case_when(
                (
                    (
                        f"{votes}[{rule_idx}] = {vote}",
                        f"{self.evidence(rule_idx, vote):e}",
                    )
                    for vote in (GOOD, BAD)
                ),
                "0",
            )
            for rule_idx in range(len(self.right_on_good))
        ]
        return f"1 / (1 + exp(-({self._prior:e} + {' + '.join(terms)})))"

    @property
    def _prior(self) -> float:
        return log(self.good_share / (1 - self.good_share))


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return one row per input row with its text signals, ``votes`` by rule, ``quality_probability`` and ``kept``.

    A document is kept if its probability is at least ``min_probability``. Documents flagged ``base_failed`` (too
    short or too repetitive) are rejected regardless of the votes. The model is fitted to all documents.

    Null and empty texts have no words and are rejected. Long texts are never truncated. Ids are passed through,
    so they may be null or duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    vote_exprs = ", ".join(
        case_when([(rule.bad, f"{BAD}"), (rule.good, f"{GOOD}")], f"{ABSTAIN}")
        for rule in rules
    )
    votes_df = with_columns(
        write_checkpoint(compute_text_signals(docs)), votes=f"array({vote_exprs})"
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    probability_expr = LabelModel.fit(pattern_counts, len(rules)).probability_sql(
        "votes"
    )
    return with_columns(
        with_columns(votes_df, quality_probability=probability_expr),
        votes=f"map_from_arrays(array({', '.join(literal(rule.name) for rule in rules)}), votes)",
        kept=f"NOT base_failed AND quality_probability >= {min_probability:e}",
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics that quality rules can reference.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated 8-gram. ``base_failed`` flags texts with under 20 words, or over 30% of them in such 8-grams.
    """
    tokenized_df = with_columns_no_pushdown(
        docs.selectExpr("doc_id", f"{TEXT} AS text"),
        words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    # Strip a-z and whitespace once, so the character counts below only scan the few remaining characters.
    tokenized_df = with_columns_no_pushdown(
        tokenized_df,
        vocabulary="array_distinct(words)",
        characters="char_length(array_join(words, ''))",
        unusual=f"regexp_replace(text, {_PLAIN_TEXT_PATTERN}, '')",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "characters",
        "n_symbols": _count_matches("unusual", "[#*$%&|<>]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_letters": "characters - " + _count_matches("unusual", r"[^\p{L}\p{M}]"),
        "n_capitals": _count_matches("unusual", r"\p{Lu}"),
        "n_plain_words": _count_matches(
            "text", r"(?<!\S)\p{P}?[\p{L}\p{M}'-]++\p{P}?(?!\S)"
        ),
        "n_sentences": _count_matches("text", r"[.!?](?!\S)"),
        "n_distinct_words": "size(vocabulary)",
        "n_stop_words": f"size(array_intersect(vocabulary, array({', '.join(map(literal, _STOP_WORDS))})))",
    }
    counts_df = with_columns_no_pushdown(
        tokenized_df,
        **{name: f"CAST({expr} AS BIGINT)" for name, expr in count_exprs.items()},
    )
    signals_df = _with_repeat_words(
        counts_df.select("doc_id", "words", *count_exprs)
    ).select("doc_id", *count_exprs, "n_repeat_words")
    return with_columns(
        signals_df, base_failed="n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
    )


def _count_matches(text: Sql, pattern: str) -> Sql:
    return f"regexp_count({text}, {literal(pattern)})"


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by a repeated n-gram.

    N-gram hashes are built by repeatedly doubling the width. The costly sort of the actual n-grams only runs for
    texts that contain a duplicate hash.
    """
    hash_col, width = "words", 1
    while width < _WINDOW_WORDS:
        count_expr = f"greatest(size({hash_col}) - {width}, 0)"
        slice_exprs = f"slice({hash_col}, 1, {count_expr}), slice({hash_col}, {width + 1}, {count_expr})"
        hash_col, width = f"hashes_{2 * width}", 2 * width
        df = with_columns_no_pushdown(
            df,
            **{hash_col: f"zip_with({slice_exprs}, (one, two) -> xxhash64(one, two))"},
        )

    ngram_expr = f"concat_ws(' ', {', '.join(f'words[place + {offset}]' for offset in range(width))})"
    sorted_ngrams = f"sort_array(transform({hash_col}, (hash, place) -> struct({ngram_expr} AS content, place)))"
    df = with_columns_no_pushdown(
        df,
        ordered=f"IF(size(array_distinct({hash_col})) < size({hash_col}), {sorted_ngrams}, NULL)",
    )
    is_duplicate = "(own, index) -> own.content IN (get(ordered, index - 1).content, get(ordered, index + 1).content)"
    df = with_columns_no_pushdown(
        df,
        places=f"sort_array(transform(filter(ordered, {is_duplicate}), own -> own.place))",
    )
    covered_counts = f"transform(places, (place, index) -> least({width}, get(places, index + 1) - place))"
    return with_columns_no_pushdown(
        df,
        n_repeat_words=f"nvl(aggregate({covered_counts}, 0L, (total, more) -> total + more), 0L)",
    )


def _smoothed_accuracy(
    pattern_counts: Mapping[tuple[int, ...], float],
    rule_idx: int,
    label: int,
    expected: float,
) -> float:
    """Return the rule's accuracy on ``label``, smoothed with ten pseudo-counts at the ``expected`` accuracy."""
    num_correct = sum(
        count for votes, count in pattern_counts.items() if votes[rule_idx] == label
    )
    num_votes = sum(
        count for votes, count in pattern_counts.items() if votes[rule_idx] != ABSTAIN
    )
    return (num_correct + 10 * expected) / (num_votes + 10)
