"""Document quality filtering with a short-circuit rule cascade, using only native Spark expressions.

A document is rejected by the first rule it fails, and later rules are skipped. Each rule's cost and rejections are
profiled on a sample. The rules are then ordered greedily by rejections per unit cost, counting only documents that
pass the earlier rules (Babu et al., "Adaptive Ordering of Pipelined Stream Filters", SIGMOD 2004).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    java_method,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fareline.llm.columns import bind_once, empty_if_null, with_struct_fields
from fareline.llm.corpus import sample_texts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def _count_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return bind_once(items, lambda values: size(values) - size(array_distinct(values)))


def _hash_windows(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of each `width`-word window from its two halves. `width` must be a power of two."""
    if width == 1:
        return words

    def combine_hashes(halves: Column) -> Column:
        count = size(halves) - width // 2
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, -count, count),
            lambda a, b: xxhash64(a, b),
        )

    return bind_once(_hash_windows(words, width // 2), combine_hashes)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped for texts with no duplicates."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(windows: Column) -> Column:
        entries = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        return when(
            _count_duplicates(windows) > 0,
            bind_once(
                bind_once(sort_array(entries), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW,
        bind_once(_hash_windows(words, REPEAT_WINDOW), count_repeats),
    ).otherwise(0)


# Quality signals available to rules, each computed from a document's text and words.
SIGNALS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_chars(text, SYMBOLS),
    "n_capitals": lambda text, words: _count_chars(text, r"\p{Lu}"),
    "n_non_letters": lambda text, words: length(
        regexp_replace(text, r"[\p{L}\s\p{M}]+", "")
    ),
    "n_lines": lambda text, words: size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_split_nonblank_lines(text)),
    "n_echoes": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


@dataclass(frozen=True)
class DocumentSignals:
    """The input to a rule. `signals[name]` returns a signal, reusing its precomputed value if it is reported."""

    text: Column
    words: Column
    reported: Mapping[str, Column]

    def __getitem__(self, name: str) -> Column:
        return (
            self.reported[name]
            if name in self.reported
            else SIGNALS[name](self.text, self.words).cast("long")
        )


class Rule(NamedTuple):
    """A named predicate that rejects a document. A null result counts as a pass."""

    name: str
    rejects: Callable[[DocumentSignals], Column]


def _make_ratio_check(
    numerator: str, max_percent: int, denominator: str
) -> Callable[[DocumentSignals], Column]:
    return lambda signals: 100 * signals[numerator] > max_percent * signals[denominator]


TOO_SHORT = Rule("too_short", lambda signals: signals["n_words"] < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages", _make_ratio_check("n_repeat_words", 30, "n_words")
)
PROSE_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("repeated_lines", _make_ratio_check("n_dup_lines", 30, "n_lines")),
    Rule("stutter", _make_ratio_check("n_echoes", 30, "n_words")),
    Rule("symbols", _make_ratio_check("n_symbols", 10, "n_words")),
    Rule("shouting", _make_ratio_check("n_capitals", 40, "word_chars")),
    Rule("few_letters", _make_ratio_check("n_non_letters", 50, "word_chars")),
    Rule(
        "word_length",
        lambda signals: ~try_divide(signals["word_chars"], signals["n_words"]).between(
            2, 15
        ),
    ),
)


class RuleProfile(NamedTuple):
    """Sample statistics: total nanoseconds per rule, and document counts per exact set of failed rules."""

    costs: Mapping[str, float]
    failures: Mapping[frozenset[str], int]


def _evaluate_with_signals(
    text: Column, report: Sequence[str], evaluate: Callable[[DocumentSignals], Column]
) -> Column:
    """Split the text and compute the reported signals once, so that all rules can reuse them."""

    def evaluate_words(words: Column) -> Column:
        signal_array = array(
            *(DocumentSignals(text, words, {})[name] for name in report)
        )
        return bind_once(
            signal_array,
            lambda values: evaluate(
                DocumentSignals(
                    text, words, {name: values[i] for i, name in enumerate(report)}
                )
            ),
        )

    return bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), evaluate_words)


def profile_rules(
    sample_df: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> RuleProfile:
    """Profile every rule on the `text` column of a bounded sample in a single job.

    Rules are timed per row on the executor, so the costs exclude scheduling and I/O overhead.
    """

    def read_nano_time(name: str) -> Column:
        return (
            java_method(lit("java.lang.System"), lit("nanoTime"))
            .cast("long")
            .alias(name)
        )

    def time_rules(signals: DocumentSignals) -> Column:
        results = (rule.rejects(signals).alias("fails") for rule in rules)
        return array(
            *(
                struct(read_nano_time("begin"), result, read_nano_time("end"))
                for result in results
            )
        )

    runs = col("runs")
    profile_rows = (
        with_struct_fields(
            sample_df,
            struct(
                _evaluate_with_signals(col("text"), report, time_rules).alias("runs")
            ),
        )
        .groupBy(runs["fails"].alias("verdicts"))
        .agg(
            F.count("*"),
            array(
                *(F.sum(runs[i]["end"] - runs[i]["begin"]) for i in range(len(rules)))
            ),
        )
        .collect()
    )
    failures: dict[frozenset[str], int] = {}
    for results, n_docs, _ in profile_rows:
        failed_rules = frozenset(
            rule.name for rule, fails in zip(rules, results) if fails
        )
        failures[failed_rules] = failures.get(failed_rules, 0) + n_docs
    return RuleProfile(
        {
            rule.name: sum(costs[i] for *_, costs in profile_rows)
            for i, rule in enumerate(rules)
        },
        failures,
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by rejections per unit cost on the remaining sample, breaking ties by lower cost."""
    pending, ordered, remaining = list(rules), [], dict(profile.failures)

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = max(profile.costs[rule.name], 1)
        return (
            sum(
                n_docs
                for failed_rules, n_docs in remaining.items()
                if rule.name in failed_rules
            )
            / cost,
            -cost,
        )

    while pending:
        best = max(pending, key=score_rule)
        pending.remove(best)
        ordered.append(best)
        remaining = {
            failed_rules: n_docs
            for failed_rules, n_docs in remaining.items()
            if best.name not in failed_rules
        }
    return ordered


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Apply the rules in the given order, short-circuiting at the first rule that rejects each document."""

    def evaluate_rules(signals: DocumentSignals) -> Column:
        first_failed = coalesce(
            *(when(rule.rejects(signals), rule.name) for rule in rules)
        )
        return struct(
            *(signals[name].alias(name) for name in report),
            first_failed.alias("rejected_by"),
        )

    evaluated_df = with_struct_fields(
        docs, _evaluate_with_signals(empty_if_null(text_column), report, evaluate_rules)
    )
    return evaluated_df.drop("kept").withColumn("kept", col("rejected_by").isNull())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
    text_column: str = "text",
) -> DataFrame:
    """Add the signals named in `report`, `rejected_by` and `kept` to every row, without shuffling the documents.

    Rule order is learned from about `sample_size` texts. It affects performance and which rule `rejected_by`
    reports when several fail, but never `kept`.

    Null text is treated as empty and is too short. Texts are not truncated and rows are not deduplicated. Empty
    input returns no rows. Output columns overwrite input columns of the same name.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "a cascade needs at least one rule, and a name of its own for each"
        )
    profile = profile_rules(sample_texts(docs, sample_size, text_column), rules, report)
    return apply_rules(docs, order_rules(rules, profile), report, text_column)
