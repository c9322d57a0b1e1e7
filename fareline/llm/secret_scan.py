"""Secret detection with known patterns and character-level Markov models, using only native Spark expressions.

One Markov chain is trained on random strings and one on ordinary identifiers. A long token is flagged if it is far
more likely under the first. This finds keys in unknown formats without flagging long words, as an entropy check would.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    from_json,
    from_unixtime,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    min_by,
    position,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fareline.llm.columns import (
    bind_once,
    empty_if_null,
    prefix_sums,
    with_struct_fields,
)
from fareline.llm.corpus import sample_texts

ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHAR = "[A-Za-z0-9+/_-]"
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


class Detector(NamedTuple):
    """A regex `pattern` whose leftmost non-overlapping matches are filtered by the `accepts` predicate."""

    pattern: str
    accepts: Callable[[Column], Column] = lambda match: lit(True)


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMATS: Mapping[str, Detector] = {
    "assign": Detector(
        ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    "access": Detector("AKIA[A-Z0-9]{16,}"),
    "hex": Detector("[0-9a-f]{24,}"),
}


def _transition_indices(token: Column) -> Column:
    """Return the flattened transition matrix index of each pair of adjacent `ALPHABET` characters in a token."""

    def to_index(prev_code: Column, code: Column) -> Column:
        return when((prev_code >= 0) & (code >= 0), prev_code * len(ALPHABET) + code)

    def to_indices(codes: Column) -> Column:
        return array_compact(
            transform(codes, lambda code, i: to_index(get(codes, i - 1), code))
        )

    return bind_once(
        transform(split(token, ""), lambda char: position(char, lit(ALPHABET)) - 1),
        to_indices,
    )


class RandomnessModel(NamedTuple):
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive values suggest a random string."""
        table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + get(table, transition),
        )


def train_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on the `token` and boolean `is_secret` columns, with add-one smoothing.

    Rows with a null in either column are ignored. If either class has no samples, every token scores 0. At most
    2 * len(ALPHABET) ** 2 counts are collected to the driver.
    """
    transitions_df = samples_df.dropna(subset=["token", "is_secret"]).select(
        "is_secret", explode(_transition_indices(col("token")))
    )
    counts = Counter(
        {
            (label, transition): count
            for label, transition, count in transitions_df.groupBy(
                *transitions_df.columns
            )
            .count()
            .collect()
        }
    )
    size = len(ALPHABET)
    if len({label for label, _ in counts}) < 2:
        return RandomnessModel((0.0,) * size**2)
    outgoing_counts: Counter[tuple[bool, int]] = Counter()
    for (label, transition), count in counts.items():
        outgoing_counts[label, transition // size] += count

    def estimate_prob(label: bool, transition: int) -> float:
        return (counts[label, transition] + 1) / (
            outgoing_counts[label, transition // size] + size
        )

    ratios = (
        estimate_prob(True, transition) / estimate_prob(False, transition)
        for transition in range(size**2)
    )
    return RandomnessModel(tuple(round(math.log(ratio), 3) for ratio in ratios))


def generate_training_samples(
    docs: DataFrame, sample_size: int = 1_000, text_column: str = "text"
) -> DataFrame:
    """Generate labelled training tokens from about `sample_size` texts of an unlabelled corpus.

    Negative samples are corpus words and identifiers built by joining them or appending numbers or timestamps.
    Positive samples are digests of those words in common key encodings: as random as real keys, but deterministic.
    """
    extracted_words = regexp_extract_all(
        "text", lit(f"(?<!{TOKEN_CHAR})[A-Za-z]{{2,}}+(?!{TOKEN_CHAR})"), 0
    )
    word_pairs = bind_once(
        array_distinct(extracted_words),
        lambda words: transform(
            words, lambda word, i: struct(word.alias("word"), get(words, i - 1))
        ),
    )
    pairs_df = sample_texts(docs, sample_size, text_column).select(
        inline(word_pairs).alias("word", "other")
    )
    word, prev_word = col("word"), col("other")
    digest = sha2(word, 256)
    base64 = F.base64(unhex(digest))
    identifier_variants = array(
        concat_ws("", prev_word, initcap(word)),
        lower(concat_ws("_", prev_word, word)),
        upper(concat_ws("_", prev_word, word)),
        concat_ws("-", prev_word, word),
        concat_ws("/", prev_word, word),
        concat_ws("_", word, crc32(word) % 2100),
        concat_ws("", upper(prev_word), initcap(word), initcap(prev_word)),
        concat_ws("-", word, from_unixtime(crc32(word), "yyyy-MM-dd'T'HH-mm-ss'Z'")),
    )
    secret_variants = array(
        substring(digest, 1, 32),
        base64,
        translate(base64, "+/", "-_"),
        upper(translate(base64, "+/", "")),
        lower(translate(base64, "+/", "")),
    )

    def make_sample(variants: Column, is_secret: bool) -> Column:
        token = bind_once(
            variants,
            lambda values: get(values, (crc32(word) % F.size(values)).cast("int")),
        )
        return struct(token.alias("token"), lit(is_secret).alias("is_secret"))

    samples = array(
        make_sample(array(word), False),
        make_sample(identifier_variants, False),
        make_sample(secret_variants, True),
    )
    deduplicated_df = pairs_df.groupBy("word").agg(
        min_by("other", xxhash64("word", "other")).alias("other")
    )
    return deduplicated_df.select(inline(samples))


def _find_spans(text: Column, kind: str, detector: Detector) -> Column:
    """Return the spans of accepted matches, deriving offsets from prefix sums of all match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, detector.pattern),
            matches,
            lambda gap, match: length(gap) + match["size"],
        )

        def to_span(match: Column, end: Column) -> Column:
            return when(match["accepted"], struct(lit(kind), end - match["size"], end))

        spans = array_compact(
            zip_with(matches, prefix_sums(segment_lengths), to_span)
        ).cast(SPANS_SCHEMA)
        return when(array_contains(matches["accepted"], True), spans).otherwise(
            array().cast(SPANS_SCHEMA)
        )

    def evaluate_match(match: Column) -> Column:
        return struct(
            length(match).alias("size"), detector.accepts(match).alias("accepted")
        )

    return bind_once(
        transform(regexp_extract_all(text, lit(detector.pattern), 0), evaluate_match),
        build_spans,
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_evidence: float = 1.0,
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) spans, as end-exclusive code point ranges.

    The kind is a key of `KNOWN_FORMATS`, or `random` for a token that is not contained in a known-format span, has a
    letter and at least `min_length` characters, and scores at least `min_evidence` nats per character. Spans are
    sorted by start, then by kind in that order. No shuffle is required.

    Null or empty text yields no spans. Texts are not truncated and rows are not deduplicated. Empty input returns
    no rows. An input column named `secrets` is overwritten.
    """
    text = empty_if_null(text_column)
    kinds = lit([*KNOWN_FORMATS, "random"])

    def is_random_token(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.evidence(token) >= min_evidence * length(token)
        )

    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"], array_position(kinds, span["kind"]), span.alias("span")
        )

    def drop_redundant_spans(spans: Column) -> Column:
        def filter_spans(max_known_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["kind"] != "random")
                | (span["end"] > get(max_known_ends, i)),
            )

        known_ends = transform(
            spans, lambda span: when(span["kind"] != "random", span["end"]).otherwise(0)
        )
        return bind_once(prefix_sums(known_ends, greatest), filter_spans)

    detectors = {
        **KNOWN_FORMATS,
        "random": Detector(f"{TOKEN_CHAR}{{{min_length},}}", is_random_token),
    }
    all_spans = concat(
        *(_find_spans(text, kind, detector) for kind, detector in detectors.items())
    )
    sorted_spans = sort_array(transform(all_spans, add_sort_key))["span"]
    return with_struct_fields(
        docs, struct(bind_once(sorted_spans, drop_redundant_spans).alias("secrets"))
    )
