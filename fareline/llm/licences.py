"""License detection: stream each text through a word-level suffix automaton and chain the long matches."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from fareline.llm.columns import empty_if_null
from fareline.llm.licence_texts import NOTICES, TEMPLATES
from fareline.llm.suffix_automaton import SuffixAutomaton
from fareline.llm.workers import with_row_results

RESULT_SCHEMA = (
    "n_words long, licences array<string>, licence_score double, "
    "licence_spans array<struct<label:string,notice:string,start:long,end:long,coverage:double>>"
)

# Limits the size of the broadcast automaton, which has at most two states per word.
MAX_CATALOGUE_WORDS = 1_000_000

_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_words(text: str) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return text.encode().translate(_WORD_BYTES).split()


class Span(NamedTuple):
    """A zero-based, end-exclusive word range that matches a `notice` or a fraction of a template."""

    label: str
    notice: str | None
    start: int
    end: int
    coverage: float


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


class LicenceCatalogue:
    """Licence notices (phrase to label) and templates (label to text) indexed in a single suffix automaton.

    A template is detected when matches of at least `min_match` words appear in template order, at most `max_gap`
    words apart in the text, and cover at least `min_coverage` of the template.
    """

    def __init__(
        self,
        notices: Mapping[str, str] = NOTICES,
        templates: Mapping[str, str] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.5,
    ) -> None:
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._notices = list(notices)
        self._labels = [*notices.values(), *templates]
        sequences = [split_words(text) for text in (*notices, *templates.values())]
        self._sizes = [len(words) for words in sequences]
        if not all(self._sizes) or sum(self._sizes) > MAX_CATALOGUE_WORDS:
            raise ValueError(
                f"each entry needs a word, and all together may have {MAX_CATALOGUE_WORDS}"
            )
        self._notice_sizes = sorted(set(self._sizes[: len(notices)]))
        self._automaton = SuffixAutomaton(sequences)

    def scan(self, words: list[bytes]) -> tuple[list[Span], float]:
        """Return the spans sorted by start and the highest coverage of any entry, even if below `min_coverage`."""
        notices, matches = self._stream(words)
        chains = [
            (
                chain,
                Span(
                    self._labels[entry],
                    None,
                    chain.start,
                    chain.end,
                    chain.covered / self._sizes[entry],
                ),
            )
            for entry, entry_matches in matches.items()
            for chain in self._chains(entry_matches)
        ]
        # Related licences match the same words. Resolve overlaps by ranking on covered words minus missing words.
        chains.sort(
            key=lambda pair: (pair[0].covered * (1 / pair[1].coverage - 2), pair[1])
        )
        assigned_mask = bytearray(len(words))
        spans = notices
        for _, span in chains:
            size = span.end - span.start
            if (
                span.coverage >= self._min_coverage
                and 2 * assigned_mask.count(1, span.start, span.end) < size
            ):
                assigned_mask[span.start : span.end] = b"\1" * size
                spans.append(span)
        score = max(
            (span.coverage for span in (*spans, *(span for _, span in chains))),
            default=0.0,
        )
        return sorted(spans, key=lambda span: (span.start, span.end, span.label)), score

    def _stream(
        self, words: list[bytes]
    ) -> tuple[list[Span], dict[int, list[list[int]]]]:
        """Return all notice spans and each template's maximal matches as [start, end, template_end]."""
        automaton = self._automaton
        notices = []
        matches = defaultdict(list)
        last_match = {}
        for end, length, state in automaton.matching_statistics(
            words, min([self._min_match, *self._notice_sizes])
        ):
            for size in (size for size in self._notice_sizes if size <= length):
                for entry, _ in automaton.endings[automaton.suffix_state(state, size)]:
                    if entry < len(self._notices) and self._sizes[entry] == size:
                        notices.append(
                            Span(
                                self._labels[entry],
                                self._notices[entry],
                                end - size,
                                end,
                                1.0,
                            )
                        )
            if length < self._min_match:
                continue
            for entry, template_end in automaton.endings[
                automaton.suffix_state(state, self._min_match)
            ]:
                if entry >= len(self._notices):
                    diagonal = entry, end - template_end
                    if diagonal in last_match and last_match[diagonal][1] == end - 1:
                        last_match[diagonal][1:] = end, template_end
                    else:
                        last_match[diagonal] = [
                            end - self._min_match,
                            end,
                            template_end,
                        ]
                        matches[entry].append(last_match[diagonal])
        return notices, matches

    def _chains(self, matches: list[list[int]]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match, in order of match start."""
        active_chains: list[_MatchChain] = []
        for start, end, template_end in matches:
            active_chains = [
                chain for chain in active_chains if chain.end + self._max_gap >= start
            ]
            best = _MatchChain(end - start, start, end, template_end)
            for chain in active_chains:
                gain = min(
                    end - start, end - chain.end, template_end - chain.template_end
                )
                if gain > 0:
                    best = max(
                        best,
                        _MatchChain(
                            chain.covered + gain, chain.start, end, template_end
                        ),
                    )
            active_chains.append(best)
            yield best


def scan_licences(
    docs: DataFrame,
    catalogue: LicenceCatalogue | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, `licences` (sorted labels), `licence_score` and `licence_spans` columns without a shuffle.

    The score is 1 if a notice matches, and otherwise the highest coverage of any template. Ties between templates
    matching the same passage are broken alphabetically by label.

    Null or empty text yields no words, no labels and a score of 0. Texts are not truncated and rows are not
    deduplicated. Empty input returns no rows. Output columns overwrite input columns of the same name.
    """
    broadcast_catalogue = docs.sparkSession.sparkContext.broadcast(
        catalogue or LicenceCatalogue()
    )

    def scan_text(text: str) -> tuple:
        words = split_words(text)
        spans, score = broadcast_catalogue.value.scan(words)
        return len(words), sorted({span.label for span in spans}), score, spans

    return with_row_results(docs, scan_text, RESULT_SCHEMA, empty_if_null(text_column))
