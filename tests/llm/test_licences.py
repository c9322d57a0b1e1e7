import re

from hypothesis import given
from hypothesis import strategies as st

from fareline.llm import jobs
from fareline.llm.licence_texts import NOTICES, TEMPLATES
from fareline.llm.licences import LicenceCatalogue, split_words
from fareline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_table,
    generate_text,
    read_texts,
    thorough_settings,
    write_corpus,
)

CATALOGUE = LicenceCatalogue()


def find_template_matches(text: str) -> list[tuple]:
    spans, _ = CATALOGUE.scan(split_words(text))
    return [
        (span.label, span.start, span.end, span.coverage)
        for span in spans
        if not span.notice
    ]


@thorough_settings
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_equal_brute_force_suffix_search(templates, text):
    automaton = SuffixAutomaton(
        [list(map(str.encode, template)) for template in templates]
    )
    matches = {
        end: (length, state)
        for end, length, state in automaton.matching_statistics(map(str.encode, text))
    }
    for end in range(1, len(text) + 1):
        match_lengths = [
            size
            for size in range(1, end + 1)
            if any(text[end - size : end] in template for template in templates)
        ]
        assert matches.get(end, [0])[0] == max(match_lengths, default=0)
        for size in match_lengths:
            end_positions = [
                (template_idx, stop)
                for template_idx, template in enumerate(templates)
                for stop in range(len(template) + 1)
                if template[:stop].endswith(text[end - size : end])
            ]
            assert (
                automaton.endings[automaton.suffix_state(matches[end][1], size)]
                == end_positions
            )


def test_distinguishes_similar_licence_templates():
    for label, template in TEMPLATES.items():
        commented_text = template.replace("\n", "\n * ").upper()
        matches = find_template_matches(
            f"{generate_text(1, 50)} {commented_text} {generate_text(2, 50)}"
        )
        assert matches == [(label, 50, 50 + len(split_words(template)), 1)]


def test_chains_matches_across_edits_but_not_long_gaps():
    words = TEMPLATES["mit"].split()
    edited_text = " ".join(
        "Example Corp" if i % 15 == 7 else word for i, word in enumerate(words)
    )
    [(label, start, _, coverage)] = find_template_matches(edited_text)
    assert (label, start) == ("mit", 0) and 0.85 < coverage < 1

    fragmented_text = f" {generate_text(1, 100)} ".join(
        " ".join(words[i : i + 30]) for i in range(0, len(words), 30)
    )
    spans, score = CATALOGUE.scan(split_words(fragmented_text))
    assert not spans and 0.2 < score < 0.5


def test_reports_all_licences_in_one_file():
    text = " ".join(TEMPLATES[label] for label in ("isc", "mit", "mit", "gpl-2"))
    assert [label for label, *_ in find_template_matches(text)] == [
        "isc",
        "mit",
        "mit",
        "gpl-2",
    ]


def test_job_finds_all_base_notice_occurrences(spark, small_dir, tmp_path):
    notice_edge_cases = [
        "CC-BY-NC cc cc by nc_cc by nç",
        f"under the under the MIT\nlicense {TEMPLATES['apache-2']}",
        "cc by",
    ]
    texts = [*EDGE_CASE_TEXTS, *notice_edge_cases, *read_texts(small_dir)]
    rows = collect_sorted_by_id(
        jobs.licence_labels(spark, write_corpus(tmp_path, make_documents_table(texts)))
    )
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        occurrences = [
            (i, NOTICES[notice])
            for i in range(len(words))
            for notice in jobs.BASE_NOTICES
            if words[i : i + len(notice.split())] == notice.split()
        ]
        first, last = (
            (occurrences[0][0], occurrences[-1][0]) if occurrences else (None, None)
        )
        labels = sorted({label for _, label in occurrences})
        assert row[1:6] == (len(words), len(occurrences), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
