"""All keys and passwords here are synthetic test data."""

import hashlib
import math
import random
import re
import string
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from fareline.llm import jobs
from fareline.llm.columns import prefix_sums
from fareline.llm.secret_scan import (
    ALPHABET,
    RandomnessModel,
    find_secrets,
    generate_training_samples,
    train_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_documents_table,
    read_texts,
    write_corpus,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_known_secret_formats(spark, small_dir, tmp_path):
    secret_edge_cases = [
        f"😀 token:token:abcdef PassWord = 'made-up' \"api_key\":\"{'ab12' * 6}\" AKIA{'X' * 15} AKIA{'7' * 24}",
        f"{'a' * 24}pikey=123456 " + "secret=abcdef, " * 300,
    ]
    texts = [*EDGE_CASE_TEXTS, *secret_edge_cases, *read_texts(small_dir)]
    rows = collect_sorted_by_id(
        jobs.secret_spans(spark, write_corpus(tmp_path, make_documents_table(texts)))
    )
    for text, row in zip(texts, rows, strict=True):
        spans = find_reference_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans


def test_model_detects_unseen_keys_and_ignores_unseen_identifiers(spark, medium_dir):
    texts = read_texts(medium_dir)
    rng = random.Random(1)
    model = train_model(generate_training_samples(documents(spark, texts[:300])))
    words = re.findall(r"\b[a-z]{6,}\b", " ".join(texts[300:400]))
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        ALPHABET,
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(20, 44)))
        for i in range(150)
    ]
    identifiers = [
        sep.join(map(convert_case, rng.sample(words, 3)))
        for sep, convert_case in [("_", str.upper), ("", str.title)] * 75
    ]
    identifiers += [
        f"2026-{month:02}-{month + 9}T{month + 3:02}-30-00Z" for month in range(1, 13)
    ]

    rows = collect_sorted_by_id(
        find_secrets(
            documents(
                spark,
                [f"é😀 ({token})" for token in keys + identifiers] + texts[400:500],
            ),
            model,
        )
    )
    detected = [
        row.secrets == [("random", 4, 4 + len(key))] for row, key in zip(rows, keys)
    ]
    false_positives = [
        span
        for row in rows[len(keys) :]
        for span in row.secrets
        if span.kind == "random"
    ]
    assert sum(detected) >= 0.95 * len(keys) and len(false_positives) <= 2


def test_known_format_span_suppresses_nested_matches(spark):
    always_positive_model = RandomnessModel((2.0,) * len(ALPHABET) ** 2)
    token = "Zq7Xw2Ky9Rt4Vn6Jm1Hs"
    assignment = "token=" + ".".join([token] * 6)
    (row,) = find_secrets(
        documents(spark, [f"{assignment} {token}"]), always_positive_model
    ).collect()
    assert row.secrets == [
        ("assign", 0, len(assignment)),
        ("random", len(assignment) + 1, len(assignment) + 1 + len(token)),
    ]


def test_evidence_is_log_likelihood_ratio_of_smoothed_markov_chains(spark):
    rows = [
        ("ab", True),
        ("abc", True),
        ("ac", False),
        ("a?b", False),
        (None, True),
        ("ab", None),
    ]
    model = train_model(spark.createDataFrame(rows, "token string, is_secret boolean"))
    alphabet_size = len(ALPHABET)
    expected = math.log(
        (3 / (alphabet_size + 2)) / (1 / (alphabet_size + 1))
    ) + math.log((2 / (alphabet_size + 1)) / (1 / alphabet_size))
    assert spark.range(1).select(model.evidence(lit("abc"))).first()[
        0
    ] == pytest.approx(expected, abs=0.002)


def test_prefix_sums_handle_any_array_length(spark):
    arrays = [list(range(1, size + 1)) for size in range(20)]
    sums_df = spark.createDataFrame(
        [(values,) for values in arrays], "v array<int>"
    ).select(prefix_sums(col("v")))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]
