"""Test secret patterns against reference regexes and check randomness test error rates. All credentials are fake."""

import re
from math import exp
from random import Random

import numpy as np
from tests.rows import collect_dicts, create_df, collect_sorted_tuples
from tillwatch.llm import queries
from tillwatch.llm.randomness import (
    ALPHABETS,
    compute_rejection_thresholds,
    with_randomness_p_value,
)

# Secret kind -> (regex, capture group holding the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_expected_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = Random(1)
    rows = [
        {
            "made_from": encoding,
            "token": "".join(rng.choices(alphabet, k=rng.randint(24, 80))),
        }
        for encoding, alphabet in ALPHABETS.items()
        for _ in range(1000)
    ]
    scored_rows = collect_dicts(
        with_randomness_p_value(
            create_df(spark, rows, "made_from string, token string")
        )
    )
    for encoding in ALPHABETS:
        encoding_rows = [row for row in scored_rows if row["made_from"] == encoding]
        p_values = np.array([row["p_value"] for row in encoding_rows])
        assert np.mean([row["encoding"] == encoding for row in encoding_rows]) > 0.7
        assert np.mean(p_values < 0.01) < 0.025 and 0.4 < np.mean(p_values < 0.5) < 0.6


def test_benjamini_hochberg_thresholds_are_stratified_by_token_length(spark):
    levels_by_length = {
        20: [200, 200, 200, 68, 10],
        200: [68, 10, 10, 10, 10],
        2000: [200, 10, 10, 10, 10],
    }
    rows = [
        {
            "token": str(i) * length,
            "encoding": "hex",
            "p_value": exp(-(level + 0.5) / 20),
        }
        for length in levels_by_length
        for i, level in enumerate(levels_by_length[length])
    ]
    scored_df = create_df(
        spark, rows + rows[5:6] * 50, "token string, encoding string, p_value double"
    )
    assert collect_sorted_tuples(
        compute_rejection_thresholds(scored_df, 0.05), "dismissed_from", "stratum"
    ) == [(68, "hex/8"), (200, "hex/21")]
