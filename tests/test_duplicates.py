"""The search for likely duplicates on small exports and against all pairs."""

from __future__ import annotations

import random

from snapstar.plans.duplicates import duplicate_candidates, most_similar
from snapstar.plans.warehouse import build_warehouse
from tests.exports import line, raw_lines

W1, W2 = "2025-06-02", "2025-06-09"


def test_case_punctuation_and_order_do_not_matter(spark):
    lines = [
        line(1, W1, summary="Crash: export, PDF!", resolution="fixed"),
        line(2, W1, summary="Crash on start"),
        line(3, W1, summary="N/A"),
        line(4, W1, summary="öffnen 表"),
        line(5, W1, summary="export export crash pdf"),
        line(5, W2, summary="export pdf"),
        line(6, W2, summary="pdf  EXPORT crash"),
        line(7, W2, summary="ÖFFNEN"),
        line(8, W2, summary="?!"),
        line(9, W2),
        line(10, W2, summary="nothing alike"),
    ]
    rows = duplicate_candidates(build_warehouse(raw_lines(spark, lines))).collect()
    assert sorted(map(tuple, rows)) == [
        (6, 1, 1, 1.0, "Crash: export, PDF!", "fixed"),
        (6, 2, 5, 2 / 3, "export pdf", "Unknown"),
        (6, 3, 2, 1 / 5, "Crash on start", "Unknown"),
        (7, 1, 4, 1 / 2, "öffnen 表", "Unknown"),
    ]


def test_no_exports_give_no_candidates(spark):
    assert duplicate_candidates(build_warehouse(raw_lines(spark, []))).count() == 0


def test_small_groups_find_what_all_pairs_give(spark):
    draw = random.Random(3)
    bugs = {i: draw.sample("abcdefghijkl", draw.randint(1, 6)) for i in range(240)}
    asked, known = ({i: set(w) for i, w in bugs.items() if (i % 6 == 0) == new} for new in (True, False))
    frame = lambda part: spark.createDataFrame([(i, bugs[i]) for i in part], "bug_id long, words array<string>")
    found = most_similar(frame(asked), frame(known), most=3, block=10, part=30)
    expected = set()
    for i, own in asked.items():
        alike = sorted((-len(own & words) / len(own | words), j) for j, words in known.items() if own & words)
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(alike[:3], 1)}
    assert {tuple(r) for r in found.select("bug_id", "rank", "candidate_id", "similarity").collect()} == expected
