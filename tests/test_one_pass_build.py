"""The raw lines are cleaned, checked and put in order where they meet their bugs."""

from __future__ import annotations

from dataclasses import replace

from snapstar.operators.staging import  stage_snapshot_rows
from snapstar.operators.validation import checked_rows
from snapstar.session import FILE_ROWS, reliable_checkpoint
from tests.exports import day, line, raw_lines


def test_lines_move_once_and_are_not_held_in_hash_tables(spark):
    rows = checked_rows(stage_snapshot_rows(raw_lines(spark, [line(1, "2025-06-02")])))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan


def test_repeats_conflicts_and_next_days_are_found_together(spark):
    days = ("2025-06-02", "2025-06-09", "2025-06-16")
    lines = [line(1, d, summary="same") for d in days for _ in range(2)]
    # Bug 2 has contradicting lines on the second day and bug 3 too long a text on the last.
    lines += [line(2, d, summary="one") for d in days] + [line(2, days[1], summary="other")]
    lines += [line(3, days[0]), line(3, days[2], summary="x" * 501)]
    lines += [line(4, "tracker-dump.csv", days[0]), line(4, days[1])]
    rows = checked_rows(stage_snapshot_rows(raw_lines(spark, lines))).collect()
    assert len(rows) == 11
    assert {(r.bug_id, str(r.snapshot_date)) for r in rows if r.quarantined} == {(2, days[1]), (3, days[2])}
    following = {(r.bug_id, r.snapshot_date): r.next_day for r in rows if r.snapshot_date and not r.quarantined}
    one, two, three = map(day, days)
    assert following == {(1, one): two, (1, two): three, (1, three): None, (2, one): three, (2, three): None, (3, one): None, (4, two): None}


def test_stored_steps_have_files_of_bounded_rows(spark):
    stored = reliable_checkpoint(spark.range(2 * FILE_ROWS + 1).coalesce(1))
    assert stored.count() == 2 * FILE_ROWS + 1 and len(stored.inputFiles()) == 3
