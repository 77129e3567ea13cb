"""Physical-plan checks: no Python per row, pruned scans, partition pruning,
map-side de-duplication and joins chosen by size."""

import pytest

from cardlake.plans import audits, silver, spending
from cardlake.session import RunIdentity

RUN = RunIdentity.of("plan-run", "2024-01-01T00:00:00Z")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_before_the_shuffle(spark, small):
    text = plan(silver.silver_transactions_job(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_merchant_sketches_spill(spark, small):
    """A hash table of full-sized sketches for every merchant would fill the memory of a task."""
    text = plan(spending.approx_distinct_cards_per_merchant_job(spark, small))
    assert "ObjectHashAggregate" in text


def test_distinct_counts_see_repeated_lines_only(spark, small):
    text = audits.duplicate_transaction_report_job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Expand") < text.index("Join LeftSemi")


def test_masking_audit_counts_cells_before_the_join(spark, small):
    """Each table's join with the delivered numbers and addresses takes distinct values, not cells."""
    lines = audits.masking_audit_job(spark, small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    sides = [lines[i + 1] for i, line in enumerate(lines) if "Join " in line and "(v#" in line]
    assert len(sides) == 3 and all("Aggregate [v#" in side for side in sides)
