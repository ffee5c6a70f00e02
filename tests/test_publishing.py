"""Jobs whose written tables matter as much as what they return."""

import glob
import os
import unicodedata

import pytest
from carteira.operators import curation
from carteira.session import shared_dir
from tests.history_rows import history_df


def newest_run(spark, job):
    root = shared_dir(spark).removeprefix("file:")
    return max(glob.glob(f"{root}/carteira/{job}-*"), key=os.path.getmtime)


def test_contradictions_are_set_aside_with_a_reason(spark):
    # Made-up rows: two spellings of one company agree, two companies do not, and one ticker is blank.
    accent = unicodedata.normalize("NFD", "AÇÃO")
    rows = history_df(spark, [("10-03-2025", "A3", f" {accent}  SA", "S", 1), ("10-03-2025", "a3 ", "ação sa", None, None),
                              ("10-03-2025", "B3", "B", "S", 1), ("10-03-2025", "B3", "C", "S", 2), ("10-03-2025", " ", "D", "S", 1)])
    merged = curation.merged_rows(rows)
    assert [(r.ticker, r.company, r.theoretical_qty, r.Setor, r.rows) for r in curation.curated_rows(merged).collect()] == [
        ("A3", "AÇÃO SA", 1, "S", 2)]
    reasons = sorted((r.ticker, r.company, r.reason) for r in curation.quarantined_rows(rows, merged).collect())
    assert reasons == [(" ", "D", "no ticker"), ("B3", "B", "several values of company, theoretical_qty"),
                       ("B3", "C", "several values of company, theoretical_qty")]
