"""Score rules: ties, exact subjects, fitted lines."""

from __future__ import annotations

import numpy as np

from tallyframe.plans import models, scores

SCHEMA = "student string, subject string, class_score double, test_score double"


def test_top_student_tie_goes_to_the_greater_name_under_any_partitioning(spark):
    rows = [("Amy", "Math", 0.5, 2.0), ("Zed", "Math", 1.0, 1.5), ("Bob", "Math", 0.2, 1.0),
            ("Kim", None, 0.1, 0.1), ("Lee", "Physics", None, 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    for n in (1, 3, 7):
        got = {r["subject"]: (r["student"], r["total_score"])
               for r in scores.top_student_by_subject(df.repartition(n)).collect()}
        assert got == {"Math": ("Zed", 2.5), None: ("Kim", 0.2)}


def test_subject_scores_match_exactly(spark):
    rows = [("a", "Physics", 0.1, 1.0), ("b", "physics", 0.1, 1.0), ("c", "Physics ", 0.1, 1.0),
            ("d", None, 0.1, 1.0), ("e", "Physics", None, 1.0)]
    got = sorted(tuple(r) for r in scores.subject_scores(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("a", 1.1), ("e", None)]


def test_subject_top_ties_lists_each_student_once(spark):
    rows = [("a", "Math", 1.0, 2.0), ("a", "Math", 1.0, 2.0), ("b", "Math", 2.0, 1.0), ("c", "Math", 0.0, 1.0)]
    got = sorted(tuple(r) for r in scores.subject_top_ties(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("Math", "a", 3.0), ("Math", "b", 3.0)]


def test_score_quality_counts_repeats_beyond_the_first(spark):
    rows = [("a", "Math", 0.5, 1.0)] * 3 + [("b", "math", 1.5, None), ("c", None, None, 2.0)]
    got = dict(tuple(r) for r in scores.score_quality_check(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {"subject_missing": 1, "subject_unlisted": 1, "class_score_invalid": 2,
                   "test_score_invalid": 1, "repeated_row": 2}


def test_fit_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 1, 200).round(2)
    y = (0.7 + 1.9 * x + rng.normal(0, 0.2, 200)).round(2)
    rows = [("s", "Math", float(a), float(b)) for a, b in zip(x, y)]
    rows += [("t", "Art", 0.5, 1.0), ("t", "Art", 0.5, 2.0), ("u", "Music", 0.1, 1.0)]
    fit = {r["subject"]: r for r in models.test_score_fit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(fit) == {"Math"}
    slope, intercept = np.polyfit(x, y, 1)
    assert abs(fit["Math"]["slope"] - slope) < 1e-9
    assert abs(fit["Math"]["intercept"] - intercept) < 1e-9
    pred = intercept + slope * x
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(fit["Math"]["r2"] - r2) < 1e-9
