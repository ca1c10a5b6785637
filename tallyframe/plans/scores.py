"""Student-score jobs: totals, subject lists, averages, best students, fits.

A score row's total is class score + test score.  Subjects and students are
compared as stored (case and blanks matter) and a null subject is a group of
its own.  Per-subject results are computed with partial aggregates; where a
row must be compared with its subject's aggregate (ties, fitted lines), the
small per-subject table is joined back, broadcast behind a size check, rather
than using a window partitioned by a possibly hot subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.columns import total_score
from tallyframe.operators.aggregates import best_row_per_key
from tallyframe.operators.joins import null_safe_join
from tallyframe.plans.sqlparts import TOTAL_SCORE_SQL
from tallyframe.session import fresh_dir, written
from tallyframe.sources.sinks import write_table
from tallyframe.sources.tables import read_table

# The subjects a score row may name, exactly as written.
LISTED_SUBJECTS = [
    "Math", "Chemistry", "Physics", "Biology", "History", "Geography",
    "Literature", "Economics", "Art", "Music", "Computing", "Languages",
]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_scores")


def student_total_scores(scores: DataFrame) -> DataFrame:
    """Each score row with class score + test score appended."""
    return scores.select("student", "subject", "class_score", "test_score", total_score().alias("total_score"))


def student_total_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_total_scores(_scores(spark, data_dir))


STUDENT_TOTAL_SCORES_SQL = f"SELECT *, {TOTAL_SCORE_SQL} AS total_score FROM student_scores"


def subject_scores(scores: DataFrame, subject: str = "Physics") -> DataFrame:
    """Every total recorded in one subject, matched exactly."""
    return scores.where(F.col("subject") == subject).select("student", total_score().alias("total_score"))


def subject_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_scores(_scores(spark, data_dir))


SUBJECT_SCORES_SQL = f"SELECT student, {TOTAL_SCORE_SQL} AS total_score FROM student_scores WHERE subject = 'Physics'"


def student_avg_scores(scores: DataFrame) -> DataFrame:
    """Mean of each student's non-null totals."""
    return scores.groupBy("student").agg(F.avg(total_score()).alias("avg_score"))


def student_avg_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_avg_scores(_scores(spark, data_dir))


STUDENT_AVG_SCORES_SQL = f"SELECT student, avg({TOTAL_SCORE_SQL}) AS avg_score FROM student_scores GROUP BY student"


def student_score_sums(scores: DataFrame) -> DataFrame:
    """Sum of each student's non-null totals."""
    return scores.groupBy("student").agg(F.sum(total_score()).alias("score_sum"))


def student_score_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_score_sums(_scores(spark, data_dir))


STUDENT_SCORE_SUMS_SQL = f"SELECT student, sum({TOTAL_SCORE_SQL}) AS score_sum FROM student_scores GROUP BY student"


def top_student_by_subject(scores: DataFrame) -> DataFrame:
    """The row with the greatest total per subject; ties go to the greater name."""
    totals = scores.select("subject", "student", total_score().alias("total_score")).where(
        F.col("total_score").isNotNull()
    )
    return best_row_per_key(totals, ["subject"], ["total_score", "student"], []).select(
        "subject", "student", "total_score"
    )


def top_student_by_subject_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_student_by_subject(_scores(spark, data_dir))


TOP_STUDENT_BY_SUBJECT_SQL = (
    f"SELECT subject, r.student, r.t AS total_score FROM (SELECT subject, arg_max({{'student': student, 't': t}}, "
    f"(t, student IS NOT NULL, student)) AS r FROM (SELECT subject, student, {TOTAL_SCORE_SQL} AS t "
    f"FROM student_scores) WHERE t IS NOT NULL GROUP BY subject)"
)


def subject_averages(scores: DataFrame) -> DataFrame:
    """Rows, mean total and best total per subject."""
    t = total_score()
    return scores.groupBy("subject").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(t).alias("avg_score"), F.max(t).alias("max_score")
    )


def subject_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_averages(_scores(spark, data_dir))


SUBJECT_AVERAGES_SQL = (
    f"SELECT subject, count(*) AS row_count, avg({TOTAL_SCORE_SQL}) AS avg_score, "
    f"max({TOTAL_SCORE_SQL}) AS max_score FROM student_scores GROUP BY subject"
)


def student_subject_best(scores: DataFrame) -> DataFrame:
    """Attempts and best total per (student, subject) across retakes."""
    return scores.groupBy("student", "subject").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(total_score()).alias("best_total")
    )


def student_subject_best_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_subject_best(_scores(spark, data_dir))


STUDENT_SUBJECT_BEST_SQL = (
    f"SELECT student, subject, count(*) AS attempts, max({TOTAL_SCORE_SQL}) AS best_total "
    f"FROM student_scores GROUP BY student, subject"
)


def subject_top_ties(scores: DataFrame) -> DataFrame:
    """Every distinct student reaching their subject's greatest total."""
    per_student = scores.groupBy("subject", "student").agg(F.max(total_score()).alias("total_score"))
    totals = written(per_student.where(F.col("total_score").isNotNull()), "student_best_totals")
    best = totals.groupBy("subject").agg(F.max("total_score").alias("_best"))
    joined = null_safe_join(totals, best, ["subject"])
    return joined.where(F.col("total_score") == F.col("_best")).select("subject", "student", "total_score")


def subject_top_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_top_ties(_scores(spark, data_dir))


SUBJECT_TOP_TIES_SQL = (
    f"WITH t AS (SELECT subject, student, {TOTAL_SCORE_SQL} AS total_score FROM student_scores "
    f"WHERE {TOTAL_SCORE_SQL} IS NOT NULL), b AS (SELECT subject, max(total_score) AS m FROM t GROUP BY subject) "
    f"SELECT DISTINCT t.subject, t.student, t.total_score FROM t JOIN b "
    f"ON t.subject IS NOT DISTINCT FROM b.subject AND t.total_score = b.m"
)


def score_distribution(scores: DataFrame) -> DataFrame:
    """Rows per (subject, half-point bucket of the total)."""
    bucket = (F.floor(total_score() / 0.5) * 0.5).cast("double")
    return (
        scores.where(total_score().isNotNull())
        .groupBy("subject", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def score_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_distribution(_scores(spark, data_dir))


SCORE_DISTRIBUTION_SQL = (
    f"SELECT subject, CAST(floor({TOTAL_SCORE_SQL} / 0.5) * 0.5 AS DOUBLE) AS bucket, count(*) AS row_count "
    f"FROM student_scores WHERE {TOTAL_SCORE_SQL} IS NOT NULL GROUP BY ALL"
)


def score_quality_check(scores: DataFrame) -> DataFrame:
    """Rows breaking each score validation rule, always all five rules.

    Exact repeats are counted from one grouping by every column (nulls
    equal): a group of k equal rows adds k - 1.  The other rules are summed
    from the same grouped rows, weighted by their count, so the input is
    scanned once.
    """
    cols = ["student", "subject", "class_score", "test_score"]
    grouped = scores.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    subject, cs, ts = F.col("subject"), F.col("class_score"), F.col("test_score")
    rules = {
        "subject_missing": subject.isNull(),
        "subject_unlisted": subject.isNotNull() & ~subject.isin(LISTED_SUBJECTS),
        "class_score_invalid": cs.isNull() | (cs < 0) | (cs > 1),
        "test_score_invalid": ts.isNull() | (ts < 0) | (ts > 3),
    }
    weighted = grouped.agg(
        *[F.sum(F.when(cond, F.col("_n")).otherwise(0)).alias(f"w{i}") for i, cond in enumerate(rules.values())],
        F.sum(F.col("_n") - 1).alias("w_rep"),
    )
    names = [*rules, "repeated_row"]
    values = [f"w{i}" for i in range(len(rules))] + ["w_rep"]
    pairs = F.array(*[
        F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias("row_count"))
        for n, v in zip(names, values)
    ])
    return weighted.select(F.inline(pairs))


def score_quality_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quality_check(_scores(spark, data_dir))


_LISTED_SQL = ", ".join(f"'{s}'" for s in LISTED_SUBJECTS)
SCORE_QUALITY_CHECK_SQL = (
    "SELECT 'subject_missing' AS rule, count(*) FILTER (WHERE subject IS NULL) AS row_count FROM student_scores "
    f"UNION ALL SELECT 'subject_unlisted', count(*) FILTER (WHERE subject IS NOT NULL AND subject NOT IN ({_LISTED_SQL})) "
    "FROM student_scores "
    "UNION ALL SELECT 'class_score_invalid', count(*) FILTER (WHERE class_score IS NULL OR class_score < 0 "
    "OR class_score > 1) FROM student_scores "
    "UNION ALL SELECT 'test_score_invalid', count(*) FILTER (WHERE test_score IS NULL OR test_score < 0 "
    "OR test_score > 3) FROM student_scores "
    "UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM student_scores) - "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM student_scores))"
)



def student_score_report(scores: DataFrame, subject: str = "Physics") -> dict[str, DataFrame]:
    """The full score report: per-row totals, one subject's list, per-student
    averages and the best student per subject (under ``best``)."""
    return {
        "totals": student_total_scores(scores),
        "subject": subject_scores(scores, subject),
        "averages": student_avg_scores(scores),
        "best": top_student_by_subject(scores),
    }


def student_score_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the side outputs of the score report; return the best-per-subject rows."""
    run = fresh_dir(spark, "student_score_report")
    report = student_score_report(_scores(spark, data_dir))
    for name in ("totals", "subject", "averages"):
        write_table(report[name], f"{run}/{name}")
    return report["best"]


STUDENT_SCORE_REPORT_SQL = TOP_STUDENT_BY_SUBJECT_SQL


def student_subject_rank(scores: DataFrame) -> DataFrame:
    """Each student's best total per subject and its dense rank within the subject.

    Ranks come from the distinct best totals of each subject, which are few
    (totals have two decimals), so the ranking window runs over that small
    table and is joined back; no window holds a subject's students.
    """
    best = (
        scores.groupBy("subject", "student")
        .agg(F.max(total_score()).alias("best_total"))
        .where(F.col("best_total").isNotNull())
    )
    levels = best.select("subject", "best_total").distinct()
    ranked = levels.withColumn(
        "subject_rank",
        F.dense_rank().over(Window.partitionBy("subject").orderBy(F.col("best_total").desc())).cast("int"),
    )
    return null_safe_join(best, ranked, ["subject", "best_total"]).select(
        "subject", "student", "best_total", "subject_rank"
    )


def student_subject_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_subject_rank(_scores(spark, data_dir))


STUDENT_SUBJECT_RANK_SQL = (
    f"SELECT subject, student, best_total, CAST(dense_rank() OVER (PARTITION BY subject ORDER BY best_total DESC) "
    f"AS INTEGER) AS subject_rank FROM (SELECT subject, student, max({TOTAL_SCORE_SQL}) AS best_total "
    f"FROM student_scores GROUP BY subject, student) WHERE best_total IS NOT NULL"
)


def _listed_subject() -> Column:
    """The listed subject that a row names, whatever its case and with blanks or tabs around it, in lower case; else null."""
    named = F.lower(F.btrim("subject", F.lit(" \t")))
    return F.when(named.isin([s.lower() for s in LISTED_SUBJECTS]), named)


def student_report_cards(scores: DataFrame, aside_path: str) -> DataFrame:
    """One row per student: the best total in every listed subject, how many there are, and their mean.

    Rows with a missing or unknown subject are written to ``aside_path`` for
    correction; a student who has only such rows still gets an empty card.  The
    subjects are fixed, so one grouping fills all columns.
    """
    placed = scores.withColumn("listed", _listed_subject())
    write_table(placed.where("listed is null").drop("listed"), aside_path)
    subjects = [s.lower() for s in LISTED_SUBJECTS]
    cards = placed.groupBy("student").agg(*(F.max(F.when(F.col("listed") == s, total_score())).alias(s) for s in subjects))
    best = F.array_compact(F.array(*subjects))
    mean = F.aggregate(best, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(best), F.lit(0))
    return cards.select("student", *subjects, F.size(best).alias("subject_count"), mean.alias("avg_best"))


def student_report_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_report_cards(_scores(spark, data_dir), fresh_dir(spark, "scores_without_subject"))


_LISTED_SQL = "lower(regexp_replace(subject, '^[ \\t]+|[ \\t]+$', '', 'g'))"
STUDENT_REPORT_CARDS_SQL = (
    "WITH c AS (SELECT student, "
    + ", ".join(f"max({TOTAL_SCORE_SQL}) FILTER (WHERE {_LISTED_SQL} = '{s.lower()}') AS {s.lower()}" for s in LISTED_SUBJECTS)
    + " FROM student_scores GROUP BY student), l AS (SELECT *, list_filter(["
    + ", ".join(s.lower() for s in LISTED_SUBJECTS)
    + "], lambda x: x IS NOT NULL) AS best FROM c) SELECT * EXCLUDE (best), CAST(len(best) AS INT) AS subject_count, list_avg(best) AS avg_best FROM l"
)


def student_fair_scores(scores: DataFrame) -> DataFrame:
    """Each student's mean distance from what is usual in their subjects, in standard deviations.

    Only a student's best total in a subject counts.  A subject in which all do
    equally well tells nothing and takes no part.
    """
    best = written(scores.withColumn("listed", _listed_subject()).where("listed is not null").groupBy("student", "listed").agg(
        F.max(total_score()).alias("best")).where("best is not null"), "subject_bests")
    usual = best.groupBy("listed").agg(F.avg("best").alias("mean"), F.stddev_pop("best").alias("spread"), (F.max("best") - F.min("best")).alias("width")).where(
        F.col("width") >= 0.000001)
    return best.join(usual, "listed").groupBy("student").agg(
        F.count("*").cast("int").alias("subject_count"), F.avg((F.col("best") - F.col("mean")) / F.col("spread")).alias("fair_score"))


def student_fair_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_fair_scores(_scores(spark, data_dir))


STUDENT_FAIR_SCORES_SQL = (
    f"WITH l AS (SELECT student, {_LISTED_SQL} AS s, {TOTAL_SCORE_SQL} AS total FROM student_scores), "
    "b AS (SELECT student, s, max(total) AS best FROM l WHERE total IS NOT NULL GROUP BY student, s HAVING s IN (" + ", ".join(f"'{s.lower()}'" for s in LISTED_SUBJECTS) + ")), "
    "u AS (SELECT s, avg(best) AS mean, stddev_pop(best) AS spread FROM b GROUP BY s HAVING max(best) - min(best) >= 0.000001) "
    "SELECT student, CAST(count(*) AS INT) AS subject_count, avg((best - mean) / spread) AS fair_score FROM b JOIN u USING (s) GROUP BY student"
)
