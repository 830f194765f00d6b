"""Exam results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCTION_MARK = 70
PASS_MARK = 60


def grade_students(marks: DataFrame) -> DataFrame:
    """Return each student's average mark across all exams and its ``result``: Distn, pass or Fail.

    Both comparisons with the pass mark are strict, so an average of exactly 60 has a null result.
    """
    mean = F.avg("marks")
    result = (
        F.when(mean > DISTINCTION_MARK, "Distn")
        .when(mean > PASS_MARK, "pass")
        .when(mean < PASS_MARK, "Fail")
    )
    return marks.groupBy("student").agg(mean.alias("avg_marks"), result.alias("result"))
