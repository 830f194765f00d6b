"""Tests for workforce queries against hand-computed results on small sample datasets."""

import pytest

from tests.support.results import assert_same_rows, collect_column
from tests.support.rows import table, write_lake
from tillhouse import schemas
from tillhouse.workforce import queries
from tillhouse.workforce.exams import grade_students

EMPLOYEE_ROWS = [
    (1, "Ada", "IT", 55_000),
    (2, "Bo", "IT", 60_000),
    (3, "Cy", "IT", 70_000),
    (4, "Di", "Finance", 54_999),
    (5, "Ed", "it", 69_999),
    (6, "Flo", None, None),
]


@pytest.fixture
def office(tmp_path):
    return write_lake(
        tmp_path,
        employees=[dict(zip(schemas.EMPLOYEES.names, row)) for row in EMPLOYEE_ROWS],
    )


def test_salary_thresholds_are_exclusive(spark, office):
    assert_same_rows(
        queries.high_earners(spark, office), [("Cy", 70_000), ("Ed", 69_999)]
    )
    it_earners = queries.it_high_earners(spark, office).select(
        "employee_name", "above_60000"
    )
    assert_same_rows(it_earners, [("Bo", False), ("Cy", True)])


def test_salary_level_lower_bounds_are_inclusive(spark, office):
    levels = collect_column(
        queries.salary_levels(spark, office).orderBy("employee_id"), "salary_level"
    )
    assert levels == ["Medium", "Medium", "High", "Low", "Medium", "NA"]


def test_bonus_is_not_rounded(spark, office):
    pay = (
        queries.employee_bonus(spark, office)
        .filter("employee_id IN (4, 6)")
        .select("bonus", "total_sal")
    )
    assert_same_rows(pay, [(5499.9, 60_498.9), (None, None)])


def test_departments_are_sorted_by_payroll_descending_nulls_last(spark, office):
    assert collect_column(
        queries.department_salary_stats(spark, office), "department"
    ) == ["IT", "it", "Finance", None]


def test_result_is_null_when_mean_equals_pass_mark(spark):
    marks_by_student = {
        "a": [70, 71],
        "b": [70],
        "c": [60, 61],
        "d": [50, 70],
        "e": [59, None],
        "f": [None],
    }
    rows = [
        {"student": student, "marks": mark}
        for student, marks in marks_by_student.items()
        for mark in marks
    ]
    results = collect_column(
        grade_students(table(spark, "student_marks", rows)).orderBy("student"), "result"
    )
    assert results == ["Distn", "pass", "pass", None, "Fail", None]
