"""Payroll calculations per employee and per department. Department names must match exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BONUS_RATE = 0.10
HIGH_SALARY_THRESHOLD = 60_000

# Minimum salary for each level, in descending order; any lower salary is Low.
SALARY_LEVEL_THRESHOLDS = {"High": 70_000, "Medium": 55_000}


def earns_above(threshold: int) -> Column:
    """Return a predicate that matches salaries strictly above ``threshold``."""
    return F.col("salary") > threshold


def works_in(*departments: str) -> Column:
    """Return a predicate that matches employees in any of ``departments``."""
    return F.col("department").isin(*departments)


def with_bonus(employees: DataFrame, rate: float = BONUS_RATE) -> DataFrame:
    """Add the unrounded ``bonus`` and ``total_sal`` (salary plus bonus) columns."""
    bonus = F.col("salary") * float(rate)
    return employees.withColumns({"bonus": bonus, "total_sal": F.col("salary") + bonus})


def with_salary_level(employees: DataFrame) -> DataFrame:
    """Add ``salary_level``: High, Medium or Low, or the string NA if the salary is null."""
    level = F.when(F.col("salary").isNull(), "NA")
    for name, min_salary in SALARY_LEVEL_THRESHOLDS.items():
        level = level.when(F.col("salary") >= min_salary, name)
    return employees.withColumn("salary_level", level.otherwise("Low"))


def compute_company_totals(employees: DataFrame) -> DataFrame:
    """Return a single row with the total salary, headcount and number of non-null salaries."""
    return employees.agg(
        F.sum("salary").alias("total_sal"),
        F.count("*").alias("emp_count"),
        F.count("salary").alias("paid_count"),
    )


def compute_department_totals(employees: DataFrame) -> DataFrame:
    """Return the headcount and the total, average and maximum salary per department."""
    agg_funcs = {"total_sal": F.sum, "avg_sal": F.avg, "max_sal": F.max}
    return employees.groupBy("department").agg(
        F.count("*").alias("emp_count"),
        *[agg_func("salary").alias(name) for name, agg_func in agg_funcs.items()],
    )
