"""Back-office queries that run against a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import read_table
from tillhouse.workforce import payroll
from tillhouse.workforce.exams import grade_students


def high_earners(
    spark: SparkSession, data_dir: str, threshold: int = payroll.HIGH_SALARY_THRESHOLD
) -> DataFrame:
    """Return the names and salaries of employees who earn more than ``threshold``."""
    return (
        _read_employees(spark, data_dir)
        .filter(payroll.earns_above(threshold))
        .select("employee_name", "salary")
    )


def it_high_earners(
    spark: SparkSession, data_dir: str, threshold: int = 55_000
) -> DataFrame:
    """Return IT employees who earn more than ``threshold``, flagging those who earn more than 60,000."""
    it_employees = _read_employees(spark, data_dir).filter(
        payroll.works_in("IT") & payroll.earns_above(threshold)
    )
    return it_employees.withColumn(
        "above_60000", payroll.earns_above(payroll.HIGH_SALARY_THRESHOLD)
    )


def it_or_finance_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees in IT or Finance."""
    return _read_employees(spark, data_dir).filter(payroll.works_in("IT", "Finance"))


def employee_bonus(
    spark: SparkSession, data_dir: str, rate: float = payroll.BONUS_RATE
) -> DataFrame:
    """Return each employee with a bonus of ``rate`` times their salary and the resulting total pay."""
    return payroll.with_bonus(_read_employees(spark, data_dir), rate)


def salary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with their salary classified as High, Medium or Low."""
    return payroll.with_salary_level(_read_employees(spark, data_dir))


def total_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide total salary and headcount."""
    return payroll.compute_company_totals(_read_employees(spark, data_dir))


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount and the total, average and maximum salary per department, sorted by total descending."""
    return payroll.compute_department_totals(_read_employees(spark, data_dir)).orderBy(
        F.desc_nulls_last("total_sal")
    )


def high_pay_departments(
    spark: SparkSession, data_dir: str, threshold: int = payroll.HIGH_SALARY_THRESHOLD
) -> DataFrame:
    """Return the departments whose average salary is above ``threshold``."""
    totals = payroll.compute_department_totals(_read_employees(spark, data_dir))
    return totals.filter(F.col("avg_sal") > threshold).select("department", "avg_sal")


def customer_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business customer with the name of the department that serves them."""
    customers = read_table(spark, data_dir, "dept_customers")
    return lookup_join(
        customers,
        read_table(spark, data_dir, "departments"),
        "dept_id",
        spread_by="customer_id",
    )


def student_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's average mark and grade."""
    return grade_students(read_table(spark, data_dir, "student_marks"))


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")
