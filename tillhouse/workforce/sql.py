"""DuckDB reference queries that tests compare with the back-office Spark jobs."""

HIGH_EARNERS = "SELECT employee_name, salary FROM employees WHERE salary > 60000"

IT_HIGH_EARNERS = """
    SELECT *, salary > 60000 AS above_60000 FROM employees WHERE department = 'IT' AND salary > 55000"""

IT_OR_FINANCE_STAFF = (
    "SELECT * FROM employees WHERE department = 'IT' OR department = 'Finance'"
)

EMPLOYEE_BONUS = """
    SELECT *, salary * CAST(0.1 AS DOUBLE) AS bonus, salary + bonus AS total_sal FROM employees"""

SALARY_LEVELS = """
    SELECT *, CASE WHEN salary >= 70000 THEN 'High' WHEN salary >= 55000 THEN 'Medium'
                   WHEN salary < 55000 THEN 'Low' ELSE 'NA' END AS salary_level
    FROM employees"""

TOTAL_PAYROLL = """
    SELECT CAST(sum(salary) AS BIGINT) AS total_sal, count(*) AS emp_count, count(salary) AS paid_count
    FROM employees"""

DEPARTMENT_SALARY_STATS = """
    SELECT department, count(*) AS emp_count, CAST(sum(salary) AS BIGINT) AS total_sal,
           sum(salary) / count(salary) AS avg_sal, max(salary) AS max_sal
    FROM employees GROUP BY department ORDER BY total_sal DESC NULLS LAST"""

HIGH_PAY_DEPARTMENTS = """
    SELECT department, sum(salary) / count(salary) AS avg_sal
    FROM employees GROUP BY department HAVING avg_sal > 60000"""

CUSTOMER_DEPARTMENTS = """
    SELECT dept_id, customer_id, customer_name, dept_name FROM dept_customers JOIN departments USING (dept_id)"""

STUDENT_RESULTS = """
    SELECT student, sum(marks) / count(marks) AS avg_marks,
           CASE WHEN avg_marks > 70 THEN 'Distn' WHEN avg_marks > 60 THEN 'pass'
                WHEN avg_marks < 60 THEN 'Fail' END AS result
    FROM student_marks GROUP BY student"""
