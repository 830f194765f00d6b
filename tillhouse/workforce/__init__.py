"""Back-office tables: payroll, the departments that serve business customers, and exam results."""
