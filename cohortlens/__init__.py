"""cohortlens: monitoring reports for multi-centre transplant cohort exports, on Spark.

The package reads the exports' CSV content (as tables of file listings and
raw lines), ingests them into one long cell table, and computes enrolment,
biosample, follow-up and data-quality reports from it. Every operator is a
DataFrame function built on Spark's own expressions.
"""

__version__ = "0.1.0"
