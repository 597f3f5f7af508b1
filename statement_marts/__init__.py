"""Spark-native analytics for banks' quarterly financial statements.

Workbook cells and JSON extraction rules go in; typed facts, a quarterly
metrics view and two marts of ratios and growth rates come out. Every step
is a DataFrame transformation, so the work is partitioned by Spark across
files, sheets, banks and dates.

Subpackages:
  functions  scalar Column functions (normalisation, amounts, dates, ratios)
  sources    input tables, rule JSON, workbook decoding, the staging table
  operators  DataFrame operators (tokens, routing, matching, metrics, marts)
  plans      end-to-end jobs that read, transform and write tables
  streaming  Structured Streaming versions of the loads and metrics
"""
