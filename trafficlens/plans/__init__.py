"""Whole jobs: reports as long tables, table-level entry points, routes and reference SQL."""
