"""Query plan utilities for the operators: staging, salted joins, row numbering and edge layouts."""
