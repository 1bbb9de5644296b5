"""DataFrame operators: quality checks, cleansing, conforming, marts, measures, reports."""
