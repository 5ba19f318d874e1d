"""The 35 numbered reports, grouped into five topics and listed in ``tillroll.reports.index``."""
