"""Reports for analysts and the dashboard. Each report is a function that takes a ``Star``.

In all reports, facts are not deduplicated, means and sums ignore nulls and return null if there
are no values, null keys form their own group, and string comparisons are exact.
"""
