"""Row-level filters by sales territory and by management hierarchy.

These filters select a report's input rows. They do not enforce access control: anyone who can read
the files can read every row, so restrict storage permissions to the job that applies the filter.
"""
