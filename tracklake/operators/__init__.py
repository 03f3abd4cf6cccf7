"""Domain operators: each takes DataFrames and returns a DataFrame.

Operators never collect rows to the driver.  Facts (tasks, bugs, activities)
are aggregated before they are joined to dimensions, so a hot project or
member collapses to one partial row per map task before any shuffle.
"""
