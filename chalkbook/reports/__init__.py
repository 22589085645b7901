"""Reports for the athlete dashboard.

DataFrames have no guaranteed row order, so each report encodes its sort order in a row number column.
"""
