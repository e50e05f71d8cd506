"""Shop analyses, implemented as transformations of event DataFrames.

Inputs are events loaded by :mod:`storepulse.sources`. Strings are compared exactly, duplicate rows
are counted unless documented otherwise, and rows with missing required values are skipped.
Windows are half-open, and windows and dates are in UTC.
"""
