"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and reads only the columns listed in its docstring, so extra columns
may have any name. Unless documented otherwise, null text is treated as empty, invalid UTF-8 is
replaced with U+FFFD, long texts are never truncated, every input row gets its own result (including
duplicates and rows with a null id), and empty input produces empty output.
"""
