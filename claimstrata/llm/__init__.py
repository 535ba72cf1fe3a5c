"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with a ``text`` column and returns
the same rows with result columns added. All operators handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- Duplicate rows are kept and get identical results. Ties are broken by value, never by row order.
- An empty input returns an empty DataFrame with the usual schema.
- Other columns pass through unchanged, whatever their names, except that a result column
  overwrites an input column of the same name.
"""
