"""Operators that turn raw web text into training data for language models.

Annotation operators return their input rows with additional columns, overwriting any input column
that has the same name as an output column. Selection operators return complete input rows with all
columns unchanged. All operators treat null text as empty.
"""
