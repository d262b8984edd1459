"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame and returns the same rows, including duplicates, with result columns added. A
result column replaces any input column of the same name; all other columns pass through. Null text is treated
as an empty string.
"""
