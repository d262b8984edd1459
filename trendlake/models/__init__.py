"""MLlib models trained on the fact table.

Predictive models use a time-based split: they train on labels known before the first scored day, and compute each
example's features only from the same or earlier days. Their results are therefore backtests without data leakage.
"""
