"""Text corpus preprocessing for language model training.

Each operator accepts any DataFrame with the columns listed in its docstring. Added columns
replace input columns of the same name, and all other columns pass through.
"""
