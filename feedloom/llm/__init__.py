"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Per-document operators are ``Column`` functions, so they leave
other columns unchanged. Operators that compare documents take and return DataFrames. Throughout, null text is treated
as empty, positions are zero-based code point offsets, and the end of a span is exclusive.
"""
