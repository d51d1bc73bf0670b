"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Unless documented otherwise, every operator follows these conventions:

* It returns one row per input row, including duplicates, and no rows for an empty input.
* It preserves the input columns and adds its own, overwriting any input column with the same name.
* Null text is treated as empty. Nulls in other columns are passed through.
* Texts are never split for processing. Task memory scales with the longest text, not with partition size.
* Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""
