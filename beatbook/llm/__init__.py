"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, null text is treated as empty, duplicate rows are each processed, empty input produces
empty output, and an added column replaces an input column of the same name.
"""

from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
