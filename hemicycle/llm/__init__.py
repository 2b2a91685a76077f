"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and texts are always processed in full;
- words are delimited by ASCII whitespace;
- rows are processed independently, so duplicate rows get identical results and empty input
  produces empty output;
- other columns pass through, and an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""

from hemicycle.operators.arrow import register_pickle_by_value

register_pickle_by_value(__name__)
