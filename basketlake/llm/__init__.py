"""Training corpus preparation: filtering, deduplication, mixing, packing and search.

The operators take a DataFrame with ``doc_id`` and ``text`` columns, plus ``lang`` or ``source``
where needed. Unless an operator documents otherwise:

* null text is treated as empty, and text is never truncated;
* every row is a document, including duplicate rows and rows with a null ``doc_id``;
* empty input produces empty output;
* other columns are passed through or ignored; an output column replaces any of the same name.

Nothing else in the library imports this package.
"""

from basketlake.session import register_module_by_value

register_module_by_value(__name__)
