"""Text preprocessing for language model training: filtering, deduplication, redaction and mixing.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. Reports
read only the columns they need and filters preserve their input columns, so other columns may
have any name. Null text is treated as empty, and text is never truncated.
"""

from forecourt.session import pickle_module_by_value

pickle_module_by_value(__name__)
