"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction, packing and sharding."""

from touchline.operators.groups import register_module_by_value

register_module_by_value(__name__)
