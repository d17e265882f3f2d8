"""Text corpus preparation for language model training. Nothing else in the library depends on this package."""

from feedloom.shipping import register_module_by_value

register_module_by_value(__name__)
