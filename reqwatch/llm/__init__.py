"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package."""

from reqwatch.session import register_module_by_value

register_module_by_value(__name__)
