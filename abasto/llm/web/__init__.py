"""Main text extraction for web pages."""

from abasto.llm.web.main_text import BlockRules, extract_main_text

__all__ = ["BlockRules", "extract_main_text"]
