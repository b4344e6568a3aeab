"""Detect license texts and notices in documents."""

from abasto.llm.licenses.scan import scan_licenses
from abasto.llm.licenses.templates import TEMPLATES, Template

__all__ = ["TEMPLATES", "Template", "scan_licenses"]
