"""Audit how each source's term distribution diverges from those of the other sources."""

from abasto.llm.divergence.audit import (
    TermProfiles,
    audit_sources,
    distinctive_terms,
    source_divergences,
    term_profiles,
)

__all__ = [
    "TermProfiles",
    "audit_sources",
    "distinctive_terms",
    "source_divergences",
    "term_profiles",
]
