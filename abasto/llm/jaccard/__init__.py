"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles."""

from abasto.llm.jaccard.join import drop_near_duplicates, jaccard_groups

__all__ = ["drop_near_duplicates", "jaccard_groups"]
