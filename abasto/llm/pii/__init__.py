"""PII detection and redaction using strict regex patterns and a character-level BiLSTM-CRF."""

from abasto.llm.pii.detection import find_personal_data, redact
from abasto.llm.pii.examples import labelled_sample, planted_examples
from abasto.llm.pii.network import Tagger
from abasto.llm.pii.training import fit_tagger

__all__ = [
    "Tagger",
    "find_personal_data",
    "fit_tagger",
    "labelled_sample",
    "planted_examples",
    "redact",
]
