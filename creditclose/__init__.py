"""Month-end reconciliation of credit scores and loan-to-value ratios on Spark."""

from creditclose.functions.text import TextMatch
from creditclose.plans.snapshot import build_snapshot, extract, reconcile
from creditclose.session import build_session
from creditclose.settings import Settings
from creditclose.sources.casting import InputError
from creditclose.sources.inputs import Inputs

__all__ = [
    "InputError",
    "Inputs",
    "Settings",
    "TextMatch",
    "build_session",
    "build_snapshot",
    "extract",
    "reconcile",
]
