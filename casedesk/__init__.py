"""Case assignment, classification and deadline analytics for a service desk, on Spark."""

from casedesk.settings import Settings
from casedesk.sources.desk import Desk

__all__ = ["Desk", "Settings"]
