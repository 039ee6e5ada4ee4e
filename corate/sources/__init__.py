"""Sources and sinks: typed interactions from tables or text lines, text reports."""

from corate.sources.interactions import as_interactions

__all__ = [
    "as_interactions",
]
