"""Generic DataFrame operators. They contain no meter-specific logic and tolerate skewed keys."""
