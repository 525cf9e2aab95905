"""candlekeep: a Spark-native loader and analytics library for daily market data.

It takes vendor responses landed as JSON per run and symbol, validates and
unnests them into typed tables, applies upserts that touch only changed rows
and record the run that changed them, resumes each symbol from its last stored
bar, and maintains trailing 52-week highs, lows and average volumes, in batch
or with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
