"""Structured Streaming jobs that update warehouse tables as files arrive.

None of the jobs sets a watermark, so late-arriving records are never dropped.
"""
