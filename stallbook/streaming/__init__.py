"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

No job uses a watermark, so late data is never dropped. Results are independent of arrival order,
batch size and restarts. The files of joined tables are listed again for every micro-batch, so
long-running streams pick up newly added rows.
"""
