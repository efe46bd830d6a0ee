"""Structured Streaming jobs that keep warehouse tables up to date.

None of them sets a watermark, because registrations can arrive months late and must still be
processed. State therefore grows with the number of distinct keys, so `session.build_session`
configures the RocksDB state store.
"""
