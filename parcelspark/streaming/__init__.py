"""Structured Streaming jobs over published sale records and valuation requests.

Every stream reads Parquet files as they arrive, keeps progress and state in a
checkpoint folder, and writes to a sink that tolerates a replayed micro-batch,
so a stopped job restarts without losing or repeating rows.
"""
