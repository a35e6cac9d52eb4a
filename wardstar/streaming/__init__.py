"""Structured Streaming jobs for incremental loads and live indicators.

Results can arrive years late and must still be counted, so no job uses a watermark. Each job
resumes from a checkpoint inside its warehouse and tags its writes with the micro-batch name, so
replaying a batch after a restart is idempotent.
"""
