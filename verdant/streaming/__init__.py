"""Structured Streaming jobs: the manifest kept current, run-log monitoring and measurement catch-up.

None of them uses a watermark: late catalog versions, late run-log lines and
late scenes must all still count. State lives in tables of hash buckets, of which
a micro-batch rewrites only those it touches, and a repeated batch changes
nothing, so a restart neither loses nor repeats work.
"""
