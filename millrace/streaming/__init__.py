"""Structured Streaming versions of the jobs with continuously arriving input.

Each job uses the same operators as its batch counterpart and converges to the same result.
None uses a watermark, because late rows must not be dropped. State therefore never expires, and is
kept small instead by storing ids, digests and counts, never text or images.
"""
