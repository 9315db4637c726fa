"""Structured Streaming jobs that update tables incrementally as events arrive.

None of them uses a watermark. CRM rows can arrive months late and must all be counted, so
the jobs update earlier results instead of closing windows.
"""
