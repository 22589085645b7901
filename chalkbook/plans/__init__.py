"""Multi-step jobs that maintain a warehouse: load, build, merge and export.

Every step commits atomically, so an interrupted job is recovered by rerunning it.
"""
