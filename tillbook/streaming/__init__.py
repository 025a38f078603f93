"""Streaming jobs whose results do not depend on arrival order, batch sizes or restarts.

Each job processes the files available in the data folder, stops and returns its output table.
Rerunning it with the same `target` resumes from the checkpoint. With `Pace(interval=...)`
it keeps running instead.
"""
