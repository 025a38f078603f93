"""Individual steps of the larger jobs, runnable on their own to trace how a value is derived."""
