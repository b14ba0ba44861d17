"""Individual steps of the full refresh, each run on the entire feed, for tracing a published value's lineage.

Most return the step's input alongside its output. They call the same functions as the refresh itself.
"""
