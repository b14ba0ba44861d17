"""Extract, transform and load stages of a full refresh. Each overwrites its output, so it is safe to rerun.

A run's output folder contains ``staging/<dataset>``, ``reports/<name>`` and ``quarantine/<name>``.
"""
