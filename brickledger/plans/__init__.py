"""Jobs in the monthly pipeline. Each reads its inputs, transforms them and writes its outputs.

Jobs are idempotent: a rerun overwrites the outputs of a completed or interrupted run.
"""
