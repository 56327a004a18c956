"""Streaming jobs that update tables incrementally as files arrive, instead of rebuilding them daily.

Corrections can arrive years late, so there are no watermarks and late rows are never dropped. Job state is stored in
versioned tables next to the checkpoint rather than in executor state, and each batch commits under its own version.
Results are therefore independent of batch boundaries, arrival order and restarts.
"""
