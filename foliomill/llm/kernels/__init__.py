"""Kernels that process Arrow batches in a task. Spark handles partitions, shuffles and retries."""
