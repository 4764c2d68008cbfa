"""Multi-step jobs that write to a store.

Each job reads ``source`` overlaid with the latest snapshot in ``store``, and atomically publishes a
new snapshot there. Jobs are idempotent: rerunning one on the same store resumes it without
reapplying changes. If ``store`` is omitted, the job creates one in the cluster's checkpoint
directory.
"""
