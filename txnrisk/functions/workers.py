"""Reduce garbage collection overhead in Python workers that run many short tasks."""

import gc

# Well above the object count a task leaves behind, and well below that of importing pandas.
MAX_GC_TRACKED_OBJECTS = 10_000


def freeze_worker_gc() -> None:
    """Exclude this worker's loaded libraries from garbage collection.

    Spark runs GC after every task, and traversing library objects takes longer than a short task.
    Frozen objects are still freed by reference counting.
    """
    if len(gc.get_objects()) > MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
