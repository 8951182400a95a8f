"""Structured Streaming versions of the jobs, which update tables incrementally as files arrive.

Late data is always accepted, so there are no watermarks: each micro-batch is reduced to a partial
result that merges with the stored state in any order. That reduction happens before the shuffle,
so a hot key never bottlenecks one task. Streams restart from a checkpoint in their table's folder.

State is stored in partitioned tables rather than executor memory, and each micro-batch reads only
the partitions that its rows belong to.
"""
