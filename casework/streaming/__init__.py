"""Streaming jobs that incrementally update a store's tables as export files arrive.

By default a stream processes all available input and returns its table; calling it again with the
same store resumes from its checkpoint. No stream uses a watermark, because late or duplicate rows
can arrive at any time and must still be counted exactly once. State therefore grows with the number
of keys, and is kept in RocksDB rather than on the heap.
"""
