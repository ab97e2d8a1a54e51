"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each ``*_writer`` function returns a stream writer that can be started with any trigger. The corresponding job
processes all available data and returns the table. Rerunning with the same ``output_dir`` resumes from the checkpoint.

No job uses a watermark, so late data is never dropped. Keyed state lives in Spark's state store, which the
recommended settings keep on disk, so the cost of a micro-batch depends on its size rather than on the history.
State never expires: restart the stream with a new ``output_dir`` once older dates are no longer needed.
"""
